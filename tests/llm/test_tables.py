"""Joins that spread common keys, and intermediate tables that go."""

import pytest

from tidewater.llm.tables import discard, join_counted, recorded, saved


def test_join_counted_keeps_common_and_rare_keys(spark):
    rows = spark.createDataFrame([("common", i) for i in range(50)] + [("rare", 50), ("unknown", 51)], "key string, at int")
    known = spark.createDataFrame([("common", 7, 50), ("rare", 8, 1)], "key string, low int, n int")
    found = {tuple(r) for r in join_counted(rows, known, ["key"], "n", most=10).collect()}
    assert found == {("common", i, 7) for i in range(50)} | {("rare", 50, 8)}
    assert join_counted(rows.limit(0), known.limit(0), ["key"], "n").count() == 0


def test_recorded_tables_are_discarded_and_others_stay(spark):
    folders = []
    outside = saved(spark.range(3), "outside")
    with recorded(folders):
        inside = saved(spark.range(4), "inside")
    assert len(folders) == 1 and inside.count() == 4
    discard(spark, folders)
    assert not folders and outside.count() == 3
    with pytest.raises(Exception, match="(?i)not.exist"):
        inside.count()
