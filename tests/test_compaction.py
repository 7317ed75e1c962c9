"""Compaction of a keyed table: equal to plain Python, in any order of batches, and safe against a second writer."""

import pytest

import brute
from compare import assert_rows_match
from tidewater.operators.compaction import check_settled, compact, fold
from tidewater.plans import keyed
from tidewater.sinks.versions import VersionConflict, latest_version, publish, read_version

COLUMNS = ["value", "count", "timestamp", "partition", "offset", "batch_id"]
SCHEMA = "value string, count int, timestamp long, partition long, offset long, batch_id long"


def folded(tables):
    table = {}
    for name in ("kv_current", "kv_changes"):
        for r in brute.rows(tables, name):
            order = (r["timestamp"], r["partition"], r["offset"])
            if r["value"] not in table or order > table[r["value"]][0]:
                table[r["value"]] = (order, tuple(r[c] for c in COLUMNS))
    return [row for _, row in table.values()]


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_compacted_table_equals_plain_python(spark, folder, request):
    tables = request.getfixturevalue(folder)
    got = keyed.kv_change_compaction(spark, tables)
    assert got.columns == COLUMNS
    assert_rows_match([tuple(r) for r in got.collect()], folded(tables))


def _changes(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_batches_may_come_in_any_order_and_are_read_once(spark, scratch):
    first = _changes(spark, [("a", 1, 5, 0, 5, None), ("b", 2, 5, 0, 6, None), ("A ", 3, 1, 0, 1, 0)])
    batches = {1: [("a", None, 7, 0, 9, 1), ("a", None, 7, 0, 9, 1)], 2: [("a", 8, 6, 3, 8, 2), ("c", 4, 1, 0, 2, 2)], 3: [("b", 2, 5, 0, 6, 3)]}
    expected = {("a", None, 7, 0, 9, 1), ("b", 2, 5, 0, 6, None), ("A ", 3, 1, 0, 1, 0), ("c", 4, 1, 0, 2, 2)}
    for number, order in enumerate([[1, 2, 3], [3, 2, 1], [2, 1, 3]]):
        seen = []
        for batch in order:
            seen += batches[batch]
            table = compact(spark, f"{scratch}/{number}", _changes(spark, seen), ["value"], first)
        assert {tuple(r) for r in table.collect()} == expected
        assert latest_version(spark, f"{scratch}/{number}")["number"] == 3
        # A batch that is folded in is not read again, whatever it holds now.
        again = compact(spark, f"{scratch}/{number}", _changes(spark, [("z", 1, 99, 0, 99, 2)]), ["value"])
        assert {tuple(r) for r in again.collect()} == expected and latest_version(spark, f"{scratch}/{number}")["number"] == 3


def test_an_unsettled_table_is_refused(spark):
    current, changes = _changes(spark, [("a", 1, 5, 0, 5, None)]), _changes(spark, [("a", 1, 5, 0, 6, 1)])
    check_settled(fold(current, changes, ["value"]).drop("changed"), changes, ["value"])
    with pytest.raises(ValueError, match="not settled"):
        check_settled(current, changes, ["value"])


def test_only_one_of_two_writers_publishes(spark, scratch):
    table = spark.range(3)
    base = publish(spark, scratch, {"t": table}, None)
    publish(spark, scratch, {"t": table.where("id > 0")}, base)
    with pytest.raises(VersionConflict):
        publish(spark, scratch, {"t": table.where("id > 1")}, base)
    assert read_version(spark, latest_version(spark, scratch), "t").count() == 2


def test_a_table_needs_a_start(spark, scratch):
    with pytest.raises(ValueError, match="no version"):
        compact(spark, scratch, _changes(spark, []), ["value"])
