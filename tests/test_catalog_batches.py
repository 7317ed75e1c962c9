"""Batches appended to a catalog table replace only themselves and leave the session's settings alone."""

from uuid import uuid4

from tidewater.sinks.batches import append_catalog_batch

SETTING = "spark.sql.sources.partitionOverwriteMode"


def test_a_repeated_batch_replaces_only_its_own_rows(spark, scratch):
    table, mode = f"batches_{uuid4().hex[:10]}", spark.conf.get(SETTING)
    frame = lambda *rows: spark.createDataFrame(rows, "Location string, n long")
    append_catalog_batch(spark, table, frame(("a", 1), ("b", None)), 1, location=f"{scratch}/{table}")
    append_catalog_batch(spark, table, frame(("c", 3)), 2, location=f"{scratch}/{table}")
    append_catalog_batch(spark, table, frame(("d", 4)).selectExpr("Location", "int(n) n"), 1, location=f"{scratch}/{table}")
    assert sorted(map(tuple, spark.table(table).collect())) == [("c", 3, 2), ("d", 4, 1)]
    assert spark.conf.get(SETTING) == mode
