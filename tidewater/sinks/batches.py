"""Replay-safe writes: a batch replaces its own partition and nothing else.

Streams and backfills write each batch under its ``batch_id`` partition with
dynamic partition overwrite. Re-running a batch, after a failure or on
purpose, replaces only that batch's folder, so a retried batch never leaves
duplicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def write_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Write ``df`` under ``path``, replacing only the partitions present in ``df``.

    With several partition columns, rows are grouped by them first, so that a
    folder gets a few files and not one per task; adaptive execution still
    splits a large folder's rows over tasks.
    """
    if len(partition_by) > 1:
        df = df.hint("rebalance", *[F.col(c) for c in partition_by])
    (df.write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by)
     .parquet(path))


def append(df: DataFrame, path: str) -> None:
    """Append ``df`` to the Parquet table at ``path``, leaving earlier rows untouched."""
    df.write.mode("append").parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """Read the table at ``path``, or an empty table of ``schema`` if nothing was written."""
    if path_exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def append_catalog_batch(spark: SparkSession, table: str, df: DataFrame, batch_id: int | None = None,
                         location: str | None = None, partition: str = "batch_id") -> None:
    """Append a batch to catalog table ``table``, creating it if missing.

    The table is partitioned by ``partition``. Each batch overwrites its own
    partition, so appending a batch again replaces it rather than doubling it.
    With ``batch_id=None``, ``df`` carries the partition column and every batch
    in it is written at once.
    """
    rows = df if batch_id is None else df.selectExpr("*", f"CAST({int(batch_id)} AS BIGINT) AS `{partition}`")
    cols = [f for f in rows.schema.fields if f.name != partition]
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in cols)
    loc = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({ddl}, `{partition}` BIGINT) "
              f"USING parquet PARTITIONED BY (`{partition}`){loc}")
    # Written to the table's folder, because an INSERT replaces single partitions only under a setting of the whole session.
    folder = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name = 'Location'").collect()[-1]["data_type"]
    typed = rows.select(*[F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in spark.table(table).schema])
    write_partitions(typed.hint("rebalance", F.col(partition)), folder, [partition])
    spark.catalog.recoverPartitions(table)
    spark.catalog.refreshTable(table)
