"""Readers for the input tables, kept as Parquet files in one folder.

Each table is ``<folder>/<name>.parquet``. Readers return plain DataFrames so
Catalyst can push filters and prune columns down to the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Columns of a landed broker log, as Spark's Kafka source delivers them.
LOG_COLUMNS = ["key", "value", "topic", "partition", "offset", "timestamp"]


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one input table by name from ``folder``."""
    return spark.read.parquet(table_path(folder, name))


def read_log(spark: SparkSession, folder: str, topics: list[str] | None = None,
             name: str = "message_log") -> DataFrame:
    """The landed message log with its six Kafka columns, optionally cut to ``topics``.

    The topic filter reaches the Parquet scan as a pushed predicate.
    """
    log = read_table(spark, folder, name).select(*LOG_COLUMNS)
    if topics is not None:
        log = log.where(F.col("topic").isin(list(topics)))
    return log


def read_catalog_table(spark: SparkSession, table: str, columns: list[str] | None = None) -> DataFrame:
    """Read a catalog table, optionally selecting ``columns``."""
    df = spark.table(table)
    return df.select(*columns) if columns else df
