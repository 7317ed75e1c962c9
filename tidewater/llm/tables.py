"""Intermediate tables of one run, in the shared folder of the session."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.workspace import new_run_dir


# Spark's own limit of 64 MB for each batch of rows that goes to Python is met several times over in every task:
# the batch itself, its copy on the way, and in Python the batch before it.
BATCH_LIMIT, BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch", "4m"
_recorded: list[list[str]] = []


@contextmanager
def small_arrow_batches(spark: SparkSession) -> Iterator[None]:
    """Send rows to Python in batches of ``BATCH_BYTES`` while jobs run in here. No result depends on it."""
    before = spark.conf.get(BATCH_LIMIT)
    spark.conf.set(BATCH_LIMIT, BATCH_BYTES)
    try:
        yield
    finally:
        spark.conf.set(BATCH_LIMIT, before)


@contextmanager
def recorded(folders: list[str]) -> Iterator[None]:
    """Add the folder of every table that is saved meanwhile to ``folders``."""
    _recorded.append(folders)
    try:
        yield
    finally:
        _recorded.pop()


def discard(spark: SparkSession, folders: list[str]) -> None:
    """Delete recorded folders and empty the list. Nothing may still have to read them."""
    while folders:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folders.pop())
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def saved(df: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """Write ``df`` as Parquet to a new folder that all executors share, and read it back."""
    path = new_run_dir(df.sparkSession, name)
    for folders in _recorded:
        folders.append(path)
    df.write.option("compression", compression).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def join_counted(rows: DataFrame, known: DataFrame, keys: list[str], count: str, most: int = 2000) -> DataFrame:
    """Inner join of ``rows`` with ``known``, where no key's rows have to meet in one task.

    Both are saved tables; ``known`` has each key once, and in ``count`` how many of ``rows`` have
    it. Keys with more than one ``most``-th of all rows, of which there are fewer than ``most``,
    are broadcast, and only the others are shuffled.
    """
    limit = rows.count() / most
    common = F.broadcast(known.where(F.col(count) > limit).drop(count))
    rare = known.where(F.col(count) <= limit).drop(count)
    return rows.join(common, keys).unionByName(rows.join(common.select(*keys), keys, "left_anti").join(rare, keys))
