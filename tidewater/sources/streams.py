"""Streaming readers over landed tables.

A broker topic read with Spark's Kafka source yields the six message-log
columns; the same jobs run unchanged over a landed log in Parquet, read here
as a file stream. File streams need a folder, so a table file is selected
inside its folder with ``pathGlobFilter``. New files dropped into the folder
are picked up by later micro-batches.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.sources.tables import LOG_COLUMNS


def stream_table(spark: SparkSession, folder: str, name: str, glob: str | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of table ``name`` from ``folder``.

    ``glob`` selects the files (default ``<name>.parquet``, which may be one file
    or a folder of part files); the schema comes from the files' footers once,
    so no inference runs per batch.
    """
    # A file stream takes one file only as the match of a path pattern.
    pattern = f"{folder.rstrip('/')}/{glob or f'{name}.parque[t]'}"
    schema = spark.read.parquet(pattern).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(pattern)


def stream_log(spark: SparkSession, folder: str, topics: list[str] | None = None,
               name: str = "message_log", glob: str | None = None,
               max_files_per_trigger: int | None = None) -> DataFrame:
    """Unbounded read of the landed log, cut to ``topics`` when given."""
    log = stream_table(spark, folder, name, glob, max_files_per_trigger).select(*LOG_COLUMNS)
    if topics is not None:
        log = log.where(F.col("topic").isin(list(topics)))
    return log


def kafka_log(spark: SparkSession, servers: str, topics: list[str],
              starting: str = "earliest", max_offsets_per_trigger: int | None = None) -> DataFrame:
    """The same log read live from Kafka (needs the Kafka connector on the classpath)."""
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", servers)
              .option("subscribe", ",".join(topics))
              .option("startingOffsets", starting))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", int(max_offsets_per_trigger))
    return reader.load().select(*LOG_COLUMNS)


def slice_options(starting: str, ending: str) -> dict[str, str]:
    """Options of a bounded Kafka read between two offset texts such as ``{"acct_kv":{"0":30,"1":-2}}``.

    Both must name the same partitions, which are the ones that are read.
    """
    first, last = ({t: sorted(map(int, p)) for t, p in json.loads(x).items()} for x in (starting, ending))
    if first != last:
        raise ValueError("both offset texts must name the same partitions")
    return {"assign": json.dumps(first), "startingOffsets": starting, "endingOffsets": ending}


def kafka_slice(spark: SparkSession, servers: str, starting: str, ending: str) -> DataFrame:
    """A bounded part of a Kafka log between two offset texts (needs the Kafka connector on the classpath)."""
    reader = spark.read.format("kafka").option("kafka.bootstrap.servers", servers)
    return reader.options(**slice_options(starting, ending)).load().select(*LOG_COLUMNS)
