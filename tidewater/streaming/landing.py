"""Streams that land a log or a queue into a table.

* ``land_topics``: one or several topics of the message log, optionally with
  key and value as text, into a landed table;
* ``drain_backlog``: a queue read from its earliest position to the end of
  what is present, then stop; the rows of that run are returned.

The landed table is partitioned by ``batch_id``; a restart continues after the
last committed batch and a replayed batch overwrites itself.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tidewater.functions.text import payload_text
from tidewater.sinks.batches import read_or_empty
from tidewater.streaming.runner import land_batches, run_to_end, start


def as_text(df: DataFrame) -> DataFrame:
    """Key and value as UTF-8 text; invalid bytes become U+FFFD, null stays null."""
    return df.select(payload_text("key").alias("key"), payload_text("value").alias("value"),
                     *[c for c in df.columns if c not in ("key", "value")])


def landed_schema(stream: DataFrame, transform: Callable[[DataFrame], DataFrame] | None) -> T.StructType:
    spark = stream.sparkSession
    empty = spark.createDataFrame([], stream.schema)
    return (transform(empty) if transform else empty).schema


def land_stream(stream: DataFrame, out_path: str, checkpoint: str,
                transform: Callable[[DataFrame], DataFrame] | None = None,
                timeout_s: float | None = None) -> DataFrame:
    """Run ``stream`` to the end into ``out_path``; return the landed rows (without batch_id)."""
    spark: SparkSession = stream.sparkSession
    schema = landed_schema(stream, transform)
    run_to_end(stream, land_batches(out_path, transform), checkpoint, timeout_s)
    full = T.StructType(list(schema.fields) + [T.StructField("batch_id", T.LongType())])
    return read_or_empty(spark, out_path, full).drop("batch_id")


def land_topics(log_stream: DataFrame, topics: list[str], out_path: str, checkpoint: str,
                text: bool = False, timeout_s: float | None = None) -> DataFrame:
    """Land the rows of ``topics`` (exact, case-sensitive names) from a log stream."""
    picked = log_stream.where(F.col("topic").isin(list(topics)))
    return land_stream(picked, out_path, checkpoint, as_text if text else None, timeout_s)


def drain_backlog(queue_stream: DataFrame, columns: list[str], out_root: str, checkpoint: str,
                  run_id: str, timeout_s: float | None = None) -> DataFrame:
    """Read a queue from its checkpointed position to the end of the backlog, then stop.

    One checkpoint per consumer. Rows of this run land under
    ``out_root/run=<run_id>``; a second run with no new data returns no rows.
    """
    out_path = f"{out_root}/run={run_id}"
    return land_stream(queue_stream.select(*columns), out_path, checkpoint, None, timeout_s)


def start_landing(stream: DataFrame, out_path: str, checkpoint: str,
                  transform: Callable[[DataFrame], DataFrame] | None = None,
                  processing_time: str = "1 second") -> StreamingQuery:
    """Land ``stream`` continuously, one micro-batch per trigger; the caller stops the query."""
    return start(stream, land_batches(out_path, transform), checkpoint, available_now=False,
                 processing_time=processing_time)
