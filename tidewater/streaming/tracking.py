"""Consumers that keep their own positions, in an offset ledger or as text.

Both jobs start from saved positions, read each partition from its position
(partitions without one from their start) to the end, hand each batch to the
caller's function, and only then save the new positions. A restart continues
from what was saved.

* ``track_with_ledger``: positions in an offset ledger; each micro-batch
  appends one row per partition it read, with a new ``batch_id``.
* ``track_with_text``: positions as text per topic (``0:30,1:33``); each
  micro-batch saves the new text.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.operators import offsets as off
from tidewater.operators.sizing import broadcast_if_small
from tidewater.sinks.batches import path_exists, read_or_empty, write_partitions
from tidewater.streaming.runner import run_to_end

LEDGER_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()), T.StructField("partition", T.IntegerType()),
    T.StructField("from_offset", T.LongType()), T.StructField("until_offset", T.LongType()),
    T.StructField("records", T.LongType()), T.StructField("batch_id", T.LongType()),
    T.StructField("stream_batch", T.LongType()),
])
TEXT_SCHEMA = T.StructType([
    T.StructField("consumer", T.StringType()), T.StructField("topic", T.StringType()),
    T.StructField("offsets", T.StringType()), T.StructField("stream_batch", T.LongType()),
])

START_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()), T.StructField("partition", T.IntegerType()),
    T.StructField("position", T.LongType()),
])

Process = Callable[[DataFrame, int], None]


def kept_start(positions: DataFrame, workdir: str) -> DataFrame:
    """Where this consumer first started, kept beside its checkpoint.

    After a restart the checkpoint says which files are new. Their rows may lie
    below positions saved since, so they are held against the first start only.
    """
    path = f"{workdir}/start"
    if not path_exists(positions.sparkSession, f"{path}/_SUCCESS"):
        positions.select("topic", "partition", "position").write.mode("overwrite").parquet(path)
    return positions.sparkSession.read.schema(START_SCHEMA).parquet(path)


def ledger_summary(landed: DataFrame, workdir: str) -> DataFrame:
    """One row per partition read: its first start, largest offset + 1 and distinct offsets, over all batches."""
    start = landed.sparkSession.read.schema(START_SCHEMA).parquet(f"{workdir}/start")
    return (off.offset_ranges(landed).join(broadcast_if_small(start), ["topic", "partition"], "left")
            .select("topic", "partition", F.coalesce("position", "from_offset").alias("from_offset"), "until_offset", "records"))


def from_start(log_stream: DataFrame, positions: DataFrame) -> DataFrame:
    """Stream rows at or after their partition's start; unsaved partitions pass whole."""
    start = broadcast_if_small(positions.select("topic", "partition", F.col("position").alias("_start")))
    joined = log_stream.join(start, ["topic", "partition"], "left")
    return joined.where(F.col("_start").isNull() | (F.col("offset") >= F.col("_start")))


def track_with_ledger(log_stream: DataFrame, base_ledger: DataFrame, workdir: str,
                      process: Process | None = None, timeout_s: float | None = None) -> DataFrame:
    """Consume from the ledger positions to the end; return this consumer's new ledger rows.

    New ledger rows go to ``workdir/ledger``, after ``process`` has finished
    with the batch. Ledger batch ids continue after the base ledger's largest.
    """
    spark = log_stream.sparkSession
    ledger_path = f"{workdir}/ledger"
    own = read_or_empty(spark, ledger_path, LEDGER_SCHEMA)
    history = base_ledger.select("batch_id", *off.RANGE_COLUMNS).unionByName(
        own.select("batch_id", *off.RANGE_COLUMNS))
    start_positions = off.ledger_positions(history)
    base_max = base_ledger.agg(F.max("batch_id")).first()[0]
    first_id = (int(base_max) + 1) if base_max is not None else 0
    stream = from_start(log_stream, kept_start(start_positions, workdir)).drop("_start")

    def on_batch(df: DataFrame, batch_id: int) -> None:
        df.persist()
        try:
            if process is not None:
                process(df, batch_id)
            current = off.ledger_positions(
                base_ledger.select("batch_id", *off.RANGE_COLUMNS).unionByName(
                    read_or_empty(spark, ledger_path, LEDGER_SCHEMA).where(F.col("stream_batch") < batch_id)
                    .select("batch_id", *off.RANGE_COLUMNS)))
            ranges = off.offset_ranges(df).join(broadcast_if_small(current.select("topic", "partition", "position")),
                                                ["topic", "partition"], "left")
            rows = ranges.select(
                "topic", "partition",
                F.coalesce(F.col("position"), F.col("from_offset")).alias("from_offset"),
                # A later batch may end below an earlier one; a saved position never moves back.
                F.greatest("until_offset", "position").alias("until_offset"), "records",
                F.lit(first_id + int(batch_id)).cast("long").alias("batch_id"),
                F.lit(int(batch_id)).cast("long").alias("stream_batch"))
            write_partitions(rows, ledger_path, ["stream_batch"])
        finally:
            df.unpersist()

    run_to_end(stream, on_batch, f"{workdir}/checkpoint", timeout_s)
    return read_or_empty(spark, ledger_path, LEDGER_SCHEMA)


def track_with_text(log_stream: DataFrame, saved_text: DataFrame, consumer: str, workdir: str,
                    process: Process | None = None, timeout_s: float | None = None) -> DataFrame:
    """Consume from one consumer's saved text to the end; return its new text per topic.

    Raises ``ValueError`` before reading anything when any saved entry of the
    consumer is malformed. The new text covers every partition saved before or
    read now: position = largest offset read + 1, else the saved offset.
    """
    spark = log_stream.sparkSession
    text_path = f"{workdir}/positions"
    mine = saved_text.where(F.col("consumer") == F.lit(consumer))
    entries = off.position_entries(mine.dropDuplicates(["consumer", "topic", "offsets"]), ["consumer", "topic"])
    bad = entries.where(~F.col("valid")).limit(1).collect()
    if bad:
        raise ValueError(f"malformed saved position for {consumer}: {bad[0]['entry']!r}")

    def latest_saved(before: int | None = None) -> DataFrame:
        own = read_or_empty(spark, text_path, TEXT_SCHEMA)
        if before is not None:
            own = own.where(F.col("stream_batch") < before)
        last = own.agg(F.max("stream_batch")).first()[0]
        source = mine if last is None else own.where(F.col("stream_batch") == last)
        positions, _ = off.import_positions(source.select("consumer", "topic", "offsets"))
        return positions.withColumnRenamed("offset", "position")

    stream = from_start(log_stream, kept_start(latest_saved(), workdir)).drop("_start")

    def on_batch(df: DataFrame, batch_id: int) -> None:
        df.persist()
        try:
            if process is not None:
                process(df, batch_id)
            saved = latest_saved(batch_id).drop("consumer")
            read_now = off.end_positions(df)
            # A landed log is not in offset order, so a later batch may end
            # below an earlier one; a saved position never moves back.
            merged = (saved.join(read_now.withColumnRenamed("position", "_read"), ["topic", "partition"], "full")
                      .select("topic", "partition",
                              F.coalesce(F.greatest("_read", "position"), "_read", "position").alias("position")))
            text = off.export_positions(merged)
            write_partitions(text.select(F.lit(consumer).alias("consumer"), "topic", "offsets",
                                         F.lit(int(batch_id)).cast("long").alias("stream_batch")),
                             text_path, ["stream_batch"])
        finally:
            df.unpersist()

    run_to_end(stream, on_batch, f"{workdir}/checkpoint", timeout_s)
    own = read_or_empty(spark, text_path, TEXT_SCHEMA)
    last = own.agg(F.max("stream_batch")).first()[0]
    if last is None:
        return own.drop("stream_batch")
    return own.where(F.col("stream_batch") == last).drop("stream_batch")
