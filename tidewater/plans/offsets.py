"""Offset jobs over ``message_log``, ``offset_ledger`` and ``consumer_positions``.

The consumer of ``acct_kv`` and ``acct_typed`` saves its progress in the
offset ledger; other consumers save position text per topic.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import offsets as off
from tidewater.operators.sizing import broadcast_if_small
from tidewater.sinks.batches import append
from tidewater.sources.tables import read_log, read_table
from tidewater.workspace import new_run_dir

TRACKED_TOPICS = ["acct_kv", "acct_typed"]
MIRROR_CONSUMER = "acct-mirror-00-001"


def log_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per log position; copies landed more than once collapse.

    Rows at the same (topic, partition, offset) are whole copies, so a plain
    distinct over the six columns keeps one per position, as a hash
    aggregation that also drops copies map-side.
    """
    return read_log(spark, tables_dir).distinct()


def batch_offset_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The offset range the whole log covers in each topic and partition."""
    return off.offset_ranges(read_log(spark, tables_dir))


def offsets_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each topic's end positions as text, ``0:30,1:33``."""
    return off.export_positions(off.end_positions(read_log(spark, tables_dir)))


def offsets_import(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Saved position text as rows; rows with malformed text are written to rejects."""
    saved = read_table(spark, tables_dir, "consumer_positions")
    positions, rejects = off.import_positions(saved)
    rejects.write.mode("overwrite").parquet(f"{new_run_dir(spark, 'offsets-import')}/rejects")
    return positions.select("consumer", "topic", "partition", "offset")


def ledger_current_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return off.ledger_positions(read_table(spark, tables_dir, "offset_ledger"))


def ledger_continuity_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return off.ledger_gaps(read_table(spark, tables_dir, "offset_ledger"))


def consumer_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each consumer's saved positions trail the log's end, per partition."""
    positions, _ = off.import_positions(read_table(spark, tables_dir, "consumer_positions"))
    probes = positions.withColumnRenamed("offset", "position")
    log = read_log(spark, tables_dir).select("topic", "partition", "offset")
    return off.unread_after(log, probes, ["consumer"])


def resume_from_offsets(spark: SparkSession, tables_dir: str, unknown: str = "read") -> DataFrame:
    """Tracked topics from each partition's ledger position onward."""
    positions = off.ledger_positions(read_table(spark, tables_dir, "offset_ledger"))
    return off.resume(read_log(spark, tables_dir, TRACKED_TOPICS), positions, unknown)


def saved_positions(spark: SparkSession, tables_dir: str, consumer: str) -> DataFrame:
    """One consumer's saved positions; raises ``ValueError`` on any malformed entry."""
    saved = read_table(spark, tables_dir, "consumer_positions").where(F.col("consumer") == F.lit(consumer))
    entries = off.position_entries(saved.dropDuplicates(["consumer", "topic", "offsets"]), ["consumer", "topic"])
    bad = entries.where(~F.col("valid")).limit(1).collect()
    if bad:
        raise ValueError(f"malformed saved position for {consumer}: {bad[0]['entry']!r}")
    positions, _ = off.import_positions(saved)
    return positions.select("topic", "partition", F.col("offset").alias("position"))


def resume_from_positions(spark: SparkSession, tables_dir: str, consumer: str = MIRROR_CONSUMER) -> DataFrame:
    """Tracked topics from one consumer's saved text; unsaved partitions are read whole."""
    positions = saved_positions(spark, tables_dir, consumer)
    return off.resume(read_log(spark, tables_dir, TRACKED_TOPICS), positions, "read")


def offset_range_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay of every ledger range, tagged with its batch_id."""
    ledger = read_table(spark, tables_dir, "offset_ledger")
    return off.read_ranges(read_log(spark, tables_dir), ledger, carry=["batch_id"])


def offset_ledger_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the tracked topics from the ledger positions to the end, land them, then
    append one ledger row per partition read; return the ledger after the write."""
    ledger = read_table(spark, tables_dir, "offset_ledger").select("batch_id", *off.RANGE_COLUMNS)
    positions = off.ledger_positions(ledger)
    rows = off.resume(read_log(spark, tables_dir, TRACKED_TOPICS), positions, "read")
    run = new_run_dir(spark, "ledger-write")
    rows.write.mode("overwrite").parquet(f"{run}/batch")
    batch = spark.read.parquet(f"{run}/batch")
    next_id = ledger.agg(F.max("batch_id")).first()[0]
    next_id = 0 if next_id is None else int(next_id) + 1
    ranges = off.offset_ranges(batch).join(broadcast_if_small(positions.select("topic", "partition", "position")),
                                           ["topic", "partition"], "left")
    new_rows = ranges.select(F.lit(next_id).cast("long").alias("batch_id"), "topic", "partition",
                             F.coalesce("position", "from_offset").alias("from_offset"), "until_offset")
    ledger_path = f"{run}/ledger"
    append(ledger, ledger_path)
    append(new_rows, ledger_path)
    return spark.read.parquet(ledger_path)


# The consumer's start instant for the latest position: 2026-03-20 00:00 UTC.
QUEUE_START = dt.datetime(2026, 3, 20, tzinfo=dt.timezone.utc)


def start_position_scan(spark: SparkSession, tables_dir: str, position: str = "latest",
                        start: dt.datetime = QUEUE_START) -> DataFrame:
    """The loan queue from its earliest position, or from the latest one at start time ``start``.

    Latest: per queue, rows at or above the smallest offset stored at or after
    ``start``; a queue with nothing stored since gives no rows.
    """
    cols = ["msg_id", "queue_id", "queue_offset", "store_timestamp", "body"]
    queue = read_table(spark, tables_dir, "loan_messages").select(*cols)
    if position == "earliest":
        return queue
    if position != "latest":
        raise ValueError("position must be 'earliest' or 'latest'")
    first = (queue.where(F.col("store_timestamp") >= F.lit(start))
             .groupBy("queue_id").agg(F.min("queue_offset").alias("_first")))
    joined = queue.join(broadcast_if_small(first), "queue_id")
    return joined.where(F.col("queue_offset") >= F.col("_first")).select(*cols)


def ledger_hole_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log records inside the ledger's holes, which the consumer never read, with the
    batch that skipped them; for reprocessing after a lost commit."""
    holes = off.hole_ranges(read_table(spark, tables_dir, "offset_ledger"))
    return off.read_ranges(read_log(spark, tables_dir, TRACKED_TOPICS), holes, carry=["batch_id"])


def ledger_overlap_replays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per batch, the log records it read again because commits were replayed."""
    return off.overlap_replays(read_log(spark, tables_dir), read_table(spark, tables_dir, "offset_ledger"))


def consumer_read_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Start and end offset texts of each consumer's bounded read; saved rows with malformed text are written to rejects."""
    plan, rejects = off.read_plan(read_table(spark, tables_dir, "consumer_positions"), read_log(spark, tables_dir), TRACKED_TOPICS)
    rejects.write.parquet(f"{new_run_dir(spark, 'read-plan')}/rejects")
    return plan
