"""Streaming jobs over the landed tables of a folder, each run to the end of its input.

Each call works in a fresh run folder under the shared checkpoint root; calling
a job's ``streaming`` function again with the same folder restarts it from its
checkpoint instead.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tidewater.operators import records as rec
from tidewater.sources.streams import stream_log, stream_table
from tidewater.sources.tables import LOG_COLUMNS, read_log, read_table
from tidewater.sinks.batches import read_or_empty
from tidewater.streaming import drain as drain_mod
from tidewater.streaming.consumer import run_tracked_upsert
from tidewater.streaming.fanout import stream_fanout
from tidewater.streaming.landing import drain_backlog, land_topics
from tidewater.streaming.runner import land_batches
from tidewater.streaming.tracking import ledger_summary, track_with_ledger, track_with_text
from tidewater.streaming.upserts import stream_upsert
from tidewater.workspace import new_run_dir

TRACKED_TOPICS = ["acct_kv", "acct_typed"]
QUEUE_COLUMNS = ["msg_id", "queue_id", "queue_offset", "store_timestamp", "body"]
MIRROR_CONSUMER = "acct-mirror-00-001"
# Per-partition row cap and interval of the rate-limited drain.
DRAIN_CAP = 2000
DRAIN_INTERVAL_S = 1.0
# Files per micro-batch when a backlog of landed files is read, so a large
# backlog runs as bounded batches rather than one.
FILES_PER_BATCH = 1000


def _log_stream(spark: SparkSession, tables_dir: str, topics: list[str] | None = None) -> DataFrame:
    return stream_log(spark, tables_dir, topics, max_files_per_trigger=FILES_PER_BATCH)


def _queue_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stream_table(spark, tables_dir, "loan_messages", max_files_per_trigger=FILES_PER_BATCH)


def topic_stream_scan(spark: SparkSession, tables_dir: str, topic: str = "acct_kv") -> DataFrame:
    """Unbounded read of one topic, landed to a table."""
    run = new_run_dir(spark, "topic-scan")
    return land_topics(_log_stream(spark, tables_dir), [topic], f"{run}/landed", f"{run}/checkpoint")


def multi_topic_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tracked topics as one stream with key and value as text."""
    run = new_run_dir(spark, "multi-topic")
    return land_topics(_log_stream(spark, tables_dir), TRACKED_TOPICS, f"{run}/landed", f"{run}/checkpoint",
                       text=True)


def stream_checkpoint_resume(spark: SparkSession, tables_dir: str, workdir: str | None = None) -> DataFrame:
    """Land the tracked topics with a checkpoint; rerunning with ``workdir`` resumes."""
    run = workdir or new_run_dir(spark, "land")
    return land_topics(_log_stream(spark, tables_dir), TRACKED_TOPICS, f"{run}/landed", f"{run}/checkpoint")


def backlog_drain(spark: SparkSession, tables_dir: str, consumer_dir: str | None = None) -> DataFrame:
    """The loan queue from the consumer's checkpoint (earliest at first) to the end of the backlog."""
    base = consumer_dir or new_run_dir(spark, "backlog")
    run_id = uuid.uuid4().hex[:12]
    stream = _queue_stream(spark, tables_dir)
    return drain_backlog(stream, QUEUE_COLUMNS, f"{base}/runs", f"{base}/checkpoint", run_id)


def stream_json_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """kv_target kept current from the acct_kv topic."""
    run = new_run_dir(spark, "kv-upsert")
    current, _ = stream_upsert(_log_stream(spark, tables_dir, ["acct_kv"]), read_table(spark, tables_dir, "kv_target"),
                               rec.KV_MODEL, rec.KV_KEYS, run)
    return current


def stream_typed_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """typed_target kept current from the acct_typed topic."""
    run = new_run_dir(spark, "typed-upsert")
    current, _ = stream_upsert(_log_stream(spark, tables_dir, ["acct_typed"]),
                               read_table(spark, tables_dir, "typed_target"), rec.TYPED_MODEL, rec.TYPED_KEYS, run)
    return current


def stream_document_fanout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loan messages to the archive and the three flat tables; returns the archive."""
    run = new_run_dir(spark, "fanout")
    return stream_fanout(_queue_stream(spark, tables_dir), run)


def stream_offset_tracking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consume the tracked topics from the ledger positions, land them, and save new ledger rows."""
    run = new_run_dir(spark, "tracked")
    ledger = read_table(spark, tables_dir, "offset_ledger")
    land = land_batches(f"{run}/landed")
    stream = _log_stream(spark, tables_dir, TRACKED_TOPICS)
    track_with_ledger(stream, ledger, run, process=lambda df, bid: land(df.select(*LOG_COLUMNS), bid))
    # A consumer that is already at the log's end lands nothing.
    landed = T.StructType([*stream.schema.fields, T.StructField("batch_id", T.LongType())])
    return ledger_summary(read_or_empty(spark, f"{run}/landed", landed), run)


def stream_tracked_upsert(spark: SparkSession, tables_dir: str, workdir: str | None = None) -> DataFrame:
    """kv_target kept current by a continuous consumer of acct_kv that starts at the ledger's positions and saves its own.

    The consumer runs until it has caught up; rerunning with ``workdir`` goes on from there.
    """
    return run_tracked_upsert(_log_stream(spark, tables_dir, ["acct_kv"]), read_table(spark, tables_dir, "offset_ledger"),
                              read_table(spark, tables_dir, "kv_target"), rec.KV_MODEL, rec.KV_KEYS,
                              workdir or new_run_dir(spark, "tracked-upsert"))


def stream_text_offset_tracking(spark: SparkSession, tables_dir: str,
                                consumer: str = MIRROR_CONSUMER) -> DataFrame:
    """Consume the tracked topics from one consumer's saved text; save and return its new text."""
    run = new_run_dir(spark, "text-tracked")
    saved = read_table(spark, tables_dir, "consumer_positions")
    land = land_batches(f"{run}/landed")
    return track_with_text(_log_stream(spark, tables_dir, TRACKED_TOPICS), saved, consumer, run,
                           process=lambda df, bid: land(df.select(*LOG_COLUMNS), bid))


def stream_rate_limited(spark: SparkSession, tables_dir: str, interval_s: float = DRAIN_INTERVAL_S) -> DataFrame:
    """The whole log landed in batches of at most 2,000 rows per partition."""
    run = new_run_dir(spark, "drain")
    landed = drain_mod.drain(spark, read_log(spark, tables_dir), f"{run}/checkpoint", f"{run}/landed",
                             cap=DRAIN_CAP, interval_s=interval_s)
    return landed.select(*LOG_COLUMNS)


__all__ = [
    "backlog_drain",
    "multi_topic_scan",
    "stream_checkpoint_resume",
    "stream_document_fanout",
    "stream_json_upsert",
    "stream_offset_tracking",
    "stream_rate_limited",
    "stream_text_offset_tracking",
    "stream_tracked_upsert",
    "stream_typed_upsert",
    "topic_stream_scan",
]
