"""Keyed-record jobs over the landed ``message_log`` and the keyed target tables.

``acct_kv`` carries ``{"value": STRING, "count": INT}`` keyed on ``value``;
``acct_typed`` carries six typed fields keyed on ``(k1, k2)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tidewater.functions.text import payload_text
from tidewater.operators import records as rec
from tidewater.operators.compaction import check_settled, compact
from tidewater.operators.upsert import DEFAULT_ORDER, latest_per_key as latest, upsert
from tidewater.sources.tables import read_log, read_table
from tidewater.workspace import new_run_dir

KV_TOPIC = "acct_kv"
TYPED_TOPIC = "acct_typed"
POS = rec.POSITION_COLUMNS


def payload_to_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every log row with its payload as text (invalid bytes as U+FFFD)."""
    log = read_log(spark, tables_dir)
    return log.select(*POS, payload_text("value").alias("text"))


def json_parse_typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """acct_kv payloads parsed, malformed ones flagged as corrupt with null fields."""
    return rec.parse_report(read_log(spark, tables_dir, [KV_TOPIC]), rec.KV_MODEL)


def drop_keyless_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """acct_typed records unless both key fields are null; only the key fields are parsed, so others may hold anything."""
    keys = T.StructType([f for f in rec.TYPED_MODEL.fields if f.name in rec.TYPED_KEYS])
    parsed = rec.well_formed(read_log(spark, tables_dir, [TYPED_TOPIC]), keys, keep=POS)
    return rec.drop_keyless(parsed, rec.TYPED_KEYS).select(*POS, "k1", "k2")


def conform_to_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Well-formed acct_typed records shaped to the six-type model."""
    parsed = rec.well_formed(read_log(spark, tables_dir, [TYPED_TOPIC]), rec.TYPED_MODEL, keep=POS)
    return rec.conform(parsed, rec.TYPED_MODEL, keep=POS)


def empty_string_to_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Well-formed acct_kv records with ``""`` stored as null."""
    parsed = rec.well_formed(read_log(spark, tables_dir, [KV_TOPIC]), rec.KV_MODEL, keep=POS)
    return rec.empty_to_null(parsed, ["value"]).select(*POS, "value", "count")


def _classified(spark: SparkSession, tables_dir: str, topic: str, model, keys) -> DataFrame:
    parsed = rec.parse_records(read_log(spark, tables_dir, [topic]), model)
    return rec.classify(parsed, model, keys)


def latest_per_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The last accepted acct_kv record per value, with its log position."""
    ok = rec.accepted(_classified(spark, tables_dir, KV_TOPIC, rec.KV_MODEL, rec.KV_KEYS))
    out = latest(ok, rec.KV_KEYS, DEFAULT_ORDER, ["count"], keep_order=True)
    return out.select("value", "count", "timestamp", "partition", "offset")


def upsert_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records refused by both keyed-table streams, one row per log position, with the reason."""
    kv = _classified(spark, tables_dir, KV_TOPIC, rec.KV_MODEL, rec.KV_KEYS)
    typed = _classified(spark, tables_dir, TYPED_TOPIC, rec.TYPED_MODEL, rec.TYPED_KEYS)
    cols = [*POS, "status", "reason"]
    return rec.rejects(kv.select(*cols).unionByName(typed.select(*cols)))


def keyed_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch upsert of acct_typed records into typed_target; writes the new table and rejects."""
    classified = _classified(spark, tables_dir, TYPED_TOPIC, rec.TYPED_MODEL, rec.TYPED_KEYS).persist()
    try:
        target = read_table(spark, tables_dir, "typed_target")
        changes = rec.accepted(classified).select(*rec.TYPED_MODEL.fieldNames(), *DEFAULT_ORDER)
        table = upsert(target, changes, rec.TYPED_KEYS, DEFAULT_ORDER)
        run = new_run_dir(spark, "keyed-upsert")
        rec.rejects(classified).write.parquet(f"{run}/rejects")
        table.write.parquet(f"{run}/table")
    finally:
        classified.unpersist()
    return spark.read.parquet(f"{run}/table")


def kv_change_compaction(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Fold the change batches of the keyed table into its current rows, as a new version of the table.

    A later run with the same ``root`` reads only batches that came since. The result is proved by folding everything again.
    """
    changes, current = read_table(spark, tables_dir, "kv_changes"), read_table(spark, tables_dir, "kv_current")
    columns = ["value", "count", *DEFAULT_ORDER, "batch_id"]
    table = compact(spark, root or f"{new_run_dir(spark, 'compaction')}/table", changes.select(*columns), rec.KV_KEYS, current.select(*columns))
    check_settled(table, changes, rec.KV_KEYS)
    return table


__all__ = [
    "conform_to_model",
    "drop_keyless_rows",
    "empty_string_to_null",
    "json_parse_typed",
    "keyed_upsert",
    "kv_change_compaction",
    "latest_per_key",
    "payload_to_text",
    "upsert_rejects",
]
