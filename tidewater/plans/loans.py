"""Loan-document jobs over ``loan_messages`` (compressed loan applications on a queue)."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import documents as docs
from tidewater.operators.applications import merged_applications, with_earlier
from tidewater.sinks.batches import append_catalog_batch, read_or_empty, write_partitions
from tidewater.sources.tables import read_table
from tidewater.workspace import new_run_dir

KEEP = ["msg_id", "queue_id", "queue_offset", "store_timestamp"]


def _messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "loan_messages")


def _parsed(spark: SparkSession, tables_dir: str, keep: list[str] | None = None) -> DataFrame:
    return docs.parse_documents(docs.decoded(_messages(spark, tables_dir), keep=keep or KEEP))


def envelope_unwrap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headline fields of every decodable message's document."""
    return docs.document_summary(_parsed(spark, tables_dir), keep=["msg_id", "queue_id", "queue_offset"])


def envelope_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages whose body does not decode, with the stage that failed."""
    bad = docs.undecodable(_messages(spark, tables_dir), keep=["msg_id", "queue_id", "queue_offset"])
    return bad.select("msg_id", "queue_id", "queue_offset", "reason")


def filter_by_interface(spark: SparkSession, tables_dir: str) -> DataFrame:
    matching = docs.route(_parsed(spark, tables_dir), "doc.interfaceName")
    return matching.select("msg_id", "queue_id", "queue_offset", "doc.request.request_no")


def filter_by_nested_field(spark: SparkSession, tables_dir: str) -> DataFrame:
    matching = docs.route(_parsed(spark, tables_dir), "doc.request.service")
    return matching.select("msg_id", "queue_id", "queue_offset", "doc.request.request_no")


def count_matching(spark: SparkSession, tables_dir: str) -> DataFrame:
    return docs.count_matching(_parsed(spark, tables_dir))


def extract_borrower(spark: SparkSession, tables_dir: str) -> DataFrame:
    return docs.extract_borrower(docs.route(_parsed(spark, tables_dir)))


def explode_contacts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return docs.extract_contacts(docs.route(_parsed(spark, tables_dir)))


def extract_repayment_account(spark: SparkSession, tables_dir: str) -> DataFrame:
    return docs.extract_repayment_account(docs.route(_parsed(spark, tables_dir)))


def borrower_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return docs.borrower_latest(docs.route(_parsed(spark, tables_dir)))


def loan_applications(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per application, with resent messages merged and the borrower's earlier applications counted."""
    parsed = docs.route(_parsed(spark, tables_dir, ["msg_id", "store_timestamp"]))
    return with_earlier(merged_applications(parsed))


def json_schema_infer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leaf paths and types over all decoded documents, to pin the streaming schema."""
    return docs.infer_paths(docs.decoded(_messages(spark, tables_dir), keep=["msg_id"]))


# --- daily batches ------------------------------------------------------------

# Day 0 of the daily loan batches: 2026-03-02 00:00 UTC.
BATCH_EPOCH = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
BORROWER_APPEND_COLUMNS = ["borrower_id_no", "id_no", "name", "age", "mobile_phone"]


ARCHIVE_SCHEMA = "topic string, batch_id bigint, msg_id string, queue_offset bigint, document string"
# Days that the daily jobs write twice, as a retry after a failure would.
RETRIED_DAYS = [0, 1]


def with_day_batch(messages: DataFrame, epoch: dt.datetime = BATCH_EPOCH) -> DataFrame:
    """Add ``batch_id``: whole UTC days from ``epoch`` to ``store_timestamp``."""
    seconds = F.unix_seconds(F.col("store_timestamp")) - F.lit(int(epoch.timestamp()))
    return messages.withColumn("batch_id", F.floor(seconds / F.lit(86_400)).cast("long"))


def _day_messages(spark: SparkSession, tables_dir: str, days: list[int] | None) -> DataFrame:
    msgs = with_day_batch(_messages(spark, tables_dir))
    return msgs if days is None else msgs.where(F.col("batch_id").isin([int(d) for d in days]))


def archive_days(spark: SparkSession, tables_dir: str, archive_path: str, days: list[int] | None = None) -> None:
    """Archive decoded documents of the given days (all by default), one folder per topic and day.

    Writing a day again replaces only that day's folders.
    """
    decoded = docs.decoded(_day_messages(spark, tables_dir, days),
                           keep=["topic", "batch_id", "msg_id", "queue_offset"])
    write_partitions(decoded.select("topic", "batch_id", "msg_id", "queue_offset", "document"),
                     archive_path, ["topic", "batch_id"])


def read_archive(spark: SparkSession, archive_path: str) -> DataFrame:
    """The archive with its partition columns typed as written (``batch_id`` BIGINT)."""
    archive = read_or_empty(spark, archive_path, ARCHIVE_SCHEMA)
    return archive.select("topic", F.col("batch_id").cast("bigint").alias("batch_id"), "msg_id", "queue_offset",
                          "document")


def append_borrowers_days(spark: SparkSession, tables_dir: str, table: str, days: list[int] | None = None,
                          location: str | None = None) -> None:
    """Append the borrower rows of the given days to catalog table ``table`` (created if missing).

    Each day is its own ``batch_id`` partition; appending a day again replaces it.
    """
    parsed = docs.parse_documents(docs.decoded(_day_messages(spark, tables_dir, days), keep=["batch_id"]))
    rows = docs.extract_borrower(docs.route(parsed), keep=["batch_id"])
    append_catalog_batch(spark, table, rows.select(*BORROWER_APPEND_COLUMNS, "batch_id"), location=location)


def append_terms_days(spark: SparkSession, tables_dir: str, table: str, days: list[int] | None = None,
                      location: str | None = None) -> None:
    """Append the loan terms of the given days to catalog table ``table``, as ``append_borrowers_days`` does."""
    parsed = docs.parse_documents(docs.decoded(_day_messages(spark, tables_dir, days), keep=["batch_id"]))
    append_catalog_batch(spark, table, docs.loan_terms(docs.route(parsed), keep=["batch_id"]), location=location)


def parquet_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The archive after every day was written and two days were written again."""
    archive = f"{new_run_dir(spark, 'archive')}/archive"
    archive_days(spark, tables_dir, archive)
    archive_days(spark, tables_dir, archive, RETRIED_DAYS)
    return read_archive(spark, archive)


def catalog_table_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The catalog table of borrowers after every day was appended and two days were appended again."""
    table = f"ods_borrower_{uuid.uuid4().hex[:10]}"
    location = f"{new_run_dir(spark, 'catalog')}/{table}"
    append_borrowers_days(spark, tables_dir, table, location=location)
    append_borrowers_days(spark, tables_dir, table, RETRIED_DAYS, location=location)
    return spark.table(table).select("batch_id", *BORROWER_APPEND_COLUMNS)


def struct_flatten(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The catalog table of loan terms, one row per matching message, after every day was appended."""
    table = f"loan_terms_{uuid.uuid4().hex[:10]}"
    append_terms_days(spark, tables_dir, table, location=f"{new_run_dir(spark, 'catalog')}/{table}")
    return spark.table(table).drop("batch_id")
