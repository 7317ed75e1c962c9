"""Fan compressed loan messages out to an archive and three flat tables.

Per micro-batch, with the batch decoded once and persisted:

1. skip the batch when it is empty;
2. append every decoded document, before any routing, to the archive,
   partitioned by topic and batch;
3. send undecodable messages to rejects with the stage that failed;
4. keep loan applications (``interfaceName`` is ``LOAN_INFO_PER_APPLY``); if
   any, append ``ods_borrower``, ``ods_relational_human`` and
   ``ods_repayment_account``.

Each write replaces its own ``batch_id`` partition, so a retried batch leaves
no duplicates. The four outputs agree after a retry but are not committed
atomically.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tidewater.operators import documents as docs_ops
from tidewater.sinks.batches import read_or_empty, write_partitions
from tidewater.streaming.runner import run_to_end, start

KEEP = ["msg_id", "topic", "queue_id", "queue_offset", "store_timestamp"]
ARCHIVE_COLUMNS = ["msg_id", "queue_id", "queue_offset", "store_timestamp", "interfaceName", "document"]
TABLES = ("ods_borrower", "ods_relational_human", "ods_repayment_account")


def fanout_batch(workdir: str, keep: list[str] | None = None):
    keep = keep or KEEP

    def on_batch(df: DataFrame, batch_id: int) -> None:
        dec = docs_ops.decode(df, keep=keep).persist()
        try:
            if dec.isEmpty():
                return
            bid = F.lit(int(batch_id)).cast("long")
            parsed = docs_ops.parse_documents(dec.where(F.col("reason").isNull()))
            archive = parsed.select(*keep, F.col("doc.interfaceName").alias("interfaceName"), "document")
            write_partitions(archive.withColumn("batch_id", bid), f"{workdir}/archive", ["topic", "batch_id"])
            bad = dec.where(F.col("reason").isNotNull()).select(*keep, "reason")
            write_partitions(bad.withColumn("batch_id", bid), f"{workdir}/rejects", ["batch_id"])
            matching = docs_ops.route(parsed).persist()
            try:
                if matching.isEmpty():
                    return
                outputs = {
                    "ods_borrower": docs_ops.extract_borrower(matching),
                    "ods_relational_human": docs_ops.extract_contacts(matching),
                    "ods_repayment_account": docs_ops.extract_repayment_account(matching),
                }
                for name, rows in outputs.items():
                    write_partitions(rows.withColumn("batch_id", bid), f"{workdir}/{name}", ["batch_id"])
            finally:
                matching.unpersist()
        finally:
            dec.unpersist()
    return on_batch


def archive_schema(queue_schema: T.StructType, keep: list[str] | None = None) -> T.StructType:
    keep = keep or KEEP
    return T.StructType([*[queue_schema[c] for c in keep], T.StructField("interfaceName", T.StringType()),
                         T.StructField("document", T.StringType()), T.StructField("batch_id", T.LongType())])


def stream_fanout(queue_stream: DataFrame, workdir: str, timeout_s: float | None = None) -> DataFrame:
    """Run the fan-out to the end; return the archive rows."""
    spark = queue_stream.sparkSession
    run_to_end(queue_stream, fanout_batch(workdir), f"{workdir}/checkpoint", timeout_s)
    archive = read_or_empty(spark, f"{workdir}/archive", archive_schema(queue_stream.schema))
    return archive.select(*ARCHIVE_COLUMNS)


def start_fanout(queue_stream: DataFrame, workdir: str, processing_time: str = "1 second") -> StreamingQuery:
    """Run the fan-out continuously, one micro-batch per trigger; the caller stops the query."""
    return start(queue_stream, fanout_batch(workdir), f"{workdir}/checkpoint", available_now=False,
                 processing_time=processing_time)
