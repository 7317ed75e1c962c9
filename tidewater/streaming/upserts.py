"""Keep a keyed table current from a JSON topic.

Per micro-batch: parse the payloads against the record model, reject
malformed and empty-key records to a rejects table, reduce the accepted ones to
the latest change per key (with its ordering columns), and land those changes
under the batch's partition of a change table. The current table is the
target with every change applied, latest by (timestamp, partition, offset);
because changes keep their ordering columns, late records and replayed
batches cannot make an older value win. Compacting the change table into the
current table is the same upsert.

Per-batch cost follows the batch size, not the table size.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql import types as T

from tidewater.operators import records as rec
from tidewater.operators.upsert import DEFAULT_ORDER, latest_per_key, upsert
from tidewater.sinks.batches import read_or_empty, write_partitions
from tidewater.streaming.runner import run_to_end, start

REJECT_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()), T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()), T.StructField("reason", T.StringType()),
    T.StructField("batch_id", T.LongType()),
])


def change_schema(model: T.StructType, keys: list[str], log_schema: T.StructType) -> T.StructType:
    values = [f for f in model.fields if f.name not in keys]
    order = [log_schema[c] for c in DEFAULT_ORDER]
    return T.StructType([*[model[k] for k in keys], *values, *order, T.StructField("batch_id", T.LongType())])


def upsert_batch(model: T.StructType, keys: list[str], changes_path: str, rejects_path: str):
    """The foreachBatch function of a keyed-table stream."""
    values = [f.name for f in model.fields if f.name not in keys]

    def on_batch(df: DataFrame, batch_id: int) -> None:
        parsed = rec.classify(rec.parse_records(df, model), model, keys).persist()
        try:
            bid = F.lit(int(batch_id)).cast("long")
            write_partitions(rec.rejects(parsed).withColumn("batch_id", bid), rejects_path, ["batch_id"])
            latest = latest_per_key(rec.accepted(parsed), keys, DEFAULT_ORDER, values, keep_order=True)
            write_partitions(latest.withColumn("batch_id", bid), changes_path, ["batch_id"])
        finally:
            parsed.unpersist()
    return on_batch


def stream_upsert(log_stream: DataFrame, target: DataFrame, model: T.StructType, keys: list[str],
                  workdir: str, timeout_s: float | None = None) -> tuple[DataFrame, DataFrame]:
    """Run the stream to the end; return (current table, rejects).

    Writes ``changes`` and ``rejects`` under ``workdir``, and the compacted
    table as a new version under ``workdir/current``; the checkpoint lives at
    ``workdir/checkpoint``.
    """
    spark = log_stream.sparkSession
    changes_path, rejects_path = f"{workdir}/changes", f"{workdir}/rejects"
    run_to_end(log_stream, upsert_batch(model, keys, changes_path, rejects_path),
               f"{workdir}/checkpoint", timeout_s)
    current = current_table(target, model, keys, workdir, log_stream.schema)
    # Each run compacts into a version of its own; earlier versions stay readable.
    current_path = f"{workdir}/current/run={uuid.uuid4().hex[:12]}"
    current.write.parquet(current_path)
    rejects = (read_or_empty(spark, rejects_path, REJECT_SCHEMA)
               .dropDuplicates(["topic", "partition", "offset"]).drop("batch_id"))
    return spark.read.parquet(current_path), rejects


def current_table(target: DataFrame, model: T.StructType, keys: list[str], workdir: str,
                  log_schema: T.StructType) -> DataFrame:
    """The keyed table as of the last committed batch: ``target`` with every landed change applied."""
    spark = target.sparkSession
    changes = read_or_empty(spark, f"{workdir}/changes", change_schema(model, keys, log_schema))
    return upsert(target, changes.drop("batch_id"), keys, DEFAULT_ORDER)


def start_stream_upsert(log_stream: DataFrame, model: T.StructType, keys: list[str], workdir: str,
                        processing_time: str = "1 second") -> StreamingQuery:
    """Run the keyed-table stream continuously, one micro-batch per trigger.

    Readers see the table through ``current_table``; the caller stops the query.
    """
    return start(log_stream, upsert_batch(model, keys, f"{workdir}/changes", f"{workdir}/rejects"),
                 f"{workdir}/checkpoint", available_now=False, processing_time=processing_time)
