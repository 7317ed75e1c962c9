"""Drain a landed log in bounded micro-batches: at most ``cap`` rows per partition each.

Spark's file source can cap files per trigger, and the Kafka source caps
offsets per trigger in total, but neither caps rows per partition. The log's new
rows are therefore numbered within their partition in offset order (with the
skew-safe positions of ``operators.sequence``, copies collapsed) and written
under the checkpoint folder by slice, ``position // cap``. A Structured
Streaming query then lands one slice per trigger.

The query reads a folder with one small file, a turn, for each slice, and takes
one turn per trigger. Its checkpoint says which slices are landed; a replayed
batch overwrites its own partition of the landed table. Each call first compares
the log with the slices, so rows that arrived since the last call get slices of their own.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.operators.sequence import CHUNK, COPIES, chunk_pieces, collapse_copies, number_rows
from tidewater.sinks.batches import read_or_empty
from tidewater.streaming.runner import land_batches, run_paced

SLICE = "_slice"
TURN = T.StructType([T.StructField("id", T.LongType())])
# Width of the offset buckets used to number rows within a partition.
OFFSET_BUCKET = 1 << 16


def read_slices(spark: SparkSession, path: str, log_schema: T.StructType) -> DataFrame:
    """The sliced rows under ``path``, from folders that were written to their end."""
    schema = T.StructType([*log_schema.fields, T.StructField(COPIES, T.LongType()), T.StructField(SLICE, T.LongType())])
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/*/_SUCCESS")
    fs = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    whole = [found.getPath().getParent().toString() for found in fs.globStatus(pattern) or []]
    if not whole:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", path).parquet(*whole).select(*schema.names)


def slice_new_rows(log: DataFrame, cap: int, path: str) -> DataFrame:
    """Write the rows of ``log`` that no slice under ``path`` holds yet as further slices; return all slices.

    Landed copies collapse to one row first; a row whose copies straddle two
    slices is split between them, so each batch lands exactly its share.
    """
    spark, keys = log.sparkSession, ["topic", "partition"]
    known = read_slices(spark, path, log.schema)
    last = known.agg(F.max(SLICE)).first()[0]
    rows = collapse_copies(log, log.columns)
    if last is not None:
        rows = (rows.unionByName(known.select(*log.columns, (-F.col(COPIES)).alias(COPIES)))
                .groupBy(*log.columns).agg(F.sum(COPIES).alias(COPIES)).where(F.col(COPIES) > 0))
    bucket = F.floor(F.col("offset") / F.lit(OFFSET_BUCKET)).cast("long")
    numbered = number_rows(rows, keys, [F.col("offset")], bucket, weight=COPIES)
    pieces = chunk_pieces(numbered, lookback=0, chunk_rows=int(cap))
    number = F.col(CHUNK) + F.lit(0 if last is None else last + 1)
    order = [SLICE, *keys, "offset"]
    (pieces.select(*log.columns, (F.col("_hi") - F.col("_lo")).alias(COPIES), number.alias(SLICE))
     .repartitionByRange(*order).sortWithinPartitions(*order)
     .write.partitionBy(SLICE).parquet(f"{path}/cut={uuid.uuid4().hex}"))
    return read_slices(spark, path, log.schema)


def give_turns(spark: SparkSession, path: str, slices: int, most: int | None) -> int:
    """Add a file under ``path`` for each slice without one, at most ``most``; return how many there are."""
    given = read_or_empty(spark, path, TURN).count()
    due = slices - given if most is None else min(slices - given, most)
    if due > 0:
        spark.range(given, given + due, 1, due).write.mode("append").parquet(path)
    return given + max(due, 0)


def drain(spark: SparkSession, log: DataFrame, checkpoint: str, out_path: str, cap: int = 2000,
          interval_s: float = 1.0, max_batches: int | None = None) -> DataFrame:
    """Land every row of ``log`` into ``out_path`` in batches of at most ``cap`` rows per partition.

    One batch runs per ``interval_s``. A later call with the same folders lands what the
    log has gained since. ``max_batches`` opens only so many further slices
    (a stop that a later call resumes). Returns the landed rows.
    """
    if cap < 1:
        raise ValueError("cap must be at least 1 row per partition")
    slices = slice_new_rows(log, cap, f"{checkpoint}/slices")
    last = slices.agg(F.max(SLICE)).first()[0]
    turns = f"{checkpoint}/turns"
    land = land_batches(out_path)

    def land_slice(_: DataFrame, batch_id: int) -> None:
        # Files of one moment have no fixed order, so the batch's number names the slice, not the file.
        rows = slices.where(F.col(SLICE) == batch_id)
        land(rows.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col(COPIES)))).select(*log.columns), batch_id)

    if give_turns(spark, turns, 0 if last is None else last + 1, max_batches):
        stream = spark.readStream.schema(TURN).option("maxFilesPerTrigger", 1).parquet(turns)
        run_paced(stream, land_slice, f"{checkpoint}/query", interval_s)
    schema = T.StructType(list(log.schema.fields) + [T.StructField("batch_id", T.LongType())])
    return read_or_empty(spark, out_path, schema)
