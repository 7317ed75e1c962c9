"""A continuous consumer that keeps a keyed table current and saves its own positions.

The consumer starts at the positions of an offset ledger and goes on as long as it is left running. For each micro-batch
it first lands the changes and rejects, and only then saves the positions it has reached, as a new version
of a small table. A saved position never moves back. If another run has saved positions since, the save is
refused and the consumer stops; its results stay right, since they do not depend on the positions.

What the consumer reads is decided by its first start and its checkpoint, never by saved positions: rows that land late, with offsets
below positions saved meanwhile, still count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tidewater.operators import offsets as off
from tidewater.sinks.batches import path_exists
from tidewater.sinks.versions import VersionConflict, latest_version, publish, read_version
from tidewater.streaming.runner import start
from tidewater.streaming.tracking import from_start, kept_start
from tidewater.streaming.upserts import current_table, upsert_batch


def start_tracked_upsert(log_stream: DataFrame, ledger: DataFrame, model: T.StructType, keys: list[str], workdir: str,
                         positions: str | None = None, processing_time: str = "1 second") -> StreamingQuery:
    """Start the consumer; the caller stops the query. A restart with the same ``workdir`` continues.

    ``positions`` is the folder of saved positions, which other consumers may share. Raises ``VersionConflict`` if
    another run has saved there since this consumer last did; the query ends with that error if it happens while running.
    """
    spark, store = log_stream.sparkSession, positions or f"{workdir}/positions"
    saved = latest_version(spark, store)
    if saved is None:
        begin = off.ledger_positions(ledger).select("topic", "partition", "position")
        saved = publish(spark, store, {"positions": begin.coalesce(1)}, None, consumer=workdir)
    elif saved["consumer"] != workdir and path_exists(spark, f"{workdir}/start/_SUCCESS"):
        raise VersionConflict(f"{saved['consumer']} has changed the positions of {store} since this consumer stopped")
    stream = from_start(log_stream, kept_start(read_version(spark, saved, "positions"), workdir)).drop("_start")
    land = upsert_batch(model, keys, f"{workdir}/changes", f"{workdir}/rejects")

    def on_batch(df: DataFrame, batch_id: int) -> None:
        nonlocal saved
        df.persist()
        try:
            land(df, batch_id)
            reached = off.end_positions(df).withColumnRenamed("position", "_reached")
            merged = (read_version(spark, saved, "positions").join(reached, ["topic", "partition"], "full")
                      .select("topic", "partition", F.greatest("position", "_reached").alias("position")))
            saved = publish(spark, store, {"positions": merged.coalesce(1)}, saved, consumer=workdir, batch=int(batch_id))
        finally:
            df.unpersist()

    return start(stream, on_batch, f"{workdir}/checkpoint", available_now=False, processing_time=processing_time)


def run_tracked_upsert(log_stream: DataFrame, ledger: DataFrame, target: DataFrame, model: T.StructType, keys: list[str],
                       workdir: str, positions: str | None = None) -> DataFrame:
    """Run the consumer until it has caught up with the log, stop it, and return the keyed table."""
    query = start_tracked_upsert(log_stream, ledger, model, keys, workdir, positions, "0 seconds")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    return current_table(target, model, keys, workdir, log_stream.schema)
