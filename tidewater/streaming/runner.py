"""Running Structured Streaming jobs to the end of what is available.

Every job here is ``readStream -> transformations -> writeStream.foreachBatch``
with a checkpoint. Run with ``available_now=True`` a job processes everything
present and stops, which is how backfills, drains and tests run; with a
``processing_time`` trigger the same job runs continuously. A restart with the
same checkpoint continues after the last committed batch.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewater.sinks.batches import write_partitions

BatchFn = Callable[[DataFrame, int], None]


def start(stream: DataFrame, on_batch: BatchFn, checkpoint: str, available_now: bool = True,
          processing_time: str | None = None, name: str | None = None) -> StreamingQuery:
    """Start ``stream`` with ``on_batch`` as its foreachBatch sink and a checkpoint."""
    writer = stream.writeStream.foreachBatch(on_batch).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def run_to_end(stream: DataFrame, on_batch: BatchFn, checkpoint: str, timeout_s: float | None = None,
               name: str | None = None) -> None:
    """Process everything available now, then stop; re-raise a failure of the query."""
    query = start(stream, on_batch, checkpoint, available_now=True, name=name)
    finished = query.awaitTermination(timeout_s) if timeout_s else query.awaitTermination()
    if finished is False:
        query.stop()
        raise TimeoutError(f"stream did not finish within {timeout_s} s")
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"stream failed: {error}")


def run_paced(stream: DataFrame, on_batch: BatchFn, checkpoint: str, interval_s: float) -> None:
    """Process everything available now, one micro-batch per ``interval_s``, then stop."""
    query = start(stream, on_batch, checkpoint, available_now=False,
                  processing_time=f"{round(interval_s * 1000)} milliseconds")
    try:
        query.processAllAvailable()
    finally:
        query.stop()


def land_batches(path: str, transform: Callable[[DataFrame], DataFrame] | None = None,
                 batch_column: str = "batch_id", extra_partitions: list[str] | None = None) -> BatchFn:
    """A foreachBatch function landing each batch under its own partition of ``path``.

    A replayed batch replaces its partition, so the landed table holds every
    input row exactly as often as it occurs, wherever the stream was stopped.
    """
    def on_batch(df: DataFrame, batch_id: int) -> None:
        out = df if transform is None else transform(df)
        out = out.withColumn(batch_column, F.lit(int(batch_id)).cast("long"))
        write_partitions(out, path, [*(extra_partitions or []), batch_column])
    return on_batch
