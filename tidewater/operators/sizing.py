"""Broadcast only what is proven small, and compute small tables once.

A derived table that a job both measures and uses (positions, statistics,
bucket edges) is materialized with ``DataFrame.checkpoint`` in the session's
shared checkpoint folder, so the size check and the later joins read it
instead of recomputing it. It is broadcast to every executor only after a
count proves it small; a larger table goes through an ordinary shuffle join,
where adaptive execution can still split skewed partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.workspace import shared_root

DEFAULT_MAX_BROADCAST_ROWS = 2_000_000


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder now and return the saved copy."""
    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_root(spark))
    return df.checkpoint(eager=True)


def is_small(df: DataFrame, max_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> bool:
    return df.limit(max_rows + 1).count() <= max_rows


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """The materialized ``df``, marked for broadcast when it has at most ``max_rows`` rows."""
    saved = materialize(df)
    return F.broadcast(saved) if is_small(saved, max_rows) else saved
