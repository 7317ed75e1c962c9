"""Fold the change batches of a keyed table into its current rows.

Streams write what each batch changed to a change table. Folding takes, per key, the
latest of the current row and all changes, so batches may be folded one by one, in any order, or
again, and the table comes out the same. A version of the table remembers which batches it holds, and the next run reads only the others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.sizing import broadcast_if_small
from tidewater.operators.upsert import DEFAULT_ORDER
from tidewater.sinks.versions import latest_version, publish, read_version

CHANGED = "changed"


def fold(current: DataFrame, changes: DataFrame, keys: list[str], order_by: list[str] | None = None) -> DataFrame:
    """The current table after ``changes``, with ``changed`` true for rows that a change replaced or added.

    Both tables have the same columns. The row latest by ``order_by`` stays, the current one on a full tie; its nulls
    overwrite. Copies of a change act once and nothing is deleted. The aggregation combines map-side, so a frequent key costs one row per task.
    """
    order = order_by or DEFAULT_ORDER
    values = [c for c in current.columns if c not in keys and c not in order]
    rows = (current.withColumn(CHANGED, F.lit(False))
            .unionByName(changes.select(*current.columns).withColumn(CHANGED, F.lit(True))))
    best = F.max(F.struct(*order, (~F.col(CHANGED)).alias("_kept"), *values)).alias("_best")
    return (rows.groupBy(*keys).agg(best)
            .select(*[F.col(c) if c in keys else F.col("_best")[c].alias(c) for c in current.columns],
                    (~F.col("_best._kept")).alias(CHANGED)))


def unfolded(changes: DataFrame, folded: DataFrame, batch: str = "batch_id") -> DataFrame:
    """The changes of batches that are not in ``folded``."""
    return changes.join(broadcast_if_small(folded.select(batch).distinct()), batch, "left_anti").select(*changes.columns)


def compact(spark: SparkSession, root: str, changes: DataFrame, keys: list[str], first: DataFrame | None = None,
            order_by: list[str] | None = None, batch: str = "batch_id") -> DataFrame:
    """Fold every new batch of ``changes`` into the versioned table under ``root`` and return the table.

    ``first`` is the table before the first version. Without new batches no version is written. Readers see the new
    version once it is complete; a run that another one overtook fails with ``VersionConflict`` and may simply run again.
    """
    version = latest_version(spark, root)
    if version is None:
        if first is None:
            raise ValueError(f"{root} has no version yet: pass the table to start from")
        current, due = first, changes
        batches = changes.select(batch).distinct()
    else:
        current, done = read_version(spark, version, "current"), read_version(spark, version, "folded")
        due = unfolded(changes, done, batch)
        fresh = due.select(batch).distinct()
        if fresh.isEmpty():
            return current
        batches = done.unionByName(fresh)
    table = fold(current, due, keys, order_by).drop(CHANGED)
    return read_version(spark, publish(spark, root, {"current": table, "folded": batches}, version), "current")


def check_settled(current: DataFrame, changes: DataFrame, keys: list[str], order_by: list[str] | None = None) -> None:
    """Fold all ``changes`` into ``current`` once more and fail if that changes any row."""
    moved = fold(current, changes, keys, order_by).where(CHANGED).limit(1).collect()
    if moved:
        raise ValueError(f"the compacted table is not settled: {moved[0].asDict()}")
