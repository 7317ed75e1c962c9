"""Last-write-wins upserts into keyed tables.

Upserting a stream of changes into a table keyed on ``keys`` has a net effect
that does not depend on how the changes were batched: per key, the latest
change by ``order_by`` wins and replaces every model column, nulls included;
keys without changes keep their row; nothing is deleted.

Both operators are one grouped aggregation of ``max(struct(order, values))``,
so the engine combines map-side before the shuffle and a hot key costs one
partial row per task, not one task for all its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_ORDER = ["timestamp", "partition", "offset"]


def latest_per_key(changes: DataFrame, keys: list[str], order_by: list[str] | None = None,
                   values: list[str] | None = None, keep_order: bool = False) -> DataFrame:
    """One row per key: the change latest by ``order_by`` (ties resolve to the larger values).

    Copies of the same change collapse to one. With ``keep_order`` the
    ordering columns are returned as well.
    """
    order_by = order_by or DEFAULT_ORDER
    values = values if values is not None else [c for c in changes.columns if c not in keys and c not in order_by]
    best = F.max(F.struct(*[F.col(c) for c in order_by], *[F.col(c) for c in values])).alias("_best")
    out = changes.groupBy(*keys).agg(best)
    picked = values + (order_by if keep_order else [])
    return out.select(*keys, *[F.col("_best")[c].alias(c) for c in picked])


def upsert(target: DataFrame, changes: DataFrame, keys: list[str], order_by: list[str] | None = None) -> DataFrame:
    """The target table after applying ``changes`` (columns: the target's).

    Changes carry the key, the model columns and the ``order_by`` columns.
    Target columns outside the changes are kept from the target row, or null
    for a new key. A change replaces even with NULL values.
    """
    order_by = order_by or DEFAULT_ORDER
    values = [c for c in target.columns if c not in keys]
    carried = [c for c in values if c in changes.columns]
    kept = [c for c in values if c not in changes.columns]
    # The target ranks below any change: rank 0 for the table, 1 for changes.
    tgt = target.select(*keys, F.lit(0).alias("_rank"),
                        *[F.lit(None).cast(changes.schema[c].dataType).alias(f"_o{i}")
                          for i, c in enumerate(order_by)],
                        *[F.col(c) for c in carried],
                        F.struct(*[F.col(c) for c in kept]).alias("_kept") if kept else F.lit(None).alias("_kept"))
    chg = changes.select(*keys, F.lit(1).alias("_rank"),
                         *[F.col(c).alias(f"_o{i}") for i, c in enumerate(order_by)],
                         *[F.col(c).cast(target.schema[c].dataType).alias(c) for c in carried],
                         F.lit(None).cast(tgt.schema["_kept"].dataType).alias("_kept"))
    both = tgt.unionByName(chg)
    order_cols = ["_rank"] + [f"_o{i}" for i in range(len(order_by))]
    best = F.max(F.struct(*[F.col(c) for c in order_cols], *[F.col(c) for c in carried])).alias("_best")
    agg = [best]
    if kept:
        agg.append(F.max("_kept").alias("_kept"))
    merged = both.groupBy(*keys).agg(*agg)
    cols = []
    for c in target.columns:
        if c in keys:
            cols.append(F.col(c))
        elif c in carried:
            cols.append(F.col("_best")[c].alias(c))
        else:
            cols.append(F.col("_kept")[c].alias(c))
    return merged.select(*cols)
