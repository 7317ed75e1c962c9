"""Row positions and trailing-window frames that survive a hot series.

A plain ``row_number().over(Window.partitionBy(key))`` sends a whole series to
one task, so a series holding a third of all rows stalls the job. Here
positions come from two balanced pieces:

* counts per (key, bucket), where the bucket is a coarse value that never
  decreases along the series order (a time bucket, an offset bucket). This is a
  partially aggregated, map-side combined count; prefix sums over those counts
  give each bucket's first position;
* a row number inside each (key, bucket), a group bounded by the bucket width.

Copies (rows equal in every column used) are collapsed first, by a grouped
count that combines map-side, and weigh in the positions by their number, so
a group of copies holding a third of all rows is one row until the end.

Trailing frames of ``n`` rows then run over chunks of consecutive positions.
Each distinct row is cut into pieces, one per chunk its positions fall in,
plus warm-up pieces for the chunk after it when it lies within ``n``
positions of that chunk; the pieces are repartitioned by chunk and only then
expanded back to one row per position. Warm-up rows are dropped after the
window.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET = "_bucket"
GROUP = "_group"
POSITION = "_pos"
CHUNK = "_chunk"
WARM = "_warm"
COPIES = "_copies"

DEFAULT_CHUNK_ROWS = 1 << 16


def null_safe_join(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Inner join on ``keys`` where null matches null (a null key is a series of its own)."""
    renamed = right.select(*[F.col(k).alias(f"_rk_{k}") for k in keys],
                           *[c for c in right.columns if c not in keys])
    cond = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_rk_{k}")) for k in keys])
    return left.join(renamed, cond, "inner").drop(*[f"_rk_{k}" for k in keys])


def collapse_copies(df: DataFrame, columns: list[str]) -> DataFrame:
    """One row per distinct value of ``columns`` with its number of copies as ``_copies``."""
    return df.groupBy(*columns).agg(F.count(F.lit(1)).alias(COPIES))


def bucket_starts(df: DataFrame, keys: list[str], weight: str | None = None) -> DataFrame:
    """Per (keys, bucket): row count (sum of ``weight`` if given) and the bucket's first position."""
    rows = F.sum(weight) if weight else F.count(F.lit(1))
    counts = df.groupBy(*keys, BUCKET).agg(rows.cast("long").alias("_bucket_rows"))
    before = Window.partitionBy(*keys).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    return counts.withColumn("_bucket_start", F.coalesce(F.sum("_bucket_rows").over(before), F.lit(0)))


def number_rows(df: DataFrame, keys: list[str], order: list[Column | str], bucket: Column,
                starts: DataFrame | None = None, weight: str | None = None) -> DataFrame:
    """Add ``_pos``: 0-based position of each row within its key, in ``order``.

    With ``weight`` (a copies column), a row stands for that many rows and
    ``_pos`` is the position of its first copy. ``bucket`` must never decrease
    along ``order`` within a key. ``starts`` may be passed when bucket counts
    were already computed over a superset scan; every bucket present in
    ``df`` must then be complete.

    Rows are grouped by a struct of the keys, which is never null and matches
    null keys to each other; the row-number window and the join to the bucket
    starts share that partitioning, so the rows shuffle once.
    """
    group = F.struct(*[F.col(k) for k in keys])
    keyed = df.withColumn(BUCKET, bucket)
    if starts is None:
        starts = bucket_starts(keyed, keys, weight)
    starts = starts.select(group.alias(GROUP), BUCKET, "_bucket_start")
    keyed = keyed.withColumn(GROUP, group)
    inside = Window.partitionBy(GROUP, BUCKET).orderBy(*order)
    if weight:
        earlier = F.sum(weight).over(inside.rowsBetween(Window.unboundedPreceding, -1))
        rank = F.coalesce(earlier, F.lit(0)) + 1
    else:
        rank = F.row_number().over(inside)
    ranked = keyed.withColumn("_rank", rank)
    joined = ranked.join(starts, [GROUP, BUCKET])
    return (joined.withColumn(POSITION, F.col("_bucket_start") + F.col("_rank") - 1)
            .drop("_rank", "_bucket_start", BUCKET, GROUP))


def chunk_pieces(df: DataFrame, lookback: int, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Cut each distinct row (``_pos``, ``_copies``) into per-chunk pieces.

    Output: one row per piece with ``_chunk``, ``_lo``, ``_hi`` (its positions
    ``[_lo, _hi)``) and ``_warm``, true for a warm-up piece that the chunk
    needs for frames reaching back ``lookback`` rows.
    """
    width = max(int(chunk_rows), int(lookback), 1)
    pos, copies = F.col(POSITION), F.col(COPIES)
    first = F.floor(pos / F.lit(width)).cast("long")
    last = F.floor((pos + copies - 1 + F.lit(int(lookback))) / F.lit(width)).cast("long")

    def pieces(c):
        start = c * F.lit(width)
        own = F.struct(c.alias(CHUNK), F.greatest(pos, start).alias("_lo"),
                       F.least(pos + copies, start + F.lit(width)).alias("_hi"), F.lit(False).alias(WARM))
        warm = F.struct(c.alias(CHUNK), F.greatest(pos, start - F.lit(int(lookback))).alias("_lo"),
                        F.least(pos + copies, start).alias("_hi"), F.lit(True).alias(WARM))
        return F.array(own, warm)

    cut = F.filter(F.flatten(F.transform(F.sequence(first, last), pieces)), lambda p: p["_lo"] < p["_hi"])
    return df.select(*[c for c in df.columns if c not in (POSITION, COPIES)], F.inline(cut))


def expand_pieces(pieces: DataFrame, keys: list[str]) -> DataFrame:
    """Spread pieces over tasks by (keys, chunk), then give each position its own row."""
    spread = pieces.repartition(*keys, CHUNK)
    return spread.withColumn(POSITION, F.explode(F.sequence(F.col("_lo"), F.col("_hi") - 1))).drop("_lo", "_hi")


def chunk_window(keys: list[str]) -> Window:
    """The window over one chunk of one series, in position order."""
    return Window.partitionBy(*keys, CHUNK).orderBy(POSITION)
