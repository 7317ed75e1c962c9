"""Backtest of the bands: buy below the lower band, sell above the upper one.

Walking a series, only the last signal matters: after a low row there is a position, after a high row there is none. So a
signal acts exactly when it differs from the one before it. Each chunk of a series passes on just its last signal and its number
of opened trades, and a long series is walked by many tasks at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.operators.bands import band_frame
from tidewater.operators.sequence import CHUNK, POSITION, null_safe_join
from tidewater.operators.sizing import broadcast_if_small, materialize

LOW, HIGH = 0, 1
# How far beyond a band a price must lie, as a share of it, so that rounding gives no signal.
MARGIN = 1e-6


def _per_chunk(rows: DataFrame, key: str, **totals: F.Column) -> DataFrame:
    """One row per chunk of each series with the given aggregates, small enough to broadcast in most cases."""
    return rows.groupBy(key, CHUNK).agg(*[c.alias(n) for n, c in totals.items()])


def band_trades(prices: DataFrame, n: int = 20, k: float = 2.0, key: str = "stock_id", time: str = "timestamp",
                price: str = "close_price", **kw) -> DataFrame:
    """Every trade of each series: key, trade (from 1), entry and exit time and price, held and gain.

    The first low row opens a trade, the next high row closes it, and so on. ``held`` counts rows from entry to exit. A
    trade still open at the end has no exit, and a gain on an entry price of 0 is null. ``kw`` are options of ``band_frame``.
    """
    x = F.col(price)
    margin = F.abs(x) * MARGIN
    signal = F.when(F.col("dn") - x > margin, LOW).when(x - F.col("up") > margin, HIGH)
    signals = materialize(band_frame(prices, n, k, key=key, time=time, price=price, **kw)
                          .select(key, CHUNK, POSITION, time, price, signal.alias("signal")).where("signal is not null"))
    chunks, inside = Window.partitionBy(key).orderBy(CHUNK), Window.partitionBy(key, CHUNK).orderBy(POSITION)

    ends = _per_chunk(signals, key, last=F.max_by("signal", POSITION))
    carried = ends.select(key, CHUNK, F.coalesce(F.lag("last").over(chunks), F.lit(HIGH)).alias("carried"))
    before = F.coalesce(F.lag("signal").over(inside), F.col("carried"))
    acts = (null_safe_join(signals, broadcast_if_small(carried), [key, CHUNK])
            .withColumn("before", before).where("signal <> before").drop("before", "carried"))

    opened = _per_chunk(acts, key, opened=F.count_if(F.col("signal") == LOW))
    earlier = F.coalesce(F.sum("opened").over(chunks.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    running = F.count_if(F.col("signal") == LOW).over(inside.rowsBetween(Window.unboundedPreceding, 0))
    numbered = (null_safe_join(acts, broadcast_if_small(opened.select(key, CHUNK, earlier.alias("earlier"))), [key, CHUNK])
                .withColumn("trade", F.col("earlier") + running))

    def side(kind: int) -> F.Column:
        return F.max(F.when(F.col("signal") == kind, F.struct(F.col(POSITION).alias("at"), F.col(time).alias("time"), x.alias("price"))))

    trades = numbered.groupBy(key, "trade").agg(side(LOW).alias("entry"), side(HIGH).alias("exit"))
    return trades.select(
        key, "trade", F.col("entry.time").alias("entry_time"), F.col("entry.price").alias("entry_price"),
        F.col("exit.time").alias("exit_time"), F.col("exit.price").alias("exit_price"),
        (F.col("exit.at") - F.col("entry.at")).alias("held"),
        (F.try_divide(F.col("exit.price"), F.col("entry.price")) - 1).alias("gain"))
