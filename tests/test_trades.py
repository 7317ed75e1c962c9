"""Backtest of the bands against a plain loop over each series, also when a series is cut into many chunks."""

import datetime as dt
import math
import random
from collections import defaultdict

import pytest

import brute
from compare import assert_rows_match
from tidewater.operators.trades import band_trades


def walked(rows, n=20):
    series = defaultdict(list)
    for stock, time, price in rows:
        if time is not None and price is not None:
            series[stock].append((time, price))
    out = []
    for stock, own in series.items():
        own.sort()
        entry, trade = None, 0
        for i, (time, x) in enumerate(own):
            frame = [p for _, p in own[max(0, i - n + 1):i + 1]]
            mean = math.fsum(frame) / len(frame)
            width = 2 * math.sqrt(math.fsum((p - mean) ** 2 for p in frame) / len(frame))
            if entry is None and mean - width - x > 1e-6 * abs(x):
                entry, trade = i, trade + 1
            elif entry is not None and x - mean - width > 1e-6 * abs(x):
                first = own[entry]
                out.append((stock, trade, *first, time, x, i - entry, x / first[1] - 1 if first[1] else None))
                entry = None
        if entry is not None:
            out.append((stock, trade, *own[entry], None, None, None, None))
    return out


def test_a_hot_series_is_walked_in_chunks(spark):
    draw, start = random.Random(5), dt.datetime(2026, 1, 1)
    # Made-up prices that jump now and then, with zeros, repeats and a series without an id.
    rows = [(stock, start + dt.timedelta(minutes=i // 2), float(draw.choice([0, 10, 11, 12, 12, 13, 40, -20])))
            for stock, size in ((1, 3000), (2, 50), (None, 200), (3, 1)) for i in range(size)]
    prices = spark.createDataFrame(rows, "stock_id long, timestamp timestamp_ntz, close_price double").repartition(5)
    got = band_trades(prices.selectExpr("stock_id", "cast(timestamp as timestamp) timestamp", "close_price"), 5, chunk_rows=64, bucket_rows=100)
    assert_rows_match([tuple(r) for r in got.collect()], walked(rows, 5))


def test_no_signals_give_no_trades(spark):
    rows = [(1, dt.datetime(2026, 1, d), 5.0) for d in range(1, 30)]
    assert band_trades(spark.createDataFrame(rows, "stock_id long, timestamp timestamp, close_price double")).count() == 0
