"""Each job that has reference SQL beside it returns the same rows as DuckDB running that SQL."""

import pytest

from compare import assert_matches_sql
from tidewater.plans import offsets, streams


def test_rate_limited_drain_lands_every_row(spark, sf001):
    assert_matches_sql(streams.stream_rate_limited(spark, sf001, interval_s=0.0), sf001, "stream_rate_limited")
