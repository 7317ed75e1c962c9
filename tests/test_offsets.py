"""Offset operators on a small made-up message log, and the text round trip."""

import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from compare import assert_rows_match
from tidewater.operators import offsets as off

LOG_SCHEMA = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"


@pytest.fixture()
def log(spark):
    t = dt.datetime(2026, 3, 2)
    cells = [("topicA", 0, o) for o in range(5)] + [("topicA", 1, o) for o in range(3)] + \
            [("topicB", 0, o) for o in range(2)]
    return spark.createDataFrame([(None, b"x", tp, p, o, t) for tp, p, o in cells], LOG_SCHEMA)


def _positions(spark, rows):
    return spark.createDataFrame(rows, "topic string, partition int, position bigint")


def test_ranges_and_export(spark, log):
    assert_rows_match([tuple(r) for r in off.offset_ranges(log).collect()],
                      [("topicA", 0, 0, 5, 5), ("topicA", 1, 0, 3, 3), ("topicB", 0, 0, 2, 2)])
    text = {r.topic: r.offsets for r in off.export_positions(off.end_positions(log)).collect()}
    assert text == {"topicA": "0:5,1:3", "topicB": "0:2"}


def test_resume(spark, log):
    saved = _positions(spark, [("topicA", 0, 3), ("topicA", 1, 3)])
    got = sorted((r.topic, r.partition, r.offset) for r in off.resume(log, saved).collect())
    assert got == [("topicA", 0, 3), ("topicA", 0, 4), ("topicB", 0, 0), ("topicB", 0, 1)]
    got = sorted((r.topic, r.partition, r.offset) for r in off.resume(log, saved, "skip").collect())
    assert got == [("topicA", 0, 3), ("topicA", 0, 4)]
    empty = _positions(spark, [])
    assert off.resume(log, empty).count() == 10


def test_read_ranges(spark, log):
    ranges = spark.createDataFrame([(1, "topicA", 0, 1, 3), (2, "topicA", 0, 2, 2), (3, "topicA", 0, 1, 3),
                                    (4, "topicB", 0, 0, 99)],
                                   "batch_id bigint, topic string, partition int, from_offset bigint, "
                                   "until_offset bigint")
    got = sorted((r.batch_id, r.topic, r.offset) for r in off.read_ranges(log, ranges, ["batch_id"]).collect())
    assert got == [(1, "topicA", 1), (1, "topicA", 2), (3, "topicA", 1), (3, "topicA", 2),
                   (4, "topicB", 0), (4, "topicB", 1)]


def test_import_rules_and_round_trip(spark, log):
    saved = spark.createDataFrame([
        ("c1", "topicA", " 0:3 , 1:2,0:4"),
        ("c1", "topicB", None),
        ("c2", "topicA", "0:1,x:10"),
        ("c2", "topicB", "6-200"),
        ("c3", "topicA", ""),
        ("c3", "topicB", "7:1.5e3"),
        ("c4", "topicA", "99999999999:1"),
    ], "consumer string, topic string, offsets string")
    positions, rejects = off.import_positions(saved)
    assert sorted(map(tuple, positions.collect())) == [("c1", "topicA", 0, 4), ("c1", "topicA", 1, 2)]
    assert sorted((r.consumer, r.topic) for r in rejects.collect()) == [
        ("c2", "topicA"), ("c2", "topicB"), ("c3", "topicB"), ("c4", "topicA")]
    exported = off.export_positions(off.end_positions(log)).selectExpr("'me' AS consumer", "topic", "offsets")
    back, none = off.import_positions(exported)
    assert none.count() == 0
    assert sorted((r.topic, r.partition, r.offset) for r in back.collect()) == [
        ("topicA", 0, 5), ("topicA", 1, 3), ("topicB", 0, 2)]


def test_ledger_positions_and_gaps(spark):
    ledger = spark.createDataFrame([
        (0, "t", 0, 0, 10), (1, "t", 0, 10, 20), (1, "t", 0, 10, 20), (2, "t", 0, 25, 30), (3, "t", 0, 28, 40),
        (3, "t", 0, 40, 41),
    ], "batch_id bigint, topic string, partition int, from_offset bigint, until_offset bigint")
    assert [tuple(r) for r in off.ledger_positions(ledger).collect()] == [("t", 0, 3, 41)]
    gaps = sorted(tuple(r) for r in off.ledger_gaps(ledger).collect())
    assert gaps == [("t", 0, 2, 20, 25, "hole"), ("t", 0, 3, 30, 28, "overlap")]


def test_unread_after(spark, log):
    probes = spark.createDataFrame([("c", "topicA", 0, 3), ("c", "topicA", 1, 9), ("c", "topicB", 0, -5),
                                    ("c", "topicC", 0, 0)],
                                   "consumer string, topic string, partition int, position bigint")
    got = {(r.topic, r.partition): (r.end_offset, r.lag, r.unread)
           for r in off.unread_after(log, probes, ["consumer"]).collect()}
    assert got == {("topicA", 0): (5, 2, 2), ("topicA", 1): (3, -6, 0), ("topicB", 0): (2, 7, 2),
                   ("topicC", 0): (None, None, 0)}


def test_adjacent_ranges_cover_the_log_once(spark, log):
    cuts = [0, 2, 3, 5]
    rows = [(i, "topicA", 0, a, b) for i, (a, b) in enumerate(zip(cuts, cuts[1:]))]
    ranges = spark.createDataFrame(rows, "batch_id bigint, topic string, partition int, from_offset bigint, "
                                         "until_offset bigint")
    got = sorted(r.offset for r in off.read_ranges(log, ranges).collect())
    assert got == [0, 1, 2, 3, 4]


@settings(max_examples=8, deadline=None)
@given(st.dictionaries(st.integers(0, 2**31 - 1), st.integers(0, 2**63 - 1), min_size=1, max_size=6))
def test_position_text_round_trip(spark, saved):
    positions = spark.createDataFrame([("t", p, o) for p, o in saved.items()],
                                      "topic string, partition int, position bigint")
    text = off.export_positions(positions).selectExpr("'c' AS consumer", "topic", "offsets")
    back, rejects = off.import_positions(text)
    assert rejects.count() == 0
    assert {(r.partition, r.offset) for r in back.collect()} == set(saved.items())
