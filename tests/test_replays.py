"""Replayed ranges and bounded reads against plain Python, and buckets of offsets with gaps."""

import json
import random
import re
from collections import Counter, defaultdict

import pytest

import brute
from compare import assert_rows_match
from tidewater.operators import offsets as off
from tidewater.plans import offsets
from tidewater.sources.streams import slice_options

LOG, LEDGER = "topic string, partition int, offset long", "batch_id long, topic string, partition int, from_offset long, until_offset long"


def replays(log, ledger):
    records = defaultdict(set)
    for topic, partition, offset in log:
        records[topic, partition].add(offset)
    reads = defaultdict(Counter)
    for batch, topic, partition, start, end in ledger:
        reads[batch, topic, partition].update(o for o in records[topic, partition] if start <= o < end)
    seen, out = defaultdict(set), []
    for (batch, *tp), own in sorted(reads.items()):
        again = seen[tuple(tp)] & set(own)
        extra = sum(own.values()) - len(set(own) - again)
        if extra:
            out.append((batch, *tp, len(again), min(again, default=None), max(again, default=None), extra))
        seen[tuple(tp)] |= set(own)
    return out


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_overlaps_equal_plain_python(spark, folder, request):
    tables = request.getfixturevalue(folder)
    got = offsets.ledger_overlap_replays(spark, tables)
    assert got.columns == ["batch_id", "topic", "partition", "reread", "first_offset", "last_offset", "extra_reads"]
    log = [(r["topic"], r["partition"], r["offset"]) for r in brute.rows(tables, "message_log")]
    ledger = [(r["batch_id"], r["topic"], r["partition"], r["from_offset"], r["until_offset"]) for r in brute.rows(tables, "offset_ledger")]
    assert_rows_match([tuple(r) for r in got.collect()], replays(log, ledger))


@pytest.fixture()
def gappy(monkeypatch):
    """A made-up log with far-off offsets, and ranges that overlap in many ways."""
    monkeypatch.setattr(off, "BUCKET_ROWS", 8)
    draw = random.Random(3)
    log = [("t", p, o) for p in range(2) for o in [*draw.sample(range(1000, 2500), 700), 10**12, 10**15 + p]] * 2
    ends = [draw.choice([0, 10**12, 10**16, *range(900, 2600, 7)]) for _ in range(120)]
    ledger = [(i // 3, "t", i % 2, a, b) for i, (a, b) in enumerate(zip(ends[::2], ends[1::2], strict=True))]
    return log, ledger


def test_overlaps_among_gaps(spark, gappy):
    log, ledger = gappy
    got = off.overlap_replays(spark.createDataFrame(log, LOG), spark.createDataFrame(ledger, LEDGER)).collect()
    assert_rows_match([tuple(r) for r in got], replays(log, ledger))
    reads = Counter((t, p, o) for _, t, p, a, b in ledger for o in {x for u, q, x in log if q == p} if a <= o < b)
    assert sum(r.extra_reads for r in got) == sum(reads.values()) - len(reads)


def test_ranges_and_lag_among_gaps(spark, gappy):
    log, ledger = gappy
    rows = spark.createDataFrame(log, LOG)
    got = off.read_ranges(rows, spark.createDataFrame(ledger, LEDGER), ["batch_id"])
    expected = [(i, t, p, o) for i, _, q, a, b in ledger for t, p, o in log if p == q and a <= o < b]
    assert_rows_match([tuple(r) for r in got.collect()], expected)
    probes = [(str(at), "t", p, at) for p in range(2) for at in (0, 999, 1700, 2499, 10**12, 10**12 + 1, 10**16)]
    lag = off.unread_after(rows, spark.createDataFrame(probes, "consumer string, topic string, partition int, position long"), ["consumer"])
    assert {(r.partition, r.position): r.unread for r in lag.collect()} == {
        (p, at): len({o for _, q, o in log if q == p and o >= at}) for _, _, p, at in probes}


def test_a_far_off_offset_does_not_crowd_a_bucket(spark, gappy):
    rows = spark.createDataFrame(gappy[0], LOG).distinct()
    sizes = off._with_bucket(rows, "offset", off._offset_buckets(rows)).groupBy("partition", "_bkt").count()
    assert sizes.agg({"count": "max"}).first()[0] <= off.CROWDED * off.BUCKET_ROWS


def plans(saved, log, topics=("acct_kv", "acct_typed")):
    ends = {t: {} for t in topics}
    for r in log:
        if r["topic"] in ends:
            ends[r["topic"]][r["partition"]] = max(ends[r["topic"]].get(r["partition"], 0), r["offset"] + 1)
    out, bad = {}, set()
    for r in saved:
        own = out.setdefault(r["consumer"], {})
        if r["topic"] in topics and (r["offsets"] or "").strip(" "):
            for entry in r["offsets"].split(","):
                if not re.fullmatch("[0-9]+:[0-9]+", entry.strip(" ")) or int(entry.split(":")[0]) >= 2**31 or int(entry.split(":")[1]) >= 2**63:
                    bad.add(r["consumer"])
                else:
                    own[r["topic"], int(entry.split(":")[0])] = int(entry.split(":")[1])

    def text(value):
        return json.dumps({t: {str(p): value(t, p) for p in sorted(ends[t])} for t in sorted(topics) if ends[t]}, separators=(",", ":"))

    return [(c, text(lambda t, p, own=own: own.get((t, p), -2)), text(lambda t, p, own=own: max(ends[t][p], own.get((t, p), 0))))
            for c, own in out.items() if c not in bad]


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_read_plans_equal_plain_python(spark, folder, request):
    tables = request.getfixturevalue(folder)
    got = offsets.consumer_read_plan(spark, tables)
    assert got.columns == ["consumer", "starting_offsets", "ending_offsets"]
    expected = plans(brute.rows(tables, "consumer_positions"), brute.rows(tables, "message_log"))
    assert sorted(tuple(r) for r in got.collect()) == sorted(expected) and expected


def test_consumers_without_a_log_have_an_empty_plan(spark):
    saved = spark.createDataFrame([("c", "acct_kv", "0:5")], "consumer string, topic string, offsets string")
    plan, _ = off.read_plan(saved, spark.createDataFrame([], LOG), ["acct_kv"])
    assert [tuple(r) for r in plan.collect()] == [("c", "{}", "{}")]


def test_a_bounded_kafka_read_takes_both_texts():
    start, end = '{"a":{"0":3,"10":-2}}', '{"a":{"0":9,"10":4}}'
    assert slice_options(start, end) == {"assign": '{"a": [0, 10]}', "startingOffsets": start, "endingOffsets": end}
    with pytest.raises(ValueError, match="same partitions"):
        slice_options(start, '{"a":{"0":9}}')
