"""Keyed-record jobs against plain-Python versions of the rules, and the golden keyed cases."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

import brute
from compare import assert_rows_match
from tidewater.functions.text import payload_text
from tidewater.operators import records as rec
from tidewater.operators.upsert import latest_per_key, upsert
from tidewater.plans import keyed, streams


@pytest.fixture(scope="module")
def log01(sf01):
    return brute.rows(sf01, "message_log")


def _of(log, topic):
    return [r for r in log if r["topic"] == topic]


def test_payload_to_text(spark, sf01, log01):
    expected = [(r["topic"], r["partition"], r["offset"], brute.text_of(r["value"])) for r in log01]
    assert_rows_match([tuple(r) for r in keyed.payload_to_text(spark, sf01).collect()], expected)


def test_multi_topic_scan(spark, sf01, log01):
    expected = [(brute.text_of(r["key"]), brute.text_of(r["value"]), r["topic"], r["partition"], r["offset"],
                 r["timestamp"]) for r in log01 if r["topic"] in ("acct_kv", "acct_typed")]
    assert_rows_match([tuple(r) for r in streams.multi_topic_scan(spark, sf01).collect()], expected)


def test_json_parse_typed(spark, sf01, log01):
    expected = []
    for r in _of(log01, "acct_kv"):
        state, parsed = brute.parse(r["value"], brute.KV)
        parsed = parsed or {"value": None, "count": None}
        expected.append((r["topic"], r["partition"], r["offset"], parsed["value"], parsed["count"],
                         state == "malformed"))
    assert_rows_match([tuple(r) for r in keyed.json_parse_typed(spark, sf01).collect()], expected)


def test_drop_keyless_and_conform(spark, sf01, log01):
    keep, conformed = [], []
    for r in _of(log01, "acct_typed"):
        state, p = brute.parse(r["value"], brute.TYPED[:2])
        if state == "ok" and (p["k1"] is not None or p["k2"] is not None):
            keep.append((r["topic"], r["partition"], r["offset"], p["k1"], p["k2"]))
        state, p = brute.parse(r["value"], brute.TYPED)
        if state != "ok":
            continue
        pos = (r["topic"], r["partition"], r["offset"])
        conformed.append(pos + tuple(p[n] for n, _ in brute.TYPED))
    assert_rows_match([tuple(r) for r in keyed.drop_keyless_rows(spark, sf01).collect()], keep)
    assert_rows_match([tuple(r) for r in keyed.conform_to_model(spark, sf01).collect()], conformed)


def test_empty_string_to_null(spark, sf01, log01):
    expected = []
    for r in _of(log01, "acct_kv"):
        state, p = brute.parse(r["value"], brute.KV)
        if state == "ok":
            expected.append((r["topic"], r["partition"], r["offset"], None if p["value"] == "" else p["value"],
                             p["count"]))
    assert_rows_match([tuple(r) for r in keyed.empty_string_to_null(spark, sf01).collect()], expected)


def test_latest_per_key(spark, sf01, log01):
    best = {}
    for r in _of(log01, "acct_kv"):
        status, _, p = brute.classify(r["value"], brute.KV, ["value"])
        if status != "accepted":
            continue
        order = (r["timestamp"], r["partition"], r["offset"])
        if p["value"] not in best or order > best[p["value"]][0]:
            best[p["value"]] = (order, p["count"])
    expected = [(k, c, *o) for k, (o, c) in best.items()]
    assert_rows_match([tuple(r) for r in keyed.latest_per_key(spark, sf01).collect()], expected)


def test_upsert_rejects(spark, sf01, log01):
    seen = {}
    for r in log01:
        model = {"acct_kv": (brute.KV, ["value"]), "acct_typed": (brute.TYPED, ["k1", "k2"])}.get(r["topic"])
        if model is None:
            continue
        status, reason, _ = brute.classify(r["value"], *model)
        if status == "rejected":
            seen[(r["topic"], r["partition"], r["offset"])] = reason
    expected = [k + (v,) for k, v in seen.items()]
    assert_rows_match([tuple(r) for r in keyed.upsert_rejects(spark, sf01).collect()], expected)


def test_keyed_upsert_batch_and_stream(spark, sf01, log01):
    typed = _of(log01, "acct_typed")
    expected = brute.upsert(brute.rows(sf01, "typed_target"), typed, brute.TYPED, ["k1", "k2"])
    assert_rows_match([tuple(r) for r in keyed.keyed_upsert(spark, sf01).collect()], expected)
    assert_rows_match([tuple(r) for r in streams.stream_typed_upsert(spark, sf01).collect()], expected)


def test_stream_json_upsert(spark, sf01, log01):
    expected = brute.upsert(brute.rows(sf01, "kv_target"), _of(log01, "acct_kv"), brute.KV, ["value"])
    assert_rows_match([tuple(r) for r in streams.stream_json_upsert(spark, sf01).collect()], expected)


def test_keyed_jobs_on_odd_tables(spark, odd):
    log = brute.rows(odd, "message_log")
    expected = brute.upsert(brute.rows(odd, "kv_target"), _of(log, "acct_kv"), brute.KV, ["value"])
    assert_rows_match([tuple(r) for r in streams.stream_json_upsert(spark, odd).collect()], expected)
    expected = brute.upsert(brute.rows(odd, "typed_target"), _of(log, "acct_typed"), brute.TYPED, ["k1", "k2"])
    assert_rows_match([tuple(r) for r in keyed.keyed_upsert(spark, odd).collect()], expected)


# --- golden keyed cases (messages made up for the test) -------------------------

KV_MESSAGES = [
    b'{"value":"aa","count":1}',
    b'{"value":"aa","count":2,"extra":1}',
    b'{"value":"bb","count":5}',
    b'{"value":"bb"}',
    b'{"count":3}',
    b'{"value":"","count":4}',
    b'{"value":" ","count":6}',
    b'{"value":"aa","count":"x"}',
    b'not json',
    b'{"Value":"cc","count":8}',
]


def _log(spark, payloads, topic="acct_kv"):
    t0 = dt.datetime(2026, 3, 2)
    data = [(None, p, topic, 0, i, t0 + dt.timedelta(seconds=i)) for i, p in enumerate(payloads)]
    return spark.createDataFrame(data, "key binary, value binary, topic string, partition int, offset bigint, "
                                       "timestamp timestamp")


def test_golden_keyed_records(spark):
    classified = rec.classify(rec.parse_records(_log(spark, KV_MESSAGES), rec.KV_MODEL), rec.KV_MODEL, ["value"])
    changes = rec.accepted(classified).select("value", "count", "timestamp", "partition", "offset")
    empty = spark.createDataFrame([], "value string, count int")
    table = upsert(empty, changes, ["value"])
    assert sorted(map(tuple, table.collect()), key=repr) == sorted([("aa", 2), ("bb", None), (" ", 6)], key=repr)
    rejected = {r.offset: r.reason for r in rec.rejects(classified).collect()}
    assert rejected == {5: "null_key", 7: "malformed", 8: "malformed"}


def test_six_types_keep_precision_and_nulls(spark):
    payloads = [
        b'{"k1":"a","k2":1,"l":9007199254740993,"f":1.5,"d":0.1,"b":true}',
        b'{"k1":"a","k2":2,"l":null,"f":null,"d":null,"b":null}',
        b'{"k1":"a","k2":3,"l":1,"f":2.0,"d":3.0,"b":"true"}',
        b'{"k1":"a","k2":4,"l":99999999999999999999}',
        b'{"k1":"","k2":5,"l":1}',
        b'{"k2":6}',
        b'{"l":7}',
    ]
    classified = rec.classify(rec.parse_records(_log(spark, payloads, "acct_typed"), rec.TYPED_MODEL),
                              rec.TYPED_MODEL, rec.TYPED_KEYS)
    got = {r.offset: (r.status, r.reason) for r in classified.collect()}
    assert got == {0: ("accepted", None), 1: ("accepted", None), 2: ("rejected", "malformed"),
                   3: ("rejected", "malformed"), 4: ("rejected", "null_key"), 5: ("rejected", "null_key"),
                   6: ("dropped", None)}
    ok = {r.k2: r for r in rec.accepted(classified).collect()}
    assert ok[1].l == 9007199254740993 and ok[1].b is True and ok[1].f == 1.5
    assert ok[2].l is None and ok[2].f is None and ok[2].d is None and ok[2].b is None


def test_upsert_is_idempotent_and_order_free(spark):
    target = spark.createDataFrame([("k", 1), ("z", 9)], "value string, count int")
    t = dt.datetime(2026, 3, 2)
    changes = spark.createDataFrame([("k", 5, t, 0, 3), ("k", 2, t, 0, 1), ("n", None, t, 1, 0)],
                                    "value string, count int, timestamp timestamp, partition int, offset bigint")
    once = upsert(target, changes, ["value"])
    twice = upsert(once, changes, ["value"])
    expected = [("k", 5), ("z", 9), ("n", None)]
    assert_rows_match([tuple(r) for r in once.collect()], expected)
    assert_rows_match([tuple(r) for r in twice.collect()], expected)
    shuffled = upsert(target, changes.repartition(3).orderBy(F.rand(7)), ["value"])
    assert_rows_match([tuple(r) for r in shuffled.collect()], expected)
    latest = latest_per_key(changes, ["value"], keep_order=False)
    assert_rows_match([tuple(r) for r in latest.collect()], [("k", 5), ("n", None)])


def test_drop_keyless_refuses_empty_keys(spark):
    with pytest.raises(ValueError):
        rec.drop_keyless(spark.createDataFrame([("a",)], "v string"), [])


def test_odd_json_and_bytes(spark):
    # Made-up payloads: what follows an object, words for numbers, and broken UTF-8.
    cases = [(b'{"k1":"a","k2":1}', False), (b'{"k1":"a"}{"k1":"b"}', True), (b'{"k1":"a"} xx', True), (b' {"k1":"a"} ', False),
             (b'{"d":"NaN"}', True), (b'{"f":"Infinity"}', True), (b'{"f":1e40}', False), (b'{"d":NaN}', True)]
    log = spark.createDataFrame([(i, bytearray(v)) for i, (v, _) in enumerate(cases)], "offset long, value binary")
    got = {r.offset: r.malformed for r in rec.parse_records(log, rec.TYPED_MODEL, keep=["offset"]).collect()}
    assert got == {i: bad for i, (_, bad) in enumerate(cases)}
    raw = [(b"\xe4\xb8", "�" * 2), (b"a\xc3\xa9\xffb", "aé�b"), (b"\xf0\x9f\x99\x82\x80", "\U0001f642�"), (b"\xed\xa0\x80", "�" * 3),
           (b"", ""), ("Ā€".encode() + b"\xe4", "Ā€�")]
    texts = spark.createDataFrame([(i, bytearray(b)) for i, (b, _) in enumerate(raw)], "i int, b binary")
    assert {r.i: r.t for r in texts.select("i", payload_text("b").alias("t")).collect()} == {i: t for i, (_, t) in enumerate(raw)}
