"""The continuous consumer: rows that land while it runs or rests, positions saved last, and a second writer."""

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import brute
from compare import assert_rows_match
from tidewater.operators import records as rec
from tidewater.plans import loans, streams
from tidewater.sinks.versions import VersionConflict, latest_version, publish, read_version
from tidewater.sources.streams import stream_log
from tidewater.sources.tables import read_table
from tidewater.streaming.consumer import run_tracked_upsert, start_tracked_upsert

LEDGER = "batch_id long, topic string, partition int, from_offset long, until_offset long"


def starts(ledger):
    best = {}
    for r in ledger:
        key, at = (r["topic"], r["partition"]), (r["batch_id"], r["until_offset"])
        best[key] = max(best.get(key, at), at)
    return {key: until for key, (_, until) in best.items()}


def expected(tables):
    start = starts(brute.rows(tables, "offset_ledger"))
    log = [r for r in brute.rows(tables, "message_log")
           if r["topic"] == "acct_kv" and r["offset"] >= start.get(("acct_kv", r["partition"]), 0)]
    return brute.upsert(brute.rows(tables, "kv_target"), log, brute.KV, ["value"])


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_keyed_table_equals_plain_python(spark, folder, request):
    tables = request.getfixturevalue(folder)
    got = streams.stream_tracked_upsert(spark, tables)
    assert got.columns == ["value", "count"]
    assert_rows_match([tuple(r) for r in got.collect()], expected(tables))


def test_files_that_land_while_it_runs_or_rests(spark, sf01, scratch):
    source, work = f"{scratch}/log", f"{scratch}/work"
    os.makedirs(source)
    table = pq.read_table(f"{sf01}/message_log.parquet")
    # Later offsets first, so that saved positions pass rows which have yet to land.
    parts = [table.slice(i * 4000, 4000) for i in range(table.num_rows // 4000 + 1)][::-1]

    def land(number):
        pq.write_table(parts[number], f"{scratch}/part-{number}.parquet")
        os.replace(f"{scratch}/part-{number}.parquet", f"{source}/part-{number}.parquet")

    ledger, target = read_table(spark, sf01, "offset_ledger"), read_table(spark, sf01, "kv_target")
    land(0)
    stream = stream_log(spark, source, ["acct_kv"], glob="part-*.parquet")
    query = start_tracked_upsert(stream, ledger, rec.KV_MODEL, rec.KV_KEYS, work, processing_time="0 seconds")
    query.processAllAvailable()
    seen = [latest_version(spark, f"{work}/positions")]
    land(1)
    query.processAllAvailable()
    seen.append(latest_version(spark, f"{work}/positions"))
    query.stop()
    for number in range(2, len(parts)):
        land(number)
    got = run_tracked_upsert(stream, ledger, target, rec.KV_MODEL, rec.KV_KEYS, work)
    assert_rows_match([tuple(r) for r in got.collect()], expected(sf01))
    seen.append(latest_version(spark, f"{work}/positions"))
    saved = [{(r.topic, r.partition): r.position for r in read_version(spark, v, "positions").collect()} for v in seen]
    for before, after in zip(saved, saved[1:], strict=False):
        assert all(after[key] >= position for key, position in before.items())
    ends = {}
    for r in brute.rows(sf01, "message_log"):
        if r["topic"] == "acct_kv":
            ends[r["partition"]] = max(ends.get(r["partition"], 0), r["offset"] + 1)
    start = starts(brute.rows(sf01, "offset_ledger"))
    assert all(saved[-1][("acct_kv", p)] == max(end, start.get(("acct_kv", p), 0)) for p, end in ends.items())
    assert spark.read.parquet(f"{work}/rejects").count() > 0


def _log(path, offsets):
    # Made-up records of one partition.
    now = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    rows = [{"key": None, "value": f'{{"value": "k{o}", "count": {o}}}'.encode(), "topic": "acct_kv", "partition": 0, "offset": o, "timestamp": now}
            for o in offsets]
    types = [("key", pa.binary()), ("value", pa.binary()), ("topic", pa.string()), ("partition", pa.int32()), ("offset", pa.int64()),
             ("timestamp", pa.timestamp("us", "UTC"))]
    pq.write_table(pa.Table.from_pylist(rows, pa.schema(types)), path)


def test_positions_changed_by_another_run_are_not_overwritten(spark, scratch):
    os.makedirs(f"{scratch}/log")
    _log(f"{scratch}/log/part-0.parquet", range(5))
    ledger, target = spark.createDataFrame([], LEDGER), spark.createDataFrame([("old", 1)], "value string, count int")
    stream, store = stream_log(spark, f"{scratch}/log", ["acct_kv"], glob="part-*.parquet"), f"{scratch}/positions"
    query = start_tracked_upsert(stream, ledger, rec.KV_MODEL, rec.KV_KEYS, f"{scratch}/a", store, "0 seconds")
    try:
        query.processAllAvailable()
        mine = latest_version(spark, store)
        other = spark.createDataFrame([("acct_kv", 0, 77)], "topic string, partition int, position long")
        publish(spark, store, {"positions": other}, mine, consumer="another run")
        _log(f"{scratch}/log/part-1.parquet", range(5, 9))
        with pytest.raises(Exception, match="published by another writer"):
            query.processAllAvailable()
    finally:
        query.stop()
    assert [r.position for r in read_version(spark, latest_version(spark, store), "positions").collect()] == [77]
    with pytest.raises(VersionConflict, match="another run"):
        run_tracked_upsert(stream, ledger, target, rec.KV_MODEL, rec.KV_KEYS, f"{scratch}/a", store)


def _tables(spark, folder, log_offsets, ledger, bodies=()):
    os.makedirs(folder)
    _log(f"{folder}/message_log.parquet", log_offsets)
    pq.write_table(pa.table({"batch_id": pa.array([r[0] for r in ledger], pa.int64()), "topic": pa.array([r[1] for r in ledger], pa.string()),
                             "partition": pa.array([r[2] for r in ledger], pa.int32()), "from_offset": pa.array([r[3] for r in ledger], pa.int64()),
                             "until_offset": pa.array([r[4] for r in ledger], pa.int64())}), f"{folder}/offset_ledger.parquet")
    n = len(bodies)
    now = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    pq.write_table(pa.table({"msg_id": pa.array([str(i) for i in range(n)], pa.string()), "topic": pa.array(["loan_apply_evt"] * n, pa.string()),
                             "queue_id": pa.array([0] * n, pa.int32()), "queue_offset": pa.array(range(n), pa.int64()),
                             "store_timestamp": pa.array([now] * n, pa.timestamp("us", "UTC")), "body": pa.array(bodies, pa.binary())}),
                   f"{folder}/loan_messages.parquet")


@pytest.mark.parametrize("offsets", [range(5), range(0)])
def test_a_consumer_at_the_end_of_the_log_reads_nothing(spark, scratch, offsets):
    _tables(spark, f"{scratch}/t", offsets, [(1, "acct_kv", 0, 0, 5)])
    got = streams.stream_offset_tracking(spark, f"{scratch}/t")
    assert got.columns == ["topic", "partition", "from_offset", "until_offset", "records"] and got.count() == 0


@pytest.mark.parametrize("bodies", [[], [b"no document", b""]])
def test_a_queue_without_documents_gives_an_empty_archive(spark, scratch, bodies):
    _tables(spark, f"{scratch}/t", [], [], bodies)
    got = loans.parquet_archive(spark, f"{scratch}/t")
    assert got.columns == ["topic", "batch_id", "msg_id", "queue_offset", "document"] and got.count() == 0
