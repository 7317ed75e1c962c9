"""Streams: restarts and replays give the batch answer, caps hold, consumers resume."""

import base64
import gzip
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import brute
from compare import assert_rows_match
from tidewater.operators import records as rec
from tidewater.sources.streams import stream_log, stream_table
from tidewater.sources.tables import LOG_COLUMNS
from tidewater.streaming import drain
from tidewater.streaming.fanout import fanout_batch
from tidewater.streaming.landing import drain_backlog, land_topics
from tidewater.streaming.runner import land_batches, run_to_end
from tidewater.streaming.tracking import track_with_ledger
from tidewater.streaming.upserts import stream_upsert

GLOB = "message_log-*.parquet"


def _split(sf_dir, out_dir, name="message_log", parts=3):
    """Write the table as ``parts`` files; return their paths in order."""
    table = pq.read_table(f"{sf_dir}/{name}.parquet")
    size = (table.num_rows + parts - 1) // parts
    paths = []
    for i in range(parts):
        path = os.path.join(out_dir, f"staging-{name}-{i}.parquet")
        pq.write_table(table.slice(i * size, size), path)
        paths.append(path)
    return paths


def _publish(path, folder, name="message_log"):
    """Move one staged file into the streamed folder, as a producer landing a new file."""
    target = os.path.join(folder, f"{name}-{os.path.basename(path).rsplit('-', 1)[1]}")
    os.replace(path, target)


def _log_rows(sf01, topics):
    return [tuple(r[c] for c in LOG_COLUMNS) for r in brute.rows(sf01, "message_log") if r["topic"] in topics]


def test_landing_survives_restarts(spark, sf01, scratch):
    src = os.path.join(scratch, "src")
    os.makedirs(src)
    staged = _split(sf01, scratch)
    work = os.path.join(scratch, "work")
    topics = ["acct_kv", "acct_typed"]
    for path in staged:
        _publish(path, src)
        landed = land_topics(stream_log(spark, src, glob=GLOB), topics, f"{work}/landed", f"{work}/checkpoint")
    assert_rows_match([tuple(r) for r in landed.collect()], _log_rows(sf01, topics))
    batches = spark.read.parquet(f"{work}/landed").select("batch_id").distinct().count()
    assert batches == 3


def test_replayed_batch_leaves_no_duplicates(spark, sf01, scratch):
    src = os.path.join(scratch, "src")
    os.makedirs(src)
    for path in _split(sf01, scratch):
        _publish(path, src)
    work = os.path.join(scratch, "work")
    land = land_batches(f"{work}/landed")
    failed = []

    def flaky(df, batch_id):
        land(df, batch_id)
        if batch_id == 1 and not failed:
            failed.append(batch_id)
            raise RuntimeError("executor lost after writing")

    stream = stream_table(spark, src, "message_log", GLOB, max_files_per_trigger=1).select(*LOG_COLUMNS)
    with pytest.raises(Exception):
        run_to_end(stream, flaky, f"{work}/checkpoint")
    run_to_end(stream, flaky, f"{work}/checkpoint")
    landed = spark.read.parquet(f"{work}/landed").drop("batch_id")
    assert_rows_match([tuple(r) for r in landed.collect()], _log_rows(sf01, {"acct_kv", "acct_typed", "ops_heartbeat"}))


def test_upsert_stream_restarted_equals_one_shot(spark, sf01, scratch):
    src = os.path.join(scratch, "src")
    os.makedirs(src)
    work = os.path.join(scratch, "work")
    target = spark.read.parquet(f"{sf01}/kv_target.parquet")
    for path in _split(sf01, scratch):
        _publish(path, src)
        current, rejects = stream_upsert(stream_log(spark, src, ["acct_kv"], glob=GLOB), target,
                                         rec.KV_MODEL, rec.KV_KEYS, work)
    log = [r for r in brute.rows(sf01, "message_log") if r["topic"] == "acct_kv"]
    expected = brute.upsert(brute.rows(sf01, "kv_target"), log, brute.KV, ["value"])
    assert_rows_match([tuple(r) for r in current.collect()], expected)
    refused = {(r["topic"], r["partition"], r["offset"]) for r in log
               if brute.classify(r["value"], brute.KV, ["value"])[0] == "rejected"}
    assert {(r.topic, r.partition, r.offset) for r in rejects.collect()} == refused


def test_drain_caps_batches_and_resumes(spark, sf001, scratch):
    log = spark.read.parquet(f"{sf001}/message_log.parquet").select(*LOG_COLUMNS)
    ckpt, out = f"{scratch}/checkpoint", f"{scratch}/landed"
    drain.drain(spark, log, ckpt, out, cap=50, interval_s=0.0, max_batches=2)
    landed = drain.drain(spark, log, ckpt, out, cap=50, interval_s=0.0)
    per_batch = landed.groupBy("batch_id", "topic", "partition").agg(
        F.count(F.lit(1)).alias("n"), F.min("offset").alias("lo"), F.max("offset").alias("hi"))
    assert per_batch.agg(F.max("n")).first()[0] <= 50
    ordered = per_batch.orderBy("topic", "partition", "batch_id").collect()
    for a, b in zip(ordered, ordered[1:]):
        if (a.topic, a.partition) == (b.topic, b.partition):
            assert a.hi <= b.lo
    expected = [tuple(r[c] for c in LOG_COLUMNS) for r in brute.rows(sf001, "message_log")]
    assert_rows_match([tuple(r) for r in landed.drop("batch_id").collect()], expected)


def test_drain_lands_rows_that_arrive_later(spark, sf001, scratch):
    log = spark.read.parquet(f"{sf001}/message_log.parquet").select(*LOG_COLUMNS)
    ckpt, out = f"{scratch}/checkpoint", f"{scratch}/landed"
    early = log.where("offset % 1000 < 100")
    first = drain.drain(spark, early, ckpt, out, cap=60, interval_s=0.0).count()
    assert first == early.count() < log.count()
    grown = log.unionByName(log.where("offset = 5"))
    for _ in range(2):
        landed = drain.drain(spark, grown, ckpt, out, cap=60, interval_s=0.0)
        assert landed.groupBy("batch_id", "topic", "partition").count().agg(F.max("count")).first()[0] <= 60
        assert_rows_match([tuple(r) for r in landed.drop("batch_id").collect()], [tuple(r) for r in grown.collect()])


def test_backlog_drain_second_run_is_empty(spark, sf001, scratch):
    cols = ["msg_id", "queue_id", "queue_offset", "store_timestamp", "body"]
    first = drain_backlog(stream_table(spark, sf001, "loan_messages"), cols, f"{scratch}/runs",
                          f"{scratch}/checkpoint", "a")
    assert first.count() == pq.read_metadata(f"{sf001}/loan_messages.parquet").num_rows
    again = drain_backlog(stream_table(spark, sf001, "loan_messages"), cols, f"{scratch}/runs",
                          f"{scratch}/checkpoint", "b")
    assert again.count() == 0


def test_fanout_batch_retry_is_idempotent(spark, sf001, scratch):
    messages = spark.read.parquet(f"{sf001}/loan_messages.parquet")
    on_batch = fanout_batch(scratch)
    on_batch(messages, 0)
    first = {t: spark.read.parquet(f"{scratch}/{t}").count() for t in ("archive", "ods_borrower",
                                                                        "ods_relational_human")}
    on_batch(messages, 0)
    again = {t: spark.read.parquet(f"{scratch}/{t}").count() for t in first}
    assert first == again and first["archive"] > 0


def test_ledger_consumer_continues_after_restart(spark, sf01, scratch):
    src = os.path.join(scratch, "src")
    os.makedirs(src)
    work = os.path.join(scratch, "work")
    ledger = spark.read.parquet(f"{sf01}/offset_ledger.parquet")
    staged = _split(sf01, scratch, parts=2)
    _publish(staged[0], src)
    track_with_ledger(stream_log(spark, src, ["acct_kv", "acct_typed"], glob=GLOB), ledger, work)
    _publish(staged[1], src)
    rows = track_with_ledger(stream_log(spark, src, ["acct_kv", "acct_typed"], glob=GLOB), ledger, work)
    base_max = ledger.agg(F.max("batch_id")).first()[0]
    ids = sorted({r.batch_id for r in rows.collect()})
    assert ids == [base_max + 1, base_max + 2]
    second = {(r.topic, r.partition): r for r in rows.where(F.col("batch_id") == base_max + 2).collect()}
    first = {(r.topic, r.partition): r for r in rows.where(F.col("batch_id") == base_max + 1).collect()}
    for key, r in second.items():
        if key in first:
            assert r.from_offset == first[key].until_offset


def test_continuous_upsert_serves_the_current_table(spark, sf01, scratch):
    from tidewater.streaming.upserts import current_table, start_stream_upsert

    src = os.path.join(scratch, "src")
    os.makedirs(src)
    for path in _split(sf01, scratch, parts=2):
        _publish(path, src)
    target = spark.read.parquet(f"{sf01}/kv_target.parquet")
    stream = stream_log(spark, src, ["acct_kv"], glob=GLOB, max_files_per_trigger=1)
    query = start_stream_upsert(stream, rec.KV_MODEL, rec.KV_KEYS, f"{scratch}/work", processing_time="0 seconds")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    log = [r for r in brute.rows(sf01, "message_log") if r["topic"] == "acct_kv"]
    expected = brute.upsert(brute.rows(sf01, "kv_target"), log, brute.KV, ["value"])
    current = current_table(target, rec.KV_MODEL, rec.KV_KEYS, f"{scratch}/work", stream.schema)
    assert_rows_match([tuple(r) for r in current.collect()], expected)


def test_continuous_landing_and_fanout(spark, sf001, scratch):
    from tidewater.streaming.fanout import start_fanout
    from tidewater.streaming.landing import start_landing

    log = stream_log(spark, sf001, ["acct_kv"])
    query = start_landing(log, f"{scratch}/landed", f"{scratch}/landing-checkpoint", processing_time="0 seconds")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    landed = spark.read.parquet(f"{scratch}/landed").drop("batch_id")
    assert_rows_match([tuple(r) for r in landed.collect()], _log_rows(sf001, {"acct_kv"}))
    query = start_fanout(stream_table(spark, sf001, "loan_messages"), f"{scratch}/fanout",
                         processing_time="0 seconds")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    decodable = sum(1 for r in brute.rows(sf001, "loan_messages") if brute.decode(r["body"])[2] is None)
    assert spark.read.parquet(f"{scratch}/fanout/archive").count() == decodable


def test_catalog_append_creates_and_replaces_batches(spark, sf001, scratch):
    import uuid

    from tidewater.plans import loans
    from tidewater.sources.tables import read_catalog_table

    table = f"borrowers_{uuid.uuid4().hex[:8]}"
    loans.append_borrowers_days(spark, sf001, table, location=f"{scratch}/{table}")
    first = read_catalog_table(spark, table).count()
    loans.append_borrowers_days(spark, sf001, table, [0], location=f"{scratch}/{table}")
    again = read_catalog_table(spark, table, ["batch_id", "borrower_id_no"])
    assert again.count() == first and again.columns == ["batch_id", "borrower_id_no"]


def test_tracked_consumer_is_the_same_for_one_file_many_files_and_a_restart(spark, sf001, scratch):
    from tidewater.plans import streams
    from tidewater.streaming.tracking import ledger_summary

    log = spark.read.parquet(f"{sf001}/message_log.parquet")
    ledger = spark.read.parquet(f"{sf001}/offset_ledger.parquet")
    many = os.path.join(scratch, "many")
    log.repartition(3).write.parquet(f"{many}/message_log.parquet")
    ledger.write.parquet(f"{many}/offset_ledger.parquet")
    expected = sorted(tuple(r) for r in streams.stream_offset_tracking(spark, sf001).collect())
    assert len({r[:2] for r in expected}) == len(expected) > 0
    assert sorted(tuple(r) for r in streams.stream_offset_tracking(spark, many).collect()) == expected

    src, work = os.path.join(scratch, "src"), os.path.join(scratch, "work")
    landed = lambda df, batch_id: df.write.mode("append").parquet(f"{work}/out")
    for part in (0, 1):  # offsets of the two files interleave
        log.where(F.col("offset") % 2 == part).coalesce(1).write.mode("append").parquet(src)
        track_with_ledger(stream_log(spark, src, ["acct_kv", "acct_typed"], glob="part-*.parquet"), ledger, work, process=landed)
    assert sorted(tuple(r) for r in ledger_summary(spark.read.parquet(f"{work}/out"), work).collect()) == expected


def test_partitioned_writes_give_each_folder_few_files(spark, scratch):
    import glob

    from tidewater.sinks.batches import write_partitions

    rows = spark.range(0, 4000, 1, 8).selectExpr("id", "id % 5 as day", "1L as batch_id")
    write_partitions(rows, f"{scratch}/days", ["day", "batch_id"])
    assert len(glob.glob(f"{scratch}/days/day=*/batch_id=1/*.parquet")) == 5
    assert spark.read.parquet(f"{scratch}/days").count() == 4000


def test_fanout_archives_every_document_of_a_large_batch(spark, scratch):
    # Made-up messages; every fifth has no envelope.
    packed = [base64.b64encode(gzip.compress(b'{"number": %d}' % i)).decode() for i in range(250)]
    rows = [(str(i), "loans", 0, i, b"{}" if i % 5 == 0 else b'{"zipBody": "%s"}' % p.encode()) for i, p in enumerate(packed)]
    messages = spark.createDataFrame(rows, "msg_id string, topic string, queue_id int, queue_offset long, body binary")
    fanout_batch(scratch)(messages.withColumn("store_timestamp", F.timestamp_seconds("queue_offset")).coalesce(1), 0)
    archived = {r.msg_id: r.document for r in spark.read.parquet(f"{scratch}/archive").collect()}
    assert archived == {str(i): f'{{"number": {i}}}' for i in range(250) if i % 5}
    assert spark.read.parquet(f"{scratch}/rejects").count() == 50
