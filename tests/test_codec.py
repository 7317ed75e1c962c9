"""Decoding of many envelopes. All messages are made up for the tests."""

import base64
import gzip
import json

import pyarrow as pa

from tidewater.functions import codec
from tidewater.operators import documents as docs


def body(number):
    packed = gzip.compress(json.dumps({"number": number}).encode())
    return json.dumps({"zipBody": base64.b64encode(packed).decode()}).encode()


def test_documents_leave_python_in_small_groups():
    bodies = pa.array([body(i) for i in range(1050)])
    groups = list(codec._decoder("gzip").func(iter([bodies, bodies[:0], bodies[:1]])))
    assert max(map(len, groups)) <= 100
    assert [json.loads(d["document"])["number"] for g in groups for d in g.to_pylist()] == [*range(1050), 0]


def test_many_documents_stay_with_their_messages(spark):
    rows = [(i, body(i) if i % 7 else b"no envelope") for i in range(1050)]
    decoded = docs.decode(spark.createDataFrame(rows, "msg_id int, body binary").coalesce(1), keep=["msg_id"])
    got = {r.msg_id: r.document and json.loads(r.document)["number"] for r in decoded.collect()}
    assert got == {i: i if i % 7 else None for i in range(1050)}
