"""Loan-document jobs against a plain-Python decoder, and made-up golden documents."""

import base64
import datetime as dt
import gzip
import json

import pytest

import brute
from compare import assert_rows_match
from tidewater.operators import documents as docs
from tidewater.plans import loans, streams

BORROWER = [n for n, _ in docs.BORROWER_FIELDS]
CONTACT = [n for n, _ in docs.CONTACT_FIELDS]
ACCOUNT = [n for n, _ in docs.ACCOUNT_FIELDS]
LONGS = {"age", "sequence", "contract_amount", "terms", "deduction_date", "year_rate_base"}


def _cast(name, v):
    return brute.as_long(v) if name in LONGS else brute.as_text(v)


@pytest.fixture(scope="module")
def decoded01(sf01):
    out = []
    for r in brute.rows(sf01, "loan_messages"):
        doc, text, reason = brute.decode(r["body"])
        out.append((r, doc, text, reason))
    return out


def _matching(decoded):
    return [(r, d) for r, d, _, reason in decoded
            if reason is None and d.get("interfaceName") == docs.LOAN_APPLY]


def test_envelope_unwrap_and_rejects(spark, sf01, decoded01):
    ok, bad = [], []
    for r, d, _, reason in decoded01:
        pos = (r["msg_id"], r["queue_id"], r["queue_offset"])
        if reason is not None:
            bad.append(pos + (reason,))
            continue
        contacts = brute.field(d, "request", "relational_humans")
        rate = brute.field(d, "request", "schedule_base", "loan_rate")
        ok.append(pos + (brute.as_text(d.get("interfaceName")), brute.as_text(brute.field(d, "request", "service")),
                         brute.as_text(brute.field(d, "request", "request_no")),
                         brute.as_long(brute.field(d, "request", "contract_amount")),
                         float(rate) if isinstance(rate, (int, float)) else None,
                         brute.field(d, "request", "company_loan_bool"),
                         len(contacts) if isinstance(contacts, list) else None))
    assert_rows_match([tuple(x) for x in loans.envelope_unwrap(spark, sf01).collect()], ok)
    assert_rows_match([tuple(x) for x in loans.envelope_rejects(spark, sf01).collect()], bad)


def test_routing_and_counts(spark, sf01, decoded01):
    by_iface = [(r["msg_id"], r["queue_id"], r["queue_offset"], brute.field(d, "request", "request_no"))
                for r, d in _matching(decoded01)]
    by_service = [(r["msg_id"], r["queue_id"], r["queue_offset"], brute.field(d, "request", "request_no"))
                  for r, d, _, reason in decoded01
                  if reason is None and brute.field(d, "request", "service") == docs.LOAN_APPLY]
    assert_rows_match([tuple(x) for x in loans.filter_by_interface(spark, sf01).collect()], by_iface)
    assert_rows_match([tuple(x) for x in loans.filter_by_nested_field(spark, sf01).collect()], by_service)
    counts = loans.count_matching(spark, sf01).collect()
    decodable = sum(1 for *_, reason in decoded01 if reason is None)
    assert [tuple(c) for c in counts] == [(decodable, len(by_iface), len(by_service))]


def test_flat_tables(spark, sf01, decoded01):
    borrowers, contacts, accounts = [], [], []
    for _, d in _matching(decoded01):
        b = brute.field(d, "request", "borrower")
        key = brute.as_text(brute.field(b, "id_no"))
        borrowers.append((key, *[_cast(n, brute.field(b, n)) for n in BORROWER]))
        for c in brute.field(d, "request", "relational_humans") or []:
            contacts.append((key, *[_cast(n, brute.field(c, n)) for n in CONTACT]))
        a = brute.field(d, "request", "repayment_account")
        accounts.append((key, *[_cast(n, brute.field(a, n)) for n in ACCOUNT]))
    assert_rows_match([tuple(x) for x in loans.extract_borrower(spark, sf01).collect()], borrowers)
    assert_rows_match([tuple(x) for x in loans.explode_contacts(spark, sf01).collect()], contacts)
    assert_rows_match([tuple(x) for x in loans.extract_repayment_account(spark, sf01).collect()], accounts)


def test_borrower_latest(spark, sf01, decoded01):
    groups = {}
    for r, d in _matching(decoded01):
        key = brute.field(d, "request", "borrower", "id_no")
        if key is None:
            continue
        order = (r["store_timestamp"], r["msg_id"], r["queue_offset"])
        g = groups.setdefault(key, {"n": 0, "last": None, "best": None})
        g["n"] += 1
        g["last"] = max(g["last"], r["store_timestamp"]) if g["last"] else r["store_timestamp"]
        if g["best"] is None or order > g["best"][0]:
            g["best"] = (order, brute.field(d, "request", "borrower", "mobile_phone"))
    expected = [(k, g["n"], g["last"], g["best"][1]) for k, g in groups.items()]
    assert_rows_match([tuple(x) for x in loans.borrower_latest(spark, sf01).collect()], expected)


def test_fanout_stream_archive(spark, sf01, decoded01):
    expected = [(r["msg_id"], r["queue_id"], r["queue_offset"], r["store_timestamp"],
                 brute.as_text(d.get("interfaceName")), text)
                for r, d, text, reason in decoded01 if reason is None]
    assert_rows_match([tuple(x) for x in streams.stream_document_fanout(spark, sf01).collect()], expected)


def _paths(v, path, out):
    if isinstance(v, dict):
        out.setdefault(path, set()).add("object")
        for k, c in v.items():
            _paths(c, f"{path}.{k}" if path else k, out)
    elif isinstance(v, list):
        out.setdefault(path, set()).add("object")
        if not v:
            out.setdefault(path + "[]", set()).add("none")
        for c in v:
            _paths(c, path + "[]", out)
    else:
        kind = ("null" if v is None else "boolean" if isinstance(v, bool) else "bigint" if isinstance(v, int)
                else "double" if isinstance(v, float) else "string")
        out.setdefault(path, set()).add(kind)


def test_schema_inference_on_made_up_documents(spark):
    rows = [(json.dumps(d),) for d in [
        {"a": [], "b": None, "c": {"d": 1}, "e": [1, 2], "n": 1},
        {"a": None, "b": None, "c": None, "e": None, "n": 2.5, "f": [{"g": True}]},
        {"a": None, "c": {"d": "x"}, "f": None, "h": [None]},
    ]]
    got = dict(docs.infer_paths(spark.createDataFrame(rows, "document string")).collect())
    assert got == {"a[]": "string", "b": "string", "c.d": "string", "e[]": "bigint", "n": "double",
                   "f[].g": "boolean", "h[]": "string"}


def test_schema_inference(spark, sf01, decoded01):
    seen = {}
    for _, d, _, reason in decoded01:
        if reason is None:
            _paths(d, "", seen)
    expected = []
    for path, kinds in seen.items():
        values = kinds - {"null", "none", "object"}
        if "object" in kinds and not values:
            continue
        if not values or "object" in kinds:
            t = "string"
        elif values == {"boolean"}:
            t = "boolean"
        elif values == {"bigint"}:
            t = "bigint"
        elif values <= {"bigint", "double"}:
            t = "double"
        else:
            t = "string"
        expected.append((path, t))
    assert_rows_match([tuple(x) for x in loans.json_schema_infer(spark, sf01).collect()], expected)


# --- golden documents (all names, numbers and accounts are made up for the test) ----

def _doc(interface="LOAN_INFO_PER_APPLY", contacts=3, account=True, id_no="990000000000000001"):
    people = [{"age": None, "name": f"联系人{i}", "sequence": i, "mobile_phone": f"1000000000{i}",
               "relationship": "M", "relational_human_type": "RHT01"} for i in range(contacts or 0)]
    return {
        "request": {
            "partner": "0004", "service": "LOAN_INFO_PER_APPLY", "product_no": "002393",
            "contract_amount": 76500, "company_loan_bool": False,
            "borrower": {"age": 40, "name": "测试", "id_no": id_no, "IncomeM12": None, "privateOwners": "Null"},
            "schedule_base": {"terms": 12, "loan_rate": 0.1874},
            "relational_humans": people if contacts is not None else None,
            "repayment_account": {"bank_name": "B0001", "account_num": "0000000000000001"} if account else None,
        },
        "response": {"result_code": "0000"},
        "agencyId": "1032", "projectId": "cl0001", "interfaceName": interface,
    }


def _body(doc):
    packed = base64.b64encode(gzip.compress(json.dumps(doc, ensure_ascii=False).encode("utf-8"))).decode()
    return json.dumps({"zipBody": packed}).encode()


def _messages(spark, bodies):
    t = dt.datetime(2026, 3, 2, 8)
    rows = [(f"m{i:031d}", "loan_apply_evt", 0, i, t, b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, "msg_id string, topic string, queue_id int, queue_offset bigint, "
                                       "store_timestamp timestamp, body binary")


@pytest.mark.parametrize("bodies, counts", [
    ([_body(_doc())], (1, 1, 3, 1)),
    ([_body(_doc(interface="REPAY_PLAN_SYNC"))], (1, 0, 0, 0)),
    ([_body(_doc(interface=None))], (1, 0, 0, 0)),
    ([_body(_doc(contacts=0))], (1, 1, 0, 1)),
    ([_body(_doc(contacts=None))], (1, 1, 0, 1)),
    ([_body(_doc(account=False))], (1, 1, 3, 1)),
    ([_body(_doc()), _body(_doc())], (2, 2, 6, 2)),
    ([b"<html>502</html>"], (0, 0, 0, 0)),
    ([b'{"zipBody": "%%%"}'], (0, 0, 0, 0)),
    ([json.dumps({"zipBody": base64.b64encode(gzip.compress(b'{"a": 1')).decode()}).encode()], (0, 0, 0, 0)),
    ([b'{"zipBody": null}'], (0, 0, 0, 0)),
    ([b""], (0, 0, 0, 0)),
])
def test_golden_documents(spark, bodies, counts):
    parsed = docs.parse_documents(docs.decoded(_messages(spark, bodies)))
    matching = docs.route(parsed)
    got = (parsed.count(), docs.extract_borrower(matching).count(), docs.extract_contacts(matching).count(),
           docs.extract_repayment_account(matching).count())
    assert got == counts


def test_golden_document_fields(spark):
    parsed = docs.parse_documents(docs.decoded(_messages(spark, [_body(_doc(account=False))])))
    b = docs.extract_borrower(docs.route(parsed)).collect()[0]
    assert b.borrower_id_no == "990000000000000001" and b.age == 40 and b.name == "测试"
    assert b.privateOwners == "Null" and b.IncomeM12 is None
    acct = docs.extract_repayment_account(docs.route(parsed)).collect()[0]
    assert acct.bank_name is None and acct.account_num is None
    reasons = {r.queue_offset: r.reason for r in docs.undecodable(_messages(spark, [
        b"not json", b'{"zipBody": "@@@"}',
        json.dumps({"zipBody": base64.b64encode(gzip.compress(b"\xff\xfe")).decode()}).encode()])).collect()}
    assert reasons == {0: "envelope", 1: "payload", 2: "document"}


def test_fanout_side_tables_equal_batch_extracts(spark, sf01, scratch):
    from tidewater.sources.streams import stream_table
    from tidewater.streaming.fanout import stream_fanout

    stream_fanout(stream_table(spark, sf01, "loan_messages"), scratch)
    batch = {"ods_borrower": loans.extract_borrower, "ods_relational_human": loans.explode_contacts,
             "ods_repayment_account": loans.extract_repayment_account}
    for table, job in batch.items():
        expected = job(spark, sf01)
        landed = spark.read.parquet(f"{scratch}/{table}").select(*expected.columns)
        assert_rows_match([tuple(r) for r in landed.collect()], [tuple(r) for r in expected.collect()], label=table)
    rejects = spark.read.parquet(f"{scratch}/rejects").select("msg_id", "queue_id", "queue_offset", "reason")
    assert_rows_match([tuple(r) for r in rejects.collect()],
                      [tuple(r) for r in loans.envelope_rejects(spark, sf01).collect()])


def test_zlib_codec(spark):
    import zlib

    packed = base64.b64encode(zlib.compress(json.dumps(_doc()).encode())).decode()
    messages = _messages(spark, [json.dumps({"zipBody": packed}).encode()])
    assert docs.decoded(messages, keep=["msg_id"]).count() == 0
    assert docs.decode(messages, keep=["msg_id"], codec="zlib").where("reason IS NULL").count() == 1
    with pytest.raises(ValueError):
        docs.decode(messages, codec="brotli")


def test_document_jobs_on_odd_tables(spark, odd):
    decoded = [(r, *brute.decode(r["body"])) for r in brute.rows(odd, "loan_messages")]
    unwrap = loans.envelope_unwrap(spark, odd).select("msg_id", "queue_offset", "contacts").collect()
    expected = []
    for r, d, _, reason in decoded:
        if reason is None:
            contacts = brute.field(d, "request", "relational_humans")
            expected.append((r["msg_id"], r["queue_offset"], len(contacts) if isinstance(contacts, list) else None))
    assert_rows_match([tuple(x) for x in unwrap], expected)
    matching = [(r, d) for r, d, _, reason in decoded if reason is None and d.get("interfaceName") == docs.LOAN_APPLY]
    contacts = [(brute.as_text(brute.field(d, "request", "borrower", "id_no")),
                 *[_cast(n, brute.field(c, n)) for n in CONTACT])
                for _, d in matching for c in (brute.field(d, "request", "relational_humans") or [])]
    assert_rows_match([tuple(x) for x in loans.explode_contacts(spark, odd).collect()], contacts)
    seen = {}
    for _, d, _, reason in decoded:
        if reason is None:
            _paths(d, "", seen)
    inferred = dict(loans.json_schema_infer(spark, odd).collect())
    assert set(inferred) == {p for p, k in seen.items() if not ("object" in k and not (k - {"null", "none", "object"}))}
