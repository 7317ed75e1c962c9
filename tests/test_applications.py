"""Merged loan applications and flat loan terms against plain Python."""

import datetime as dt
import json

import pytest

import brute
from compare import assert_rows_match
from tidewater.operators import documents as docs
from tidewater.operators.applications import merged_applications, with_earlier
from tidewater.plans import loans


def matching(tables):
    decoded = ((r, brute.decode(r["body"])[0]) for r in brute.rows(tables, "loan_messages"))
    return [(r, d) for r, d in decoded if d is not None and d.get("interfaceName") == docs.LOAN_APPLY]


def number(v):
    return float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else None


def merged(messages):
    groups = {}
    for r, d in messages:
        key = brute.as_text(brute.field(d, "request", "request_no"))
        if key is not None:
            groups.setdefault(key, []).append((r["store_timestamp"], r["msg_id"], d))
    out = []
    for key, own in groups.items():
        own.sort(key=lambda m: m[:2])
        d = own[-1][2]
        phones = {brute.as_text(brute.field(c, "mobile_phone")) for c in brute.field(d, "request", "relational_humans") or []}
        out.append((key, brute.as_text(brute.field(d, "request", "borrower", "id_no")),
                    brute.as_text(brute.field(d, "request", "product_no")), brute.as_long(brute.field(d, "request", "contract_amount")),
                    number(brute.field(d, "request", "schedule_base", "loan_rate")),
                    brute.as_text(brute.field(d, "response", "result_code")), len(phones - {None}),
                    len({m[1] for m in own}), own[0][0], own[-1][0]))
    return [(*a, sum(a[1] is not None and b[1] == a[1] and b[8] < a[8] for b in out)) for a in out]


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_applications_equal_a_plain_loop(spark, folder, request):
    tables = request.getfixturevalue(folder)
    got = loans.loan_applications(spark, tables)
    assert got.columns == ["request_no", "borrower_id_no", "product_no", "contract_amount", "loan_rate", "result_code",
                           "contact_phones", "messages", "first_store", "last_store", "earlier"]
    assert_rows_match([tuple(r) for r in got.collect()], merged(matching(tables)))


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_loan_terms_keep_every_row(spark, folder, request):
    tables = request.getfixturevalue(folder)
    got = loans.struct_flatten(spark, tables)
    longs = {"terms", "deduction_date", "year_rate_base"}

    def cast(name, v):
        return brute.as_long(v) if name in longs else number(v) if name == "loan_rate" else brute.as_text(v)

    expected = [(brute.as_text(brute.field(d, "request", "borrower", "id_no")), brute.as_text(brute.field(d, "request", "request_no")),
                 brute.as_long(brute.field(d, "request", "contract_amount")),
                 *[cast(n, brute.field(d, "request", "schedule_base", n)) for n, _ in docs.SCHEDULE_FIELDS],
                 *[cast(n, brute.field(d, "request", "loan_account", n)) for n, _ in docs.ACCOUNT_FIELDS])
                for _, d in matching(tables)]
    assert_rows_match([tuple(r) for r in got.collect()], expected)


def test_ties_resent_messages_and_missing_borrowers(spark):
    # Made-up applications: two of one instant, one sent again with another amount, two without a borrower.
    day = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    sent = [("a", "x", 0, 1), ("b", "x", 0, 2), ("c", "x", 3, 3), ("a", "x", 5, 9), ("d", None, 1, 4), ("e", None, 2, 5), (None, "x", 0, 6)]
    rows = [(f"m{i}", day + dt.timedelta(hours=hour), json.dumps({"request": {
        "request_no": no, "contract_amount": amount, "borrower": {"id_no": who},
        "relational_humans": [{"mobile_phone": "1"}, {"mobile_phone": "1"}, {"mobile_phone": None}] if no == "c" else None}}))
        for i, (no, who, hour, amount) in enumerate(sent)]
    messages = docs.parse_documents(spark.createDataFrame(rows, "msg_id string, store_timestamp timestamp, document string"))
    got = with_earlier(merged_applications(messages)).select("request_no", "contract_amount", "contact_phones", "messages", "earlier")
    assert sorted(map(tuple, got.collect())) == [("a", 9, 0, 2, 0), ("b", 2, 0, 1, 0), ("c", 3, 1, 1, 2), ("d", 4, 0, 1, 0), ("e", 5, 0, 1, 0)]
