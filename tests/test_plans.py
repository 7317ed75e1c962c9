"""Physical plan shape: pushdown, broadcasts, one Python step, hash aggregation."""

from tidewater.plans import keyed, loans, offsets


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_documents_decode_once_in_python(spark, sf01):
    plan = _plan(loans.extract_borrower(spark, sf01))
    assert plan.count("ArrowEvalPython") == 1
    assert plan.count("from_json") == 1


def test_resume_broadcasts_positions_and_pushes_topics(spark, sf01):
    plan = _plan(offsets.resume_from_offsets(spark, sf01))
    assert "BroadcastHashJoin" in plan
    assert "In(topic, [acct_kv,acct_typed])" in plan


def test_parse_is_not_repeated_by_filters(spark, sf01):
    plan = _plan(keyed.latest_per_key(spark, sf01))
    assert plan.count("from_json") == 1


def test_dedup_is_a_hash_aggregation(spark, sf01):
    plan = _plan(offsets.log_dedup(spark, sf01))
    assert "HashAggregate" in plan and "SortAggregate" not in plan
    scan = [line for line in plan.split("\n") if "FileScan" in line][0]
    assert "timestampType" not in scan
