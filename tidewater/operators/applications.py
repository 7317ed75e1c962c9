"""One row per loan application, however often its messages were sent.

A queue may deliver a message twice, and a partner may send an application again with changes. All messages of one
request number are one application, described by its latest message.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.operators.bands import positioned
from tidewater.operators.sequence import POSITION
from tidewater.operators.sizing import materialize

DETAILS = {
    "borrower_id_no": "doc.request.borrower.id_no",
    "product_no": "doc.request.product_no",
    "contract_amount": "doc.request.contract_amount",
    "loan_rate": "doc.request.schedule_base.loan_rate",
    "result_code": "doc.response.result_code",
}


def merged_applications(docs: DataFrame) -> DataFrame:
    """Per request number: the latest message's details, the number of messages, and their first and last store time.

    Latest is by (store_timestamp, msg_id). Documents without a request number are left out. Both steps of the
    aggregation combine map-side, so an application that was sent very often loads no single task.
    """
    phones = F.size(F.array_distinct(F.array_compact("doc.request.relational_humans.mobile_phone")))
    rows = docs.select(F.col("doc.request.request_no").alias("request_no"), "store_timestamp", "msg_id",
                       *[F.col(path).alias(name) for name, path in DETAILS.items()],
                       F.greatest(phones, F.lit(0)).cast("long").alias("contact_phones")).where("request_no is not null")
    details = [*DETAILS, "contact_phones"]
    latest = F.max(F.struct("store_timestamp", "msg_id", *details)).alias("latest")
    sent = rows.groupBy("request_no", "msg_id").agg(
        latest, F.min("store_timestamp").alias("first_store"), F.max("store_timestamp").alias("last_store"))
    return (sent.groupBy("request_no")
            .agg(F.max("latest").alias("latest"), F.count("msg_id").alias("messages"),
                 F.min("first_store").alias("first_store"), F.max("last_store").alias("last_store"))
            .select("request_no", *[f"latest.{name}" for name in details], "messages", "first_store", "last_store"))


def with_earlier(applications: DataFrame) -> DataFrame:
    """Add ``earlier``: how many other applications of the same borrower were first stored before this one.

    Applications of one instant do not count each other, and one without a borrower has none before it. Positions are
    counted by time bucket, so a borrower with a large share of all applications is spread over many tasks.
    """
    saved = materialize(applications)
    known = saved.where("borrower_id_no is not null").select("borrower_id_no", "first_store", F.lit(0).alias("any"))
    before = positioned(known, key="borrower_id_no", time="first_store", price="any")
    return (saved.join(before.select("borrower_id_no", "first_store", F.col(POSITION).alias("earlier")),
                       ["borrower_id_no", "first_store"], "left")
            .select(*saved.columns, F.coalesce("earlier", F.lit(0)).cast("long").alias("earlier")))
