"""Loan-application documents carried in compressed queue messages.

``decode`` turns message bodies into document text (or a failed stage);
``parse_documents`` applies the pinned document schema; the ``extract_*``
operators fan matching applications out to the three flat tables
(``ods_borrower``, ``ods_relational_human``, ``ods_repayment_account``).
Nothing is deduplicated: a borrower who applies twice appears twice.
"""

from __future__ import annotations

import json
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.functions.codec import decode_envelope

# Interface name of a loan application; the routing value.
LOAN_APPLY = "LOAN_INFO_PER_APPLY"

BORROWER_FIELDS = [
    ("age", "BIGINT"), ("sex", "STRING"), ("area", "STRING"), ("city", "STRING"), ("name", "STRING"),
    ("id_no", "STRING"), ("address", "STRING"), ("backUrl", "STRING"), ("id_type", "STRING"),
    ("open_id", "STRING"), ("frontUrl", "STRING"), ("incomeM3", "STRING"), ("incomeM6", "STRING"),
    ("industry", "STRING"), ("province", "STRING"), ("IncomeM12", "STRING"), ("education", "STRING"),
    ("have_house", "STRING"), ("family_worth", "STRING"), ("housing_area", "STRING"),
    ("mobile_phone", "STRING"), ("annual_income", "STRING"), ("housing_value", "STRING"),
    ("privateOwners", "STRING"), ("marital_statusEnum", "STRING"),
]
ACCOUNT_FIELDS = [("bank_name", "STRING"), ("account_num", "STRING"), ("branch_name", "STRING"),
                  ("account_type", "STRING"), ("mobile_phone", "STRING")]
SCHEDULE_FIELDS = [("terms", "BIGINT"), ("loan_date", "STRING"), ("loan_rate", "DOUBLE"),
                   ("repay_type", "STRING"), ("loan_end_date", "STRING"), ("deduction_date", "BIGINT"),
                   ("year_rate_base", "BIGINT"), ("repay_frequency", "STRING")]
CONTACT_FIELDS = [
    ("age", "STRING"), ("sex", "STRING"), ("area", "STRING"), ("city", "STRING"), ("name", "STRING"),
    ("id_no", "STRING"), ("address", "STRING"), ("id_type", "STRING"), ("province", "STRING"),
    ("sequence", "BIGINT"), ("mobile_phone", "STRING"), ("relationship", "STRING"),
    ("hdTwoEleResult", "STRING"), ("relational_human_type", "STRING"),
]
RESPONSE_FIELDS = [("partner", "STRING"), ("service", "STRING"), ("result_msg", "STRING"),
                   ("contract_no", "STRING"), ("result_code", "STRING"), ("acct_setup_ind", "STRING"),
                   ("service_version", "STRING"), ("apply_request_no", "STRING")]


def _struct(fields: list[tuple[str, str]]) -> str:
    return "STRUCT<" + ", ".join(f"`{n}`: {t}" for n, t in fields) + ">"


REQUEST_FIELDS = [
    ("company", "STRING"), ("partner", "STRING"), ("service", "STRING"), ("guaranties", "STRING"),
    ("product_no", "STRING"), ("request_no", "STRING"), ("contract_no", "STRING"),
    ("currency_type", "STRING"), ("loan_apply_use", "STRING"), ("loan_rate_type", "STRING"),
    ("contract_amount", "BIGINT"), ("service_version", "STRING"), ("company_loan_bool", "BOOLEAN"),
    ("borrower", _struct(BORROWER_FIELDS)), ("loan_account", _struct(ACCOUNT_FIELDS)),
    ("schedule_base", _struct(SCHEDULE_FIELDS)),
    ("relational_humans", "ARRAY<" + _struct(CONTACT_FIELDS) + ">"),
    ("repayment_account", _struct(ACCOUNT_FIELDS)),
]
DOCUMENT_FIELDS = [("request", _struct(REQUEST_FIELDS)), ("response", _struct(RESPONSE_FIELDS)),
                   ("agencyId", "STRING"), ("projectId", "STRING"), ("interfaceName", "STRING")]

# The pinned loan document schema, as DDL. Field names match case-sensitively.
DOCUMENT_SCHEMA = ", ".join(f"`{n}` {t}" for n, t in DOCUMENT_FIELDS)

MESSAGE_COLUMNS = ["msg_id", "topic", "queue_id", "queue_offset", "store_timestamp"]


def decode(messages: DataFrame, body: str = "body", keep: list[str] | None = None,
           codec: str = "gzip") -> DataFrame:
    """Messages with ``document`` (decompressed text) and ``reason`` (failed stage or null).

    The decode runs once per message: it sits behind a one-row generator, so
    filters on its result stay above it instead of calling it again.
    """
    keep = keep if keep is not None else [c for c in messages.columns if c != body]
    row = F.struct(*[F.col(c) for c in keep], decode_envelope(body, codec).alias("_dec"))
    return (messages.select(F.inline(F.array(row)))
            .select(*keep, F.col("_dec.document").alias("document"), F.col("_dec.reason").alias("reason")))


def decoded(messages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Decodable messages with their document text."""
    return decode(messages, keep=keep).where(F.col("reason").isNull()).drop("reason")


def undecodable(messages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Messages whose body does not decode, with the stage that failed."""
    return decode(messages, keep=keep).where(F.col("reason").isNotNull()).drop("document")


def parse_documents(docs: DataFrame, text: str = "document", out: str = "doc") -> DataFrame:
    """Parse document text against the pinned schema into struct column ``out``.

    The parse sits behind a one-row generator, so routing filters on the
    document stay above it instead of repeating the parse.
    """
    parsed = F.struct(*[F.col(c) for c in docs.columns], F.from_json(F.col(text), DOCUMENT_SCHEMA).alias(out))
    return docs.select(F.inline(F.array(parsed)))


def route(docs: DataFrame, path: str = "doc.interfaceName", value: str = LOAN_APPLY) -> DataFrame:
    """Keep documents whose field at ``path`` equals ``value`` exactly; null never matches."""
    return docs.where(F.col(path) == F.lit(value))


def _borrower_key() -> F.Column:
    return F.col("doc.request.borrower.id_no").alias("borrower_id_no")


def extract_borrower(docs: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """ods_borrower rows: borrower_id_no and every borrower field; a null borrower gives nulls."""
    keep = keep or []
    return docs.select(*keep, _borrower_key(),
                       *[F.col(f"doc.request.borrower.{n}").alias(n) for n, _ in BORROWER_FIELDS])


def extract_contacts(docs: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """ods_relational_human rows: one per listed contact; null or empty lists give none."""
    keep = keep or []
    exploded = docs.select(*keep, _borrower_key(), F.explode("doc.request.relational_humans").alias("_c"))
    return exploded.select(*keep, "borrower_id_no", *[F.col(f"_c.{n}").alias(n) for n, _ in CONTACT_FIELDS])


def extract_repayment_account(docs: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """ods_repayment_account rows: one per document; a null account gives null fields."""
    keep = keep or []
    return docs.select(*keep, _borrower_key(),
                       *[F.col(f"doc.request.repayment_account.{n}").alias(n) for n, _ in ACCOUNT_FIELDS])


def document_summary(docs: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Headline fields of each parsed document."""
    keep = keep or []
    return docs.select(
        *keep,
        F.col("doc.interfaceName").alias("interfaceName"),
        F.col("doc.request.service").alias("service"),
        F.col("doc.request.request_no").alias("request_no"),
        F.col("doc.request.contract_amount").alias("contract_amount"),
        F.col("doc.request.schedule_base.loan_rate").alias("loan_rate"),
        F.col("doc.request.company_loan_bool").alias("company_loan_bool"),
        F.size("doc.request.relational_humans").alias("_n"),
    ).withColumn("contacts", F.when(F.col("_n") >= 0, F.col("_n")).cast("int")).drop("_n")


def count_matching(docs: DataFrame, value: str = LOAN_APPLY) -> DataFrame:
    """One row: decoded documents, and those matching by interface name and by service."""
    return docs.agg(
        F.count(F.lit(1)).alias("decoded"),
        F.count_if(F.col("doc.interfaceName") == value).alias("by_interface"),
        F.count_if(F.col("doc.request.service") == value).alias("by_service"),
    )


def borrower_latest(docs: DataFrame) -> DataFrame:
    """Per borrower: applications, last store time and the phone of the latest application.

    Latest is by (store_timestamp, msg_id, queue_offset). A null id is left out.
    The aggregation combines map-side, so a frequent borrower does not load one task.
    """
    rows = docs.select(F.col("doc.request.borrower.id_no").alias("borrower_id_no"), "store_timestamp",
                       "msg_id", "queue_offset",
                       F.col("doc.request.borrower.mobile_phone").alias("mobile_phone"))
    rows = rows.where(F.col("borrower_id_no").isNotNull())
    latest = F.max(F.struct("store_timestamp", "msg_id", "queue_offset", "mobile_phone"))
    return rows.groupBy("borrower_id_no").agg(
        F.count(F.lit(1)).alias("applications"),
        F.max("store_timestamp").alias("last_store"),
        latest["mobile_phone"].alias("mobile_phone"),
    )


def loan_terms(docs: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Repayment terms and payout account of each application as plain columns; a null struct gives nulls."""
    keep = keep or []
    return docs.select(*keep, _borrower_key(), "doc.request.request_no", "doc.request.contract_amount",
                       *[F.col(f"doc.request.schedule_base.{n}").alias(n) for n, _ in SCHEDULE_FIELDS],
                       *[F.col(f"doc.request.loan_account.{n}").alias(n) for n, _ in ACCOUNT_FIELDS])


# --- schema inference -------------------------------------------------------

# Ship this module's code with the batch function, so executors need no installed package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PATH_KIND_SCHEMA = T.StructType([T.StructField("path", T.StringType()), T.StructField("kind", T.StringType())])


def _walk(value, path: str, out: set) -> None:
    if isinstance(value, dict):
        out.add((path, "object"))
        for name, child in value.items():
            _walk(child, f"{path}.{name}" if path else name, out)
    elif isinstance(value, list):
        out.add((path, "array"))
        if not value:
            out.add((path + "[]", "none"))
        for child in value:
            _walk(child, path + "[]", out)
    elif value is None:
        out.add((path, "null"))
    elif isinstance(value, bool):
        out.add((path, "boolean"))
    elif isinstance(value, int):
        out.add((path, "bigint"))
    elif isinstance(value, float):
        out.add((path, "double"))
    else:
        out.add((path, "string"))


def _path_kinds(batches):
    for batch in batches:
        seen: set = set()
        for text in batch["document"]:
            if text is None:
                continue
            try:
                _walk(json.loads(text), "", seen)
            except (ValueError, RecursionError):
                continue
        yield pd.DataFrame(sorted(seen), columns=["path", "kind"]) if seen else pd.DataFrame(
            {"path": pd.Series([], dtype=object), "kind": pd.Series([], dtype=object)})


def infer_paths(docs: DataFrame, text: str = "document") -> DataFrame:
    """Leaf paths of all documents with their inferred type.

    Each Arrow batch emits its distinct (path, kind) pairs; the pairs are then
    merged per path by Spark. Types: ``boolean``; ``bigint`` when every number
    is an integer; ``double`` when any has a fraction or exponent; ``string``
    for text, for mixed kinds, or when only null was seen. Objects and arrays
    are not leaves (a field that is null in some documents and an object or
    array in others is not one either); array elements add ``[]``, and an
    array whose elements were never seen is a ``string`` leaf ending in ``[]``.
    """
    pairs = docs.select(F.col(text).alias("document")).mapInPandas(_path_kinds, PATH_KIND_SCHEMA)
    kinds = pairs.groupBy("path").agg(F.collect_set("kind").alias("kinds"))
    seen = F.filter("kinds", lambda k: ~k.isin("null", "none", "object", "array"))
    has_object = F.array_contains("kinds", "object") | F.array_contains("kinds", "array")
    typ = (F.when((F.size(seen) == 0) | has_object, F.lit("string"))
           .when(F.array_sort(seen) == F.array(F.lit("boolean")), F.lit("boolean"))
           .when(F.array_sort(seen) == F.array(F.lit("bigint")), F.lit("bigint"))
           .when(F.forall(seen, lambda k: k.isin("bigint", "double")), F.lit("double"))
           .otherwise(F.lit("string")))
    leaves = kinds.where(~has_object | (F.size(seen) > 0))
    return leaves.select("path", typ.alias("type"))
