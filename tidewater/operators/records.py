"""Typed records from JSON message payloads, and their validation.

A record model is a ``StructType`` with a list of key fields. Parsing a log
row yields the model fields plus two flags:

* ``malformed``: the payload is not one JSON object, or a present field does
  not fit its type;
* ``tombstone``: the payload is null.

Validation then sorts each row into *accepted*, *dropped* (a tombstone, or
every key field null as parsed) or *rejected* (malformed, or a key field null
once empty strings count as null).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.functions.json import CORRUPT, holds_number_words, is_malformed, parse_strict
from tidewater.functions.text import payload_text

# Record models of the two keyed topics.
KV_MODEL = T.StructType([
    T.StructField("value", T.StringType()),
    T.StructField("count", T.IntegerType()),
])
KV_KEYS = ["value"]

TYPED_MODEL = T.StructType([
    T.StructField("k1", T.StringType()),
    T.StructField("k2", T.IntegerType()),
    T.StructField("l", T.LongType()),
    T.StructField("f", T.FloatType()),
    T.StructField("d", T.DoubleType()),
    T.StructField("b", T.BooleanType()),
])
TYPED_KEYS = ["k1", "k2"]

REJECT_MALFORMED = "malformed"
REJECT_NULL_KEY = "null_key"

POSITION_COLUMNS = ["topic", "partition", "offset"]


def parse_records(log: DataFrame, model: T.StructType, keep: list[str] | None = None) -> DataFrame:
    """Parse ``value`` of each log row against ``model``.

    Output: the ``keep`` columns (default topic, partition, offset, timestamp),
    the model fields, ``malformed`` and ``tombstone``. Fields of a malformed
    payload are null, never half-parsed.
    """
    keep = keep if keep is not None else ["topic", "partition", "offset", "timestamp"]
    text = payload_text("value")
    parsed = (log.select(*keep, text.alias("_text"))
              .withColumn("_rec", parse_strict(F.col("_text"), model)))
    bad = is_malformed(F.col("_text"), F.col("_rec")) | holds_number_words(F.col("_text"), F.col("_rec"), model)
    row = F.struct("_rec", bad.alias("malformed"), F.col("_text").isNull().alias("tombstone"))
    # A one-row generator keeps the fields and later filters on them above the parse and its
    # checks; merged into one expression, each of them would repeat both.
    checked = parsed.select(*keep, F.inline(F.array(row)))
    fields = [F.when(~F.col("malformed"), F.col("_rec")[f.name]).alias(f.name) for f in model.fields]
    return checked.select(*keep, *fields, "malformed", "tombstone")


def _all_null(cols: list[str]) -> Column:
    return reduce(lambda a, b: a & b, [F.col(c).isNull() for c in cols])


def empty_to_null(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Store ``""`` as null in string columns (all top-level ones by default).

    Whitespace-only strings are kept exactly.
    """
    strings = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    targets = set(columns if columns is not None else strings)
    return df.select(*[F.nullif(F.col(c), F.lit("")).alias(c) if c in targets else F.col(c)
                       for c in df.columns])


def drop_keyless(df: DataFrame, keys: list[str]) -> DataFrame:
    """Drop a row only when every key column is null; an empty key list is refused."""
    if not keys:
        raise ValueError("drop_keyless needs at least one key column")
    return df.where(~_all_null(keys))


def classify(parsed: DataFrame, model: T.StructType, keys: list[str]) -> DataFrame:
    """Add ``status`` (accepted / dropped / rejected) and ``reason`` to parsed rows.

    Rows are rejected as ``malformed`` first. Tombstones and rows whose key
    fields are all null as parsed are dropped. Then ``""`` becomes null in
    string key fields, and a row with any key null is rejected as ``null_key``.
    Key fields in the output carry the ``""`` to null rule.
    """
    string_keys = [f.name for f in model.fields if f.name in keys and isinstance(f.dataType, T.StringType)]
    nulled = {k: F.nullif(F.col(k), F.lit("")) for k in string_keys}
    any_key_null = reduce(lambda a, b: a | b,
                          [(nulled[k] if k in nulled else F.col(k)).isNull() for k in keys])
    status = (F.when(F.col("malformed"), F.lit("rejected"))
              .when(F.col("tombstone") | _all_null(keys), F.lit("dropped"))
              .when(any_key_null, F.lit("rejected"))
              .otherwise(F.lit("accepted")))
    reason = (F.when(F.col("malformed"), F.lit(REJECT_MALFORMED))
              .when(F.col("tombstone") | _all_null(keys), F.lit(None).cast("string"))
              .when(any_key_null, F.lit(REJECT_NULL_KEY)))
    out = parsed.withColumn("status", status).withColumn("reason", reason)
    for k, expr in nulled.items():
        out = out.withColumn(k, expr)
    return out


def accepted(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("status") == "accepted")


def rejects(classified: DataFrame) -> DataFrame:
    """One row per rejected log position with its reason; landed copies count once.

    Copies carry the same payload and so the same reason, so a distinct over
    position and reason is one row per position.
    """
    return (classified.where(F.col("status") == "rejected")
            .select(*POSITION_COLUMNS, "reason")
            .distinct())


def conform(df: DataFrame, model: T.StructType, keep: list[str] | None = None) -> DataFrame:
    """Shape rows to ``model``: its columns by name, cast to its types.

    A missing column is an error rather than a silent null. Casts between
    equal types are no-ops, so 64-bit integers keep every bit.
    """
    missing = [f.name for f in model.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"columns missing for the model: {missing}")
    keep = keep or []
    return df.select(*keep, *[F.col(f.name).cast(f.dataType).alias(f.name) for f in model.fields])


def parse_report(log: DataFrame, model: T.StructType) -> DataFrame:
    """Every row with its parsed fields and a ``corrupt`` flag (tombstones are not corrupt)."""
    parsed = parse_records(log, model, keep=POSITION_COLUMNS)
    return parsed.select(*POSITION_COLUMNS, *[f.name for f in model.fields],
                         F.col("malformed").alias("corrupt"))


def well_formed(log: DataFrame, model: T.StructType, keep: list[str] | None = None) -> DataFrame:
    """Parsed rows that are neither malformed nor tombstones."""
    parsed = parse_records(log, model, keep=keep)
    return parsed.where(~F.col("malformed") & ~F.col("tombstone")).drop("malformed", "tombstone")


__all__ = [
    "CORRUPT",
    "KV_KEYS",
    "KV_MODEL",
    "TYPED_KEYS",
    "TYPED_MODEL",
    "accepted",
    "classify",
    "conform",
    "drop_keyless",
    "empty_to_null",
    "parse_records",
    "parse_report",
    "rejects",
    "well_formed",
]
