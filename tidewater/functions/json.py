"""Strict JSON parsing against a declared record schema.

Spark's ``from_json`` keeps the fields that did parse when another field does
not fit its type. For keyed tables that would overwrite good values with
NULL, so the parsers here add a ``_corrupt_record`` field and expose a
``malformed`` flag: the payload is not one JSON object, or a present field does
not fit its type (text for a number or boolean, a fraction or an out-of-range
number for an integer).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

CORRUPT = "_corrupt_record"


def with_corrupt_field(schema: T.StructType) -> T.StructType:
    """The schema plus a string field that receives unparseable input."""
    return T.StructType(list(schema.fields) + [T.StructField(CORRUPT, T.StringType())])


def parse_strict(text: Column, schema: T.StructType) -> Column:
    """Parse ``text`` into a struct of ``schema`` plus ``_corrupt_record``."""
    return F.from_json(text, with_corrupt_field(schema), {"mode": "PERMISSIVE"})


def is_malformed(text: Column, parsed: Column) -> Column:
    """True when non-null text did not parse cleanly into the record schema.

    Empty or blank text parses to a null struct; JSON arrays, scalars,
    truncated text and mistyped fields set ``_corrupt_record``. The parser stops
    after the first object, so a second look makes sure that nothing follows it.
    """
    alone = F.coalesce(F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1, F.lit(False))
    return text.isNotNull() & (parsed.isNull() | parsed[CORRUPT].isNotNull() | ~alone)


def holds_number_words(text: Column, parsed: Column, schema: T.StructType) -> Column:
    """True when a fractional field was read from words such as ``"NaN"`` or ``"Infinity"``.

    A JSON number beyond the type's range is infinite too, and is no such word.
    """
    found = F.lit(False)
    for field in schema.fields:
        if isinstance(field.dataType, (T.FloatType, T.DoubleType)):
            value = parsed[field.name]
            named = F.get_json_object(text, f"$['{field.name}']").rlike("(?i)inf")
            found = found | F.isnan(value) | ((F.abs(value) == float("inf")) & named)
    return F.coalesce(found, F.lit(False))
