"""Bytes to text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


# Byte sequences of two to four bytes that are UTF-8, written as ISO-8859-1 characters.
MULTIBYTE = (r"[\xC2-\xDF][\x80-\xBF]|\xE0[\xA0-\xBF][\x80-\xBF]|[\xE1-\xEC\xEE\xEF][\x80-\xBF]{2}"
             r"|\xED[\x80-\x9F][\x80-\xBF]|\xF0[\x90-\xBF][\x80-\xBF]{2}|[\xF1-\xF3][\x80-\xBF]{3}"
             r"|\xF4[\x80-\x8F][\x80-\xBF]{2}")
MARK = "\u0100"


def _repaired(raw: Column) -> Column:
    """Every byte outside a valid sequence becomes U+FFFD.

    Bytes are read as one character each. A mark follows each valid sequence and
    replaces each other byte above ASCII; marks after a sequence then go, the rest stand for bad bytes.
    """
    marked = F.regexp_replace(F.decode(raw, "ISO-8859-1"), f"({MULTIBYTE})|[\\x80-\\xFF]", "$1" + MARK)
    alone = F.regexp_replace(marked, f"(?<=[\\x80-\\xFF]){MARK}", "")
    return F.encode(F.replace(alone, F.lit(MARK), F.lit("\u00EF\u00BF\u00BD")), "ISO-8859-1").cast("string")


def payload_text(col: str | Column) -> Column:
    """Read message bytes as UTF-8 text; each byte that is not part of a valid sequence becomes U+FFFD.

    A plain cast keeps invalid bytes inside the string, where they would still
    split keys that print alike. Only such payloads are repaired, in the JVM.
    Null stays null.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.when(F.is_valid_utf8(c.cast("string")), c.cast("string")).otherwise(_repaired(c.cast("binary")))
