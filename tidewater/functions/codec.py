"""Decoding of compressed message envelopes.

A loan message body is a UTF-8 JSON object whose ``zipBody`` string holds
base64 of one complete gzip stream of a UTF-8 JSON object, the document. Spark
has no gzip function, so this is the one step that runs in Python: an Arrow
UDF over the body column. It returns the document text, or the
stage that failed.
"""

from __future__ import annotations

import base64
import binascii
import json
import sys
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

REASON_ENVELOPE = "envelope"
REASON_PAYLOAD = "payload"
REASON_DOCUMENT = "document"

# Ship this module's code with the UDF, so executors need no installed package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

DECODED_TYPE = T.StructType([T.StructField("document", T.StringType()), T.StructField("reason", T.StringType())])


# Compressions a zipBody may carry: gzip (the default), a bare zlib stream, or none.
CODECS = ("gzip", "zlib", "none")
# Bodies whose documents a Python process holds at once.
DECODED_ROWS = 100


def _inflate(compressed: bytes, codec: str) -> bytes:
    if codec == "none":
        return compressed
    inflater = zlib.decompressobj(wbits=16 + zlib.MAX_WBITS if codec == "gzip" else zlib.MAX_WBITS)
    raw = inflater.decompress(compressed)
    if not inflater.eof or inflater.unused_data:
        raise ValueError("not one complete compressed stream")
    return raw


def decode_body(body: bytes | None, codec: str = "gzip") -> tuple[str | None, str | None]:
    """Return ``(document_text, None)`` or ``(None, failed_stage)`` for one body."""
    if body is None:
        return None, REASON_ENVELOPE
    try:
        envelope = json.loads(bytes(body).decode("utf-8"))
    except (ValueError, RecursionError):
        return None, REASON_ENVELOPE
    if not isinstance(envelope, dict):
        return None, REASON_ENVELOPE
    packed = envelope.get("zipBody")
    if not isinstance(packed, str):
        return None, REASON_ENVELOPE
    try:
        raw = _inflate(base64.b64decode(packed, validate=True), codec)
    except (binascii.Error, ValueError, zlib.error):
        return None, REASON_PAYLOAD
    try:
        text = raw.decode("utf-8")
        document = json.loads(text)
    except (ValueError, RecursionError):
        return None, REASON_DOCUMENT
    if not isinstance(document, dict):
        return None, REASON_DOCUMENT
    return text, None


def _decoder(codec: str):
    @F.arrow_udf(DECODED_TYPE)
    def decode_bodies(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            for first in range(0, len(column), DECODED_ROWS):
                decoded = [decode_body(body.as_py(), codec) for body in column.slice(first, DECODED_ROWS)]
                yield pa.StructArray.from_arrays([pa.array([d[k] for d in decoded], pa.string()) for k in range(2)],
                                                 ["document", "reason"])
    return decode_bodies


def decode_envelope(body: str | Column, codec: str = "gzip") -> Column:
    """Struct ``<document, reason>``: document text when it decodes, else the failed stage."""
    if codec not in CODECS:
        raise ValueError(f"codec must be one of {CODECS}, got {codec!r}")
    c = F.col(body) if isinstance(body, str) else body
    return _decoder(codec)(c)
