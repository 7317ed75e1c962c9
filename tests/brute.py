"""Plain-Python versions of the record and document rules, for checking the Spark jobs.

They read the Parquet tables with pyarrow and apply the rules row by row.
"""

from __future__ import annotations

import base64
import gzip
import json

import numpy as np
import pyarrow.parquet as pq

KV = [("value", "str"), ("count", "int32")]
TYPED = [("k1", "str"), ("k2", "int32"), ("l", "int64"), ("f", "float32"), ("d", "float64"), ("b", "bool")]
LIMITS = {"int32": 2 ** 31, "int64": 2 ** 63}


def rows(tables_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{tables_dir}/{name}.parquet").to_pylist()


def text_of(b):
    return None if b is None else bytes(b).decode("utf-8", errors="replace")


def _fits(v, kind):
    if kind == "str":
        return isinstance(v, str), v
    if kind in LIMITS:
        ok = isinstance(v, int) and not isinstance(v, bool) and -LIMITS[kind] <= v < LIMITS[kind]
        return ok, v
    if kind in ("float32", "float64"):
        ok = isinstance(v, (int, float)) and not isinstance(v, bool)
        if not ok:
            return False, None
        return True, float(np.float32(v)) if kind == "float32" else float(v)
    if kind == "bool":
        return isinstance(v, bool), v
    raise ValueError(kind)


def parse(value: bytes | None, model) -> tuple[str, dict | None]:
    """('tombstone' | 'malformed' | 'ok', record)."""
    text = text_of(value)
    if text is None:
        return "tombstone", None
    try:
        obj = json.loads(text)
    except ValueError:
        return "malformed", None
    if not isinstance(obj, dict):
        return "malformed", None
    rec = {}
    for name, kind in model:
        v = obj.get(name)
        if v is None:
            rec[name] = None
            continue
        ok, out = _fits(v, kind)
        if not ok:
            return "malformed", None
        rec[name] = out
    return "ok", rec


def classify(value, model, keys):
    """('accepted' | 'dropped' | 'rejected', reason, record with "" keys as null)."""
    state, rec = parse(value, model)
    if state == "malformed":
        return "rejected", "malformed", None
    if state == "tombstone" or all(rec[k] is None for k in keys):
        return "dropped", None, rec
    rec = dict(rec)
    for name, kind in model:
        if name in keys and kind == "str" and rec[name] == "":
            rec[name] = None
    if any(rec[k] is None for k in keys):
        return "rejected", "null_key", rec
    return "accepted", None, rec


def upsert(target: list[dict], log: list[dict], model, keys) -> list[tuple]:
    table = {tuple(r[k] for k in keys): r for r in target}
    latest = {}
    for r in log:
        status, _, rec = classify(r["value"], model, keys)
        if status != "accepted":
            continue
        key = tuple(rec[k] for k in keys)
        order = (r["timestamp"], r["partition"], r["offset"])
        if key not in latest or order > latest[key][0]:
            latest[key] = (order, rec)
    for key, (_, rec) in latest.items():
        table[key] = rec
    names = [n for n, _ in model]
    return [tuple(r[n] for n in names) for r in table.values()]


# --- loan documents -----------------------------------------------------------

def decode(body: bytes | None) -> tuple[dict | None, str | None, str | None]:
    """(document, text, failed stage)."""
    try:
        env = json.loads(bytes(body).decode("utf-8"))
    except (ValueError, TypeError):
        return None, None, "envelope"
    if not isinstance(env, dict) or not isinstance(env.get("zipBody"), str):
        return None, None, "envelope"
    try:
        raw = gzip.decompress(base64.b64decode(env["zipBody"], validate=True))
    except Exception:
        return None, None, "payload"
    try:
        text = raw.decode("utf-8")
        doc = json.loads(text)
    except ValueError:
        return None, None, "document"
    if not isinstance(doc, dict):
        return None, None, "document"
    return doc, text, None


def field(obj, *path):
    for p in path:
        if not isinstance(obj, dict):
            return None
        obj = obj.get(p)
    return obj


def as_text(v):
    """A JSON value read into a string column."""
    if v is None or isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (dict, list)):
        return json.dumps(v, ensure_ascii=False, separators=(",", ":"))
    return str(v)


def as_long(v):
    return v if isinstance(v, int) and not isinstance(v, bool) else None
