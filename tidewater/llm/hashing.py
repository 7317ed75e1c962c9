"""Words of many texts as numpy arrays of hashes, straight from Arrow buffers.

Texts stay UTF-8 bytes; words are runs of bytes other than space and ASCII control
white space, so no text is ever cut or turned into Python strings.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

MIX_1, MIX_2 = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
CHUNK_BYTES = 1 << 20


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finalizer of splitmix64)."""
    h = (h ^ (h >> np.uint64(30))) * MIX_1
    h = (h ^ (h >> np.uint64(27))) * MIX_2
    return h ^ (h >> np.uint64(31))


def _odd(seed: int, n: int) -> np.ndarray:
    return mixed(np.arange(1, n + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(seed)) | np.uint64(1)


BYTE_VALUES = _odd(11, 256)
LOWERED = BYTE_VALUES.copy()
LOWERED[65:91] = BYTE_VALUES[97:123]
BREAK = np.zeros(256, bool)
BREAK[[9, 10, 11, 12, 13, 32]] = True


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A string column's bytes and the offsets of its rows; null rows are empty."""
    column = column.fill_null("").cast(pa.large_string())
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    whole = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return whole[at[0]:at[-1]], at - at[0]


def small_batches(batch: pa.RecordBatch, text: str, most: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Slices of a batch that hold about ``most`` bytes of text each, and at least one row."""
    _, at = text_bytes(batch.column(text))
    first = 0
    while first < batch.num_rows:
        past = max(first + 1, int(np.searchsorted(at, at[first] + most, "right")) - 1)
        yield batch.slice(first, past - first)
        first = past


def word_hashes(data: np.ndarray, rows: np.ndarray, lower: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash, first byte and end of every word, and where each row's words begin.

    The last array has one more entry than there are rows.
    """
    if not len(data):
        none = np.zeros(0, np.int64)
        return none.astype(np.uint64), none, none, np.zeros(len(rows), np.int64)
    inside = ~BREAK[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[rows] = True
    starts = np.flatnonzero(inside & (edge[:-1] | ~np.r_[False, inside[:-1]]))
    ends = np.flatnonzero(inside & (edge[1:] | ~np.r_[inside[1:], False])) + 1
    table, lengths = LOWERED if lower else BYTE_VALUES, ends - starts
    hashes = np.empty(len(starts), np.uint64)
    total = np.cumsum(lengths)
    first = 0
    while first < len(starts):
        before = total[first - 1] if first else 0
        past = max(first + 1, int(np.searchsorted(total, before + CHUNK_BYTES, "right")))
        own = lengths[first:past]
        heads = np.cumsum(own) - own
        within = np.arange(int(own.sum())) - np.repeat(heads, own)
        powers = _odd(7, int(own.max()))
        values = table[data[within + np.repeat(starts[first:past], own)]] * powers[within]
        hashes[first:past] = mixed(np.add.reduceat(values, heads) + own.astype(np.uint64))
        first = past
    return hashes, starts, ends, np.searchsorted(starts, rows)


def run_hashes(hashes: np.ndarray, size: int, seed: int = 3) -> np.ndarray:
    """Hash of the ``size`` words that start at each place; the last ``size - 1`` places have none."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    factors = _odd(seed, size)
    if size <= 8:
        out = np.zeros(n, np.uint64)
        for i in range(size):
            out += hashes[i:i + n] * factors[i]
        return mixed(out)
    # Powers of two lengths are doubled up, then two overlapping pieces make the run.
    piece, length = hashes, 1
    while length * 2 <= size:
        piece = mixed(piece[:-length] * factors[0] + piece[length:] * factors[1])
        length *= 2
    return mixed(piece[:n] * factors[2] + piece[size - length:size - length + n] * factors[3])
