"""Byte-pair encoding and decoding with a given vocabulary.

A piece of text is encoded by taking the longest token at each place, as an Aho-Corasick
automaton finds them, and going back to a shorter one where two neighbours
would not stay apart under the merge rules. Which pairs do is kept in a table that
fills as pairs are met. This gives exactly the tokens of the merge rules, in
time linear in the text. Decoding reads token bytes by offset from one buffer.
"""

from __future__ import annotations

import functools
import itertools
import json
import re
from collections.abc import Callable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import SparkSession
from pyspark.sql.functions import arrow_udf

SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# The same for texts of ASCII only, which need no Unicode properties.
PLAIN_SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?[A-Za-z]+| ?[0-9]+| ?[^\t-\r A-Za-z0-9]+"
               r"|[\t-\r ]+(?![^\t-\r ])|[\t-\r ]+")
MOST_PIECES = 300_000  # remembered pieces per process; beyond that the memory starts anew
DECODE_TOKENS = 1 << 18


def byte_letters() -> list[str]:
    """The printable letter that byte-level vocabularies write for each byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    spare = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(spare)) for b in range(256)]


class Pieces(dict):
    """Tokens of text pieces, worked out when first asked for."""

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]]):
        self.letters = byte_letters()
        self.ids = vocabulary
        self.ranks = {pair: rank for rank, pair in enumerate(merges)}
        # How each token came about, and when; single letters are there from the start.
        self.halves: dict[str, tuple[str, str]] = {}
        self.made = dict.fromkeys(self.letters, -1)
        self.pairs: dict[tuple[str, str], bool] = {}
        for rank, (one, two) in enumerate(merges):
            # A merge that others always get ahead of makes no token.
            if one + two not in self.made and one in self.made and two in self.made and self._meet_first(one, two, rank):
                self.halves[one + two] = one, two
                self.made[one + two] = rank
        self.automaton = ahocorasick.Automaton()
        for token in self.made.keys() & vocabulary.keys():
            self.automaton.add_word(token, (len(token) - 1, token))
        self.automaton.make_automaton()

    def _meet_first(self, left: str, right: str, limit: int) -> bool:
        """Whether no merge of a rank below ``limit`` joins the end of one token to the start of the other.

        The two tokens are taken apart again, latest merge first. Each pair of
        neighbours on the way must not merge before one of them has grown. Of equal
        merges the one further left comes first.
        """
        left_grows = right_grows = limit
        while True:
            rank = self.ranks.get((left, right), limit)
            if rank < left_grows and (rank <= right_grows if right_grows < limit else rank < limit):
                return False
            if self.made[left] > self.made[right]:
                left_grows, left = self.made[left], self.halves[left][1]
            elif right in self.halves:
                right_grows, right = self.made[right], self.halves[right][0]
            else:
                return True

    def apart(self, left: str, right: str) -> bool:
        """Whether two neighbouring tokens stay as they are under the merge rules."""
        known = self.pairs.get((left, right))
        if known is None:
            if len(self.pairs) > MOST_PIECES:
                self.pairs.clear()
            known = self.pairs[left, right] = self._meet_first(left, right, len(self.ranks))
        return known

    def tokens(self, text: str) -> list[str]:
        # Often the longest tokens from left to right are right at once.
        chosen = [token for _, (_, token) in self.automaton.iter_long(text)]
        if all(map(self.apart, chosen, chosen[1:])):
            return chosen
        longest = [""] * len(text)
        for end, (before, token) in self.automaton.iter(text):
            longest[end - before] = token
        chosen = []
        at = 0
        dead = set()  # places from which no valid rest follows
        token = longest[0]
        while at < len(text):
            while token and (at + len(token) in dead or chosen and not self.apart(chosen[-1], token)):
                token = self.shorter(token)
            if token:
                chosen.append(token)
                at += len(token)
                token = longest[at] if at < len(text) else ""
            else:
                dead.add(at)
                token = chosen.pop()
                at -= len(token)
                token = self.shorter(token)
        return chosen

    def shorter(self, token: str) -> str:
        """The longest token that a token begins with, other than itself."""
        token = token[:-1]
        while token and not self.automaton.exists(token):
            token = token[:-1]
        return token

    def __missing__(self, piece: str) -> list[int]:
        if len(self) > MOST_PIECES:
            self.clear()
        ids = [self.ids[t] for t in self.tokens("".join(map(self.letters.__getitem__, piece.encode())))]
        self[piece] = ids
        return ids


class Codec:
    """Encoder and decoder of one vocabulary file in the JSON form of the tokenizers library."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        self.definition = definition
        self.added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special = regex.compile("(" + "|".join(map(regex.escape, sorted(self.added, key=len, reverse=True))) + ")")
        self.split = regex.compile(SPLIT)
        self.plain_split = re.compile(PLAIN_SPLIT)
        number = {letter: b for b, letter in enumerate(byte_letters())}
        texts = {i: bytes(map(number.__getitem__, t)) for t, i in spec["model"]["vocab"].items()}
        texts |= {i: t.encode() for t, i in self.added.items()}
        parts = [texts.get(i, b"") for i in range(max(texts) + 1)]
        self.bytes = np.frombuffer(b"".join(parts), np.uint8)
        self.offsets = np.cumsum([0, *map(len, parts)])

    @functools.cached_property
    def pieces(self) -> Pieces:
        """What encoding needs; a process that only decodes never holds it."""
        model = json.loads(self.definition)["model"]
        return Pieces(model["vocab"], [tuple(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]])

    def encode(self, text: str) -> list[int]:
        out: list[int] = []
        for part in self.special.split(text) if self.added else [text]:
            if part in self.added:
                out.append(self.added[part])
            else:
                split = self.plain_split if part.isascii() else self.split
                out += itertools.chain.from_iterable(map(self.pieces.__getitem__, split.findall(part)))
        return out

    def decode(self, ids: np.ndarray) -> str:
        whole = []
        for first in range(0, len(ids), DECODE_TOKENS):
            own = ids[first:first + DECODE_TOKENS]
            starts = self.offsets[own]
            sizes = self.offsets[own + 1] - starts
            heads = np.cumsum(sizes) - sizes
            whole.append(self.bytes[np.repeat(starts - heads, sizes) + np.arange(int(sizes.sum()))].tobytes())
        return b"".join(whole).decode("utf-8", "replace")


def _codec(shipped: Broadcast) -> Codec:
    """The codec of a broadcast vocabulary, built once per Python process and kept with it."""
    held = shipped.value
    if "codec" not in held:
        held["codec"] = Codec(held["definition"])
    return held["codec"]


def _ship(spark: SparkSession, vocabulary: str) -> Broadcast:
    with open(vocabulary, encoding="utf-8") as file:
        return spark.sparkContext.broadcast({"definition": file.read()})


def _encoded(codec: Codec, column: pa.Array) -> pa.ListArray:
    rows = [np.array(codec.encode(text.as_py() or ""), np.int32) for text in column]
    offsets = np.cumsum([0, *map(len, rows)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([*rows, np.zeros(0, np.int32)])))


def _decoded(codec: Codec, column: pa.ListArray) -> pa.Array:
    return pa.array([codec.decode(ids.values.to_numpy(zero_copy_only=False).astype(np.int64)) if ids.is_valid else ""
                     for ids in column], pa.string())


def _few(columns: Iterator[pa.Array], most: int = 1 << 20) -> Iterator[pa.Array]:
    """Slices of the columns with about ``most`` bytes each, so that a process holds few texts and tokens at once."""
    for column in columns:
        rows = max(1, len(column) * most // max(1, column.nbytes))
        for first in range(0, len(column), rows):
            yield column.slice(first, rows)


def codec_functions(spark: SparkSession, vocabulary: str) -> tuple[Callable, Callable]:
    """Column functions ``encode(text)`` and ``decode(ids)`` for a vocabulary file.

    ``vocabulary`` is the path of a byte-level BPE file in JSON form, read by the
    driver. Special tokens written in a text are encoded as such. A null or empty text has
    no tokens, and no tokens decode to an empty text; texts of any length are encoded whole.
    Bytes that are not UTF-8 after decoding become U+FFFD.
    """
    definition = _ship(spark, vocabulary)

    @arrow_udf("array<int>")
    def encode(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = _codec(definition)
        for column in _few(columns):
            yield _encoded(codec, column)

    @arrow_udf("string")
    def decode(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = _codec(definition)
        for column in _few(columns):
            yield _decoded(codec, column)

    return encode, decode


def round_trip_function(spark: SparkSession, vocabulary: str) -> Callable:
    """A column function of a text: its token ``ids`` and the text ``decoded`` from them.

    It does what both ``codec_functions`` do one after the other, in one Python process instead of two.
    """
    definition = _ship(spark, vocabulary)

    @arrow_udf("struct<ids:array<int>,decoded:string>")
    def round_trip(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = _codec(definition)
        for column in _few(columns):
            ids = _encoded(codec, column)
            yield pa.StructArray.from_arrays([ids, _decoded(codec, ids)], ["ids", "decoded"])

    return round_trip
