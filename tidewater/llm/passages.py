"""Remove passages that an earlier document already holds, word for word.

A passage is a run of ``window`` words. Every passage has one seed: the run of half as
many words in it with the smallest hash. Only passages whose seed occurs in
several documents can recur, so the corpus is first read for seeds, which are
few. Stretches of text around recurring seeds are then cut out, the passages in them that do recur are
confirmed, and Aho-Corasick automata over the words of confirmed passages locate every occurrence.

An automaton over all passages would grow with the corpus, so there is one for each group of seeds. A stretch only has
to meet the automaton of its own seed. Where many stretches share a seed, several tasks build the same automaton
and take a part of the stretches each.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from tidewater.llm.hashing import mixed, run_hashes, small_batches, text_bytes, word_hashes
from tidewater.llm.tables import saved
from tidewater.operators.sizing import broadcast_if_small

SURVEY = "doc_id long, seed long, n_words long, f1 long, f2 long"


def _least(values: np.ndarray, size: int) -> np.ndarray:
    """The minimum of every ``size`` neighbouring values."""
    length = 1
    n = len(values) - size + 1
    while length * 2 <= size:
        values = np.minimum(values[:-length], values[length:])
        length *= 2
    return np.minimum(values[:n], values[size - length:size - length + n])


def _seeds(hashes: np.ndarray, window: int) -> np.ndarray:
    """The seed of the passage that starts at each word."""
    half = window // 2
    return _least(run_hashes(hashes, half, seed=21), window - half + 1)


def _survey(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in small_batches(whole, "text"):
                hashes, _, _, first = word_hashes(*text_bytes(batch.column("text")), lower=False)
                ids, seeds, sizes, one, two = [], [], [], [], []
                for doc_id, a, b in zip(batch.column("doc_id").to_pylist(), first[:-1], first[1:], strict=True):
                    own = hashes[a:b]
                    places = mixed(own + np.arange(len(own), dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
                    found = np.unique(_seeds(own, window)).view(np.int64).tolist() if len(own) >= window else []
                    ids += [doc_id] * (len(found) + 1)
                    seeds += [None, *found]
                    sizes += [len(own)] + [None] * len(found)
                    one += [int(places.sum().view(np.int64)) if len(own) else 0] + [None] * len(found)
                    two += [int(np.bitwise_xor.reduce(mixed(places)).view(np.int64)) if len(own) else 0] + [None] * len(found)
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in (ids, seeds, sizes, one, two)],
                                                 ["doc_id", "seed", "n_words", "f1", "f2"])

    return run


def _stretches(window: int):
    """The text around each recurring seed, as word hashes: neighbouring passages with one seed make one stretch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in small_batches(whole, "text"):
                hashes, _, _, first = word_hashes(*text_bytes(batch.column("text")), lower=False)
                ids, seeds, places, words = [], [], [], []
                for row, (a, b) in enumerate(zip(first[:-1], first[1:], strict=True)):
                    known = batch.column("seeds")[row].values.to_numpy(zero_copy_only=False).view(np.uint64)
                    own = _seeds(hashes[a:b], window)
                    starts = np.flatnonzero(np.r_[True, own[1:] != own[:-1]])
                    ends = np.r_[starts[1:], len(own)]
                    recurs = np.isin(own[starts], known)
                    for start, end in zip(starts[recurs].tolist(), ends[recurs].tolist(), strict=True):
                        places.append(start)
                        words.append(hashes[a + start:a + end - 1 + window].tobytes())
                    seeds += own[starts[recurs]].view(np.int64).tolist()
                    ids += [batch.column("doc_id")[row].as_py()] * int(recurs.sum())
                yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(seeds, pa.int64()), pa.array(places, pa.int32()),
                                                  pa.array(words, pa.binary())], ["doc_id", "seed", "at", "words"])

    return run


def _laid_out(column: pa.Array, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The words of all stretches, where each stretch begins, and the stretch and the first word of every passage."""
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    first = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1] // 8
    words = np.frombuffer(data, np.uint64, count=int(first[-1]))[first[0]:]
    first = first - first[0]
    sizes = np.diff(first) - window + 1
    rows = np.repeat(np.arange(len(sizes)), sizes)
    return words, first, rows, np.arange(len(rows)) + rows * (window - 1)


def _passages(window: int):
    """Two hashes of every passage in the stretches."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                words, _, rows, at = _laid_out(batch.column("words"), window)
                keys = [pa.array(run_hashes(words, window, seed=s)[at].view(np.int64)) for s in (31, 47)]
                yield pa.RecordBatch.from_arrays([*keys, *(batch.column(c).take(pa.array(rows)) for c in ("seed", "doc_id"))],
                                                 ["key", "check", "seed", "doc_id"])

    return run


def _locate(window: int, most: int):
    """Places of confirmed passages in stretches, found with automata of at most ``most`` passages, one after the other."""

    def letters(words: np.ndarray) -> list[int]:
        return (words >> np.uint64(32)).tolist()

    def automata(sources: pa.Table) -> Iterator[ahocorasick.Automaton]:
        automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
        for source in sources.to_batches():
            words, _, rows, at = _laid_out(source.column("source"), window)
            keys, owners, spelled = run_hashes(words, window, seed=31).view(np.int64)[at].tolist(), source.column("owner").to_pylist(), letters(words)
            confirmed = [set(k) for k in source.column("keys").to_pylist()]
            for key, row, place in zip(keys, rows.tolist(), at.tolist(), strict=True):
                if key in confirmed[row]:
                    passage = tuple(spelled[place:place + window])
                    # Letters are half a word's hash; the key tells passages apart that they do not.
                    known = automaton.get(passage, None)
                    if known is None:
                        automaton.add_word(passage, {key: owners[row]})
                    else:
                        known[key] = owners[row]
                    if len(automaton) == most:
                        automaton.make_automaton()
                        yield automaton
                        automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
        if len(automaton):
            automaton.make_automaton()
            yield automaton

    def run(sources: pa.Table, stretches: pa.Table) -> pa.Table:
        ids, places = [], []
        for automaton in automata(sources):
            for batch in stretches.to_batches(max_chunksize=10_000):
                words, first, _, _ = _laid_out(batch.column("words"), window)
                keys = run_hashes(words, window, seed=31).view(np.int64)
                for doc_id, at, a, b in zip(batch.column("doc_id").to_pylist(), batch.column("at").to_pylist(), first[:-1].tolist(), first[1:].tolist(), strict=True):
                    found = [at + end - window + 1 for end, known in automaton.iter(tuple(letters(words[a:b])))
                             if known.get(int(keys[a + end - window + 1]), doc_id) < doc_id]
                    if found:
                        ids.append(doc_id)
                        places.append(found)
        return pa.table({"doc_id": pa.array(ids, pa.int64()), "places": pa.array(places, pa.list_(pa.int32()))})

    return run


def _occurrences(stretches: DataFrame, window: int, most: int, share: int) -> DataFrame:
    """Where each document holds passages that a document with a smaller id holds too."""
    confirmed = saved(stretches.mapInArrow(_passages(window), "key long, check long, seed long, doc_id long")
                      .groupBy("key", "check", "seed").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
                      .where("low < high").select("key", "seed", F.col("low").alias("doc_id")), "recurring-passages")
    shards = max(1, -(-confirmed.count() // most))
    shard = F.pmod(F.xxhash64("seed"), F.lit(shards)).alias("shard")
    keys = broadcast_if_small(confirmed.groupBy("doc_id", "seed").agg(F.collect_set("key").alias("keys")))
    sources = stretches.join(keys, ["doc_id", "seed"]).select(shard, F.col("doc_id").alias("owner"), F.col("words").alias("source"), "keys")
    parts = broadcast_if_small(stretches.groupBy(shard).agg(F.ceil(F.count("*") / share).cast("int").alias("parts")))
    known = keys.select("seed").distinct()
    spread = (stretches.join(known, "seed", "left_semi").select(shard, "doc_id", "at", "words").join(parts, "shard")
              .withColumn("part", F.pmod(F.xxhash64("doc_id", "at"), F.col("parts")).cast("int")).drop("parts"))
    copied = sources.join(parts, "shard").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).drop("parts")
    return (copied.groupBy("shard", "part").cogroup(spread.groupBy("shard", "part"))
            .applyInArrow(_locate(window, most), "doc_id long, places array<int>"))


def _cut(window: int):
    """A column function of text, removed places and whole copies: the words left, how many there were and how many went."""

    @arrow_udf("struct<kept:string,n_words:long,n_removed:long>")
    def cut(columns: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for column in columns:
            kept, sizes, removed = [], [], []
            for batch in small_batches(pa.RecordBatch.from_arrays(list(column), ["text", "places", "copy"]), "text"):
                data, rows = text_bytes(batch.column("text"))
                _, starts, ends, first = word_hashes(data, rows, lower=False)
                raw = data.tobytes()
                places, copies = batch.column("places"), batch.column("copy").to_pylist()
                for row, (a, b) in enumerate(zip(first[:-1], first[1:], strict=True)):
                    n = int(b - a)
                    change = np.zeros(n + 1, np.int64)
                    if copies[row]:
                        change[0] = 1
                    elif places[row].is_valid:
                        at = np.unique(places[row].values.to_numpy(zero_copy_only=False))
                        np.add.at(change, at, 1)
                        np.add.at(change, at + window, -1)
                    stay = np.flatnonzero(np.cumsum(change[:-1]) == 0)
                    if len(stay) == n:
                        words = raw[rows[row]:rows[row + 1]].split()
                    else:
                        words = [raw[s:e] for s, e in zip(starts[a:b][stay], ends[a:b][stay], strict=True)]
                    kept.append(b" ".join(words).decode())
                    sizes.append(n)
                    removed.append(n - len(stay))
            yield pa.StructArray.from_arrays([pa.array(kept, pa.string()), pa.array(sizes, pa.int64()),
                                              pa.array(removed, pa.int64())], ["kept", "n_words", "n_removed"])

    return cut


def _repeats(docs: DataFrame, window: int, most: int = 20_000, share: int = 50_000) -> DataFrame:
    """Places of repeated passages in each document that has any; ``copy`` marks those that go entirely."""
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    survey = saved(texts.mapInArrow(_survey(window), SURVEY), "seeds")
    sizes = survey.where(F.col("n_words") >= window).select("doc_id", "n_words", "f1", "f2")
    firsts = sizes.groupBy("n_words", "f1", "f2").agg(F.min("doc_id").alias("first"))
    copies = (sizes.join(firsts, ["n_words", "f1", "f2"]).where("doc_id > first").select("doc_id").distinct())
    copies = broadcast_if_small(copies)
    seeds = survey.where("seed is not null").select("seed", "doc_id").join(copies, "doc_id", "left_anti")
    recurring = seeds.groupBy("seed").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high")
    marks = saved(seeds.join(recurring.select("seed"), "seed", "left_semi")
                  .groupBy("doc_id").agg(F.collect_set("seed").alias("seeds")), "recurring-seeds")
    stretches = saved(texts.join(marks, "doc_id").select("doc_id", "text", "seeds")
                      .mapInArrow(_stretches(window), "doc_id long, seed long, at int, words binary"), "stretches")
    places = saved(_occurrences(stretches, window, most, share).groupBy("doc_id").agg(F.flatten(F.collect_list("places")).alias("places"))
                   .unionByName(copies.select("doc_id", F.lit(None).cast("array<int>").alias("places"))), "places")
    return places.select(F.col("doc_id").alias("repeat_id"), F.col("places").alias("repeat_places"),
                         F.col("places").isNull().alias("repeat_copy"))


def without_repeats(docs: DataFrame, window: int = 50, most: int = 20_000, share: int = 50_000) -> DataFrame:
    """Texts without the passages that a document with a smaller id also holds.

    ``docs`` has ``doc_id`` (long) and ``text``. Words are split at ASCII white space and compared unchanged.
    A word goes if any run of ``window`` words over it also stands in a document
    with a smaller ``doc_id``; runs are judged on the given texts, not on what is
    left of them. Returns ``doc_id``, ``kept`` (words joined by one space),
    ``n_words`` and ``n_removed``. Null, empty and blank texts keep no words; texts shorter than
    ``window`` words stay whole. A repeated row is treated like its first copy.

    Whole copies of a text are recognized by their fingerprint and go entirely,
    so a large group of copies costs no more than one of them. ``most`` bounds the passages of one automaton, and
    ``share`` is about how many stretches of text one task searches; neither changes the result.
    """
    found = _cut(window)("text", "repeat_places", "repeat_copy")
    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
            .join(_repeats(docs, window, most, share), F.col("doc_id") == F.col("repeat_id"), "left")
            .select("doc_id", found.alias("found")).select("doc_id", "found.*"))


def drop_repeats(docs: DataFrame, window: int = 50) -> DataFrame:
    """The documents with repeated passages cut from their texts; those left without words go.

    Texts that lose nothing keep their white space. ``n_chars``, if there is such a column, follows the new text.
    """
    repeats = _repeats(docs, window)
    marked = docs.join(repeats, docs["doc_id"] == repeats["repeat_id"], "left")
    whole = F.col("repeat_id").isNull()
    cut = (marked.withColumn("_cut", _cut(window)(F.when(~whole, F.col("text")), "repeat_places", "repeat_copy"))
           .where(whole | (F.col("_cut.kept") != "")).withColumn("text", F.when(whole, F.col("text")).otherwise(F.col("_cut.kept"))))
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.when(whole, F.col("n_chars")).otherwise(F.length("text")).cast(docs.schema["n_chars"].dataType))
    return cut.select(*docs.columns)
