"""Mine fixed phrases of each language from a weighted de Bruijn graph of its words.

A node is a run of ``longest - 1`` words and an edge leads to the run one word further on, so an
edge spells a phrase of ``longest`` words. Only edges are counted in the texts. All shorter phrases follow
from them: whatever passes through a node leaves it by an edge or ends there with its piece of text.
A node that everything enters by one edge and leaves by one edge lies on an unary path; it is merged into that
path, and its count is read off the edge.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.hashing import mixed, small_batches, text_bytes
from tidewater.llm.tables import join_counted, saved, small_arrow_batches

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
ROWS = pa.schema([("lang", pa.string()), ("phrase", pa.string()), ("n", pa.int64())])
SPACE = pa.scalar(" ", pa.large_string())
ENDS_PIECE = np.zeros(256, bool)
ENDS_PIECE[list(b".,;:!?\n\x0b\x0c\r")] = True
ENDS_WORD = ENDS_PIECE.copy()
ENDS_WORD[list(b" \t")] = True
# Phrases that are put together from their words, or hashed as Python strings, at a time.
SPELLED = 1 << 16
# Shares of a bucket that are counted one after the other.
SHARES = 4


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Lower-cased words of all texts, the row of each, and a number that changes where a piece ends."""
    data, rows = text_bytes(texts)
    inside = ~ENDS_WORD[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[rows] = True
    starts = np.flatnonzero(inside & (edge[:-1] | ~np.r_[False, inside[:-1]]))
    ends = np.flatnonzero(inside & (edge[1:] | ~np.r_[inside[1:], False])) + 1
    offsets = np.r_[0, np.cumsum(ends - starts)]
    words = pa.Array.from_buffers(pa.large_string(), len(starts),
                                  [None, pa.py_buffer(offsets), pa.py_buffer(LOWER[data[inside]])])
    row = np.searchsorted(rows, starts, "right") - 1
    return words, row, np.searchsorted(np.flatnonzero(ENDS_PIECE[data]), starts) + row


def _edges(texts: pa.Array, langs: pa.Array, longest: int) -> tuple[pa.Table, np.ndarray]:
    """The edges of some texts with their counts, and the node each starts from. Where a piece ends, phrases of fewer words take their place."""
    words, row, piece = _words(texts)
    coded, langs = words.dictionary_encode(), langs.fill_null("und").dictionary_encode()
    del words
    own, none = coded.indices.to_numpy(), len(coded.dictionary)
    columns = [own]
    for i in range(1, longest):
        after = np.full(len(own), none, np.int32)
        np.copyto(after[:-i], own[i:], where=piece[i:] == piece[:-i])
        columns.append(after)
    del piece
    key, kinds = langs.indices.to_numpy().astype(np.int64)[row], len(langs.dictionary)
    for column in columns:
        if kinds * (none + 1) >= 1 << 62:
            order, starts = _runs(key)
            kinds = len(starts)
            key[order] = np.repeat(np.arange(kinds), np.diff(starts, append=len(key)))
        key *= none + 1
        key += column
        kinds *= none + 1
    # In order of words, neighbouring edges begin alike and are small when compressed.
    order, starts = _runs(key)
    first, counts = order[starts], np.diff(starts, append=len(key))
    del key, order, starts
    columns, row = [c[first] for c in columns], row[first]
    # A node's hash follows from those of its words, so no node is spelled out for it.
    worth = np.r_[_hashes(coded.dictionary), np.uint64(0)]
    nodes = np.zeros(len(first), np.uint64)
    for c in columns[:-1]:
        nodes = mixed(nodes + worth[c])
    phrases = [pa.array([], pa.string())]
    for at in range(0, len(first), SPELLED):
        spelled = [coded.dictionary.take(pa.array(c[at:at + SPELLED], mask=c[at:at + SPELLED] == none)) for c in columns]
        phrases.append(pc.binary_join_element_wise(*spelled, SPACE, null_handling="skip").cast(pa.string()))
    return pa.table({"lang": langs.take(pa.array(row)), "phrase": pa.concat_arrays(phrases), "n": pa.array(counts)}), nodes


def _runs(key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The places of all keys in sorted order, equal ones in their own, and where in it each distinct key begins."""
    order = np.argsort(key, kind="stable")
    own = key[order]
    return order, np.flatnonzero(np.r_[np.ones(min(1, len(own)), bool), own[1:] != own[:-1]])


def _size(phrases: pa.ChunkedArray) -> pa.ChunkedArray:
    return pc.add(pc.count_substring(phrases, " "), 1)


def _cut(rows: pa.Table, size: int) -> pa.ChunkedArray:
    """The phrases, without their last word where they have ``size`` words."""
    return pc.if_else(pc.equal(_size(rows["phrase"]), size),
                      pc.replace_substring_regex(rows["phrase"], " ?[^ ]*$", "", max_replacements=1), rows["phrase"])


def _hashes(texts: pa.Array) -> np.ndarray:
    return np.concatenate([np.zeros(0, np.uint64)] + [
        pd.util.hash_array(texts.slice(at, SPELLED).to_numpy(zero_copy_only=False).astype(object), categorize=False)
        for at in range(0, len(texts), SPELLED)])


def _packed(rows: pa.Table, nodes: np.ndarray, buckets: int) -> Iterator[pa.RecordBatch]:
    """The rows of each bucket of node hashes as one compressed table, which is much smaller to shuffle than its rows."""
    bucket = nodes % np.uint64(buckets)
    order = np.argsort(bucket, kind="stable")
    rows, bucket = rows.combine_chunks(), bucket[order]
    edges = np.r_[0, np.flatnonzero(np.diff(bucket)) + 1, len(bucket)]
    for a, b in zip(edges[:-1], edges[1:], strict=True):
        if a < b:
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, rows.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
                out.write_table(rows.take(pa.array(order[a:b])))
            yield pa.RecordBatch.from_arrays([pa.array([int(bucket[a])]), pa.array([sink.getvalue().to_pybytes()])], ["bucket", "rows"])


def _share(packed: pa.ChunkedArray, share: int) -> pa.Table:
    """The rows of packed tables whose phrases are in one of ``SHARES`` shares by the first two bytes.

    Phrases with the same first word are in the same share, so each share can be counted and shortened alone.
    """
    tables = [ROWS.empty_table()]
    for one in packed:
        rows = pa.ipc.open_stream(one.as_buffer()).read_all().cast(ROWS).combine_chunks()
        data, at = text_bytes(rows["phrase"].combine_chunks())
        second = np.where(np.diff(at) > 1, data[np.minimum(at[:-1] + 1, len(data) - 1)], ord(" "))
        tables.append(rows.filter(pa.array((data[at[:-1]] ^ second) % SHARES == share)))
    return pa.concat_tables(tables)


def _summed(rows: pa.Table) -> pa.Table:
    return rows.group_by(["lang", "phrase"], use_threads=False).aggregate([("n", "sum")]).rename_columns(ROWS.names)


def _flow(size: int, edges: bool, least: int, buckets: int):
    """Counts of one bucket's phrases of ``size`` words, and what they add to shorter ones.

    Frequent phrases are returned as they are. The rest of the result is packed for the next shorter size.
    With ``edges``, the bucket holds phrases of one word more, which are counted first.
    """

    def run(group: pa.Table) -> pa.Table:
        out, shorter = [], []
        for share in range(SHARES):
            rows = _share(group["rows"], share)
            for words in [size + 1, size] if edges else [size]:
                rows = _summed(rows)
                often = rows.filter(pc.and_(pc.equal(_size(rows["phrase"]), words), pc.greater_equal(rows["n"], least)))
                out.append(often.append_column("size", pa.array(np.full(len(often), words), pa.int32())))
                # Ends of shorter pieces meet the flow of longer runs that begin alike.
                rows = rows.set_column(1, "phrase", _cut(rows, words))
            shorter.append(_summed(rows))
        rows = pa.concat_tables(shorter)
        del shorter
        out.append(pa.Table.from_batches(_packed(rows, _hashes(rows["phrase"].combine_chunks()), buckets)) if size > 1 else
                   rows.append_column("size", pa.array(np.zeros(len(rows)), pa.int32())))
        empty = pa.schema([("bucket", pa.int64()), ("rows", pa.binary()), *ROWS, ("size", pa.int32())]).empty_table()
        return pa.concat_tables([empty, *out], promote_options="default")

    return run


def phrase_counts(docs: DataFrame, longest: int = 4, least: int = 30, bucket_chars: int = 8_000_000) -> DataFrame:
    """How often each phrase of up to ``longest`` words occurs in each language, if at least ``least`` times.

    ``docs`` has ``text`` and ``lang``. Returns ``lang``, ``phrase`` (words joined by a space), ``size`` (its
    words) and ``n``; a row of size 0 has the number of all words of a language. Phrases on unary paths of the
    graph are left out: each lies inside longer ones with the same count.

    Phrases are counted in buckets by hash, one for each ``bucket_chars`` characters of text, so a task's
    memory does not grow with the corpus. Every text adds a frequent phrase once for many places, so no bucket is hot.
    """
    texts = docs.select(F.coalesce("text", F.lit("")).alias("text"), F.col("lang").cast("string").alias("lang"))
    buckets = max(1, (texts.agg(F.sum(F.length("text"))).first()[0] or 0) // bucket_chars)

    def packed_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in small_batches(whole, "text", 4 << 20):
                yield from _packed(*_edges(batch.column("text"), batch.column("lang"), longest), buckets)

    packed, found = texts.mapInArrow(packed_edges, "bucket long, rows binary"), None
    for size in range(longest - 1, 0, -1):
        with small_arrow_batches(docs.sparkSession):
            flow = saved(packed.groupBy("bucket").applyInArrow(
                _flow(size, size == longest - 1, least, buckets), "bucket long, rows binary, lang string, phrase string, n long, size int"),
                "phrase-flow")
        packed = flow.where("rows is not null").select("bucket", "rows")
        own = flow.where("rows is null").select("lang", "phrase", "size", "n")
        found = own if found is None else found.unionByName(own)
    totals = found.where("size = 0").groupBy("lang", "phrase", "size").agg(F.sum("n").alias("n"))
    found = found.where("size > 0").unionByName(totals)
    if longest < 3:
        return found
    whole = found.where(F.col("size") == longest)
    enters = whole.select("lang", F.expr("substring(phrase, instr(phrase, ' ') + 1)").alias("phrase"), "n")
    leaves = whole.select("lang", F.substring_index("phrase", " ", longest - 1).alias("phrase"), "n")
    unary = enters.join(leaves, ["lang", "phrase", "n"])
    return found.join(unary, ["lang", "phrase", "n"], "left_anti").select("lang", "phrase", "size", "n")


def _part(first, size) -> F.Column:
    return F.array_join(F.slice("words", first, size), " ")


def collocations(docs: DataFrame, longest: int = 4, least: int = 30, covered: int = 80, most: int = 2000) -> DataFrame:
    """The ``most`` phrases of each language whose words belong together most.

    ``docs`` has ``text`` and ``lang``; a null text is empty and a null language is ``und``. A to Z are lower-cased, texts
    end a piece at ``.,;:!?`` and line breaks, and words are split at spaces and tabs. A phrase of 2 to
    ``longest`` words counts if it occurs ``least`` times within pieces. It is cut in two where that
    gives the lowest score, ``2000000 * a / (l + r)`` from its own count and those of both parts,
    rounded down. It goes if a longer phrase around it has ``covered`` hundredths of its
    count. Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (all words of the
    language) and ``score``. Equal scores are ranked by ``a`` and then by phrase. Repeated rows count as
    often as they stand there; empty tables give no phrases.
    """
    counts = saved(phrase_counts(docs, longest, least), "phrase-counts")
    wordy = counts.where("size > 1").withColumn("words", F.split("phrase", " "))
    inner = F.flatten(F.transform(
        F.sequence(F.lit(2), F.col("size") - 1),
        lambda size: F.transform(F.sequence(F.lit(1), F.col("size") - size + 1), lambda at: _part(at, size))))
    around = (wordy.where("size > 2").select("lang", F.explode(inner).alias("phrase"), "n")
              .groupBy("lang", "phrase").agg(F.max("n").alias("around")))
    kept = (wordy.join(around, ["lang", "phrase"], "left")
            .where(F.col("around").isNull() | (F.col("around") * 100 < F.col("n") * covered))
            .select("lang", "phrase", "size", "words", F.col("n").alias("a")))
    cuts = F.transform(F.sequence(F.lit(1), F.col("size") - 1), lambda k: F.array(
        _part(F.lit(1), k), _part(k + 1, F.col("size") - k)))
    parts = saved(kept.select("lang", F.col("phrase").alias("whole"), "a", F.explode(F.array_distinct(F.flatten(cuts))).alias("phrase")),
                  "phrase-parts")
    known = saved(parts.groupBy("lang", "phrase").agg(F.count("*").alias("times"), F.max("a").alias("path"))
                  .join(counts.where("size > 0").select("lang", "phrase", "n"), ["lang", "phrase"], "left")
                  # A part without a count of its own lies on an unary path, like the phrase around it.
                  .select("lang", "phrase", "times", F.coalesce("n", "path").alias("n")), "phrase-part-counts")
    counted = (join_counted(parts, known, ["lang", "phrase"], "times").groupBy("lang", "whole", "a")
               .agg(F.map_from_entries(F.collect_list(F.struct("phrase", "n"))).alias("counts"))
               .withColumn("words", F.split("whole", " ")).withColumn("size", F.size("words")))
    scored = F.transform(F.sequence(F.lit(1), F.col("size") - 1), lambda k: F.struct(
        k.alias("k"), F.col("counts")[_part(F.lit(1), k)].alias("l"),
        F.col("counts")[_part(k + 1, F.col("size") - k)].alias("r")))
    # Products may pass 64 bits.
    worst = F.array_min(F.transform(scored, lambda c: F.struct(
        F.floor(F.call_function("div", F.col("a").cast("decimal(19,0)") * F.lit(2_000_000).cast("decimal(7,0)"),
                                c["l"].cast("decimal(19,0)") + c["r"])).cast("long").alias("score"),
        c["k"].alias("k"), c["l"].alias("l"), c["r"].alias("r"))))
    totals = F.broadcast(counts.where("size = 0").select("lang", F.col("n").alias("n")))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = (counted.select("lang", F.col("whole").alias("phrase"), "a", worst.alias("cut"))
            .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most))
    return best.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
