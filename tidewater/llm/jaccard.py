"""Near-duplicate texts by exact Jaccard similarity of their word shingles.

Two sets that are similar enough must share several of their rarest shingles.
Every document offers a prefix of its shingles, rarest first by a sketch of the
whole corpus. Where a prefix looks expensive, because others hold its shingles
too, it is lengthened by a few shingles and as many more of them must be shared
before a pair is compared in full.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.components import components
from tidewater.llm.hashing import mixed, run_hashes, small_batches, text_bytes, word_hashes
from tidewater.llm.tables import saved
from tidewater.operators.sizing import broadcast_if_small

SKETCH_BITS = 18
LONGEST = 4  # most shared prefix shingles that are asked for
HUB_TURNS = 2  # turns of cheap comparisons before all that is still apart is compared


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text. A text of fewer than ``size`` words has one shingle of them all."""
    data, rows = text_bytes(texts)
    hashes, _, _, first = word_hashes(data, rows, lower=True)
    runs = run_hashes(hashes, size)
    for a, b in zip(first[:-1], first[1:], strict=True):
        if b - a >= size:
            yield np.unique(runs[a:b - size + 1])
        elif b > a:
            yield run_hashes(hashes[a:b], int(b - a), seed=5)
        else:
            yield runs[:0]


def _slots(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - SKETCH_BITS)).astype(np.int64)


def _survey(size: int):
    """Each document's set size and fingerprint, and one sketch of shingle counts per task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sketch = np.zeros(1 << SKETCH_BITS, np.int64)
        schema = pa.schema([("doc_id", pa.int64()), ("n", pa.int64()), ("f1", pa.int64()), ("f2", pa.int64()),
                            ("sketch", pa.binary())])
        for whole in batches:
            for batch in small_batches(whole, "text"):
                rows = []
                sets = list(shingle_sets(batch.column("text"), size))
                np.add.at(sketch, _slots(np.concatenate(sets)), 1)
                for own in sets:
                    rows.append((len(own), int(mixed(own).sum().view(np.int64)) if len(own) else 0,
                                 int(np.bitwise_xor.reduce(mixed(own + np.uint64(9))).view(np.int64)) if len(own) else 0))
                n, f1, f2 = (pa.array(x, pa.int64()) for x in zip(*rows, strict=True))
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), n, f1, f2, pa.nulls(len(rows), pa.binary())],
                                                 schema=schema)
        yield pa.RecordBatch.from_arrays([pa.nulls(1, pa.int64())] * 4 + [
            pa.array([zlib.compress(sketch.tobytes(), 1)], pa.binary())], schema=schema)

    return run


def _added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(1 << SKETCH_BITS, np.int64)
    for batch in batches:
        for part in batch.column(0):
            total += np.frombuffer(zlib.decompress(part.as_py()), np.int64)
    yield pa.RecordBatch.from_arrays([pa.array([zlib.compress(total.tobytes(), 1)], pa.binary())], ["sketch"])


def _prefixes(size: int, share: float, counts: np.ndarray):
    """The rarest shingles of each document, as many as its share of overlap leaves room for; ``at`` counts them from 0."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        usual = max(1.0, float(np.median(counts)))
        for whole in batches:
            for batch in small_batches(whole, "text"):
                ids, tokens, asks, sizes, places = [], [], [], [], []
                for doc_id, own in zip(batch.column("doc_id").to_numpy(), shingle_sets(batch.column("text"), size), strict=True):
                    if not len(own):
                        continue
                    must = math.ceil(share * len(own) - 1e-9)
                    seen = counts[_slots(own)]
                    least = len(own) - must + 1
                    # One order for all documents: rarest first, then by hash.
                    order = np.argsort((seen.astype(np.uint64) << np.uint64(32)) + (own >> np.uint64(32)), kind="stable")
                    # Each doubling of the prefix's expected partners asks for one more shared shingle.
                    cost = seen[order[:least]].sum() / (usual * least)
                    ask = int(min(must, LONGEST, 1 + max(0, math.ceil(math.log2(max(cost, 1e-9)) + 1))))
                    chosen = own[order[:least + ask - 1]]
                    tokens.append(chosen)
                    ids.append(np.full(len(chosen), doc_id))
                    asks.append(np.full(len(chosen), ask))
                    sizes.append(np.full(len(chosen), len(own)))
                    places.append(np.arange(len(chosen)))
                if ids:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.concatenate(x).astype(np.uint64).view(np.int64)) for x in (tokens, ids, asks, sizes, places)],
                        ["token", "doc", "ask", "n", "at"])

    return run


def _sets(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in small_batches(whole, "text"):
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), pa.array([x.tobytes() for x in shingle_sets(batch.column("text"), size)], pa.binary())],
                    ["doc", "shingles"])

    return run


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Common shingles of each pair, a few pairs in memory at a time."""
    for batch in batches:
        both = [len(np.intersect1d(np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64), assume_unique=True))
                for x, y in zip(batch.column("one"), batch.column("two"), strict=True)]
        yield pa.RecordBatch.from_arrays(
            [batch.column("a"), batch.column("b"), pa.array(both, pa.int64()), batch.column("total")],
            ["a", "b", "both", "total"])


def _verified(pairs: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs whose whole shingle sets are similar enough. Only documents in pairs are read again."""
    ids = pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct()
    sets = saved(docs.join(broadcast_if_small(ids), "doc_id", "left_semi").select("doc_id", "text")
                 .mapInArrow(_sets(size), "doc long, shingles binary"), "shingle-sets")
    both = (pairs.join(sets.select(F.col("doc").alias("a"), F.col("shingles").alias("one")), "a")
            .join(sets.select(F.col("doc").alias("b"), F.col("shingles").alias("two")), "b"))
    total = (F.length("one") + F.length("two")) / 8
    return (both.select("a", "b", "one", "two", total.cast("long").alias("total"))
            .mapInArrow(_shared, "a long, b long, both long, total long")
            .where(F.col("both") * 100 >= percent * (F.col("total") - F.col("both"))).select("a", "b"))


def similar_texts(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Groups of texts linked by a Jaccard similarity of at least ``percent`` hundredths.

    ``docs`` has ``doc_id`` (long) and ``text``. Words are split at white space and A to Z
    lower-cased; a text's set holds its distinct runs of ``size`` words, or all
    its words as one run if they are fewer. Returns ``doc_id``, ``n_shingles``
    and ``component_id``, the smallest id reachable by links. Null, empty and
    blank texts have no shingles and no links. Repeated rows give repeated
    results with the same group. A row without a ``doc_id`` cannot be linked to: it has its ``n_shingles`` and a
    null ``component_id``.

    Texts with equal sets are one node. Each node is first compared with one hub for
    each prefix shingle, in turns with other hubs while that still joins groups; all pairs are only
    made between nodes that this left apart, so a large group of near copies takes a few comparisons each.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    survey = saved(texts.mapInArrow(_survey(size), "doc_id long, n long, f1 long, f2 long, sketch binary"), "survey")
    parts = (survey.where("sketch is not null").select("sketch").repartition(8)
             .mapInArrow(_added, "sketch binary").collect())
    counts = sum((np.frombuffer(zlib.decompress(p[0]), np.int64) for p in parts), np.zeros(1 << SKETCH_BITS, np.int64))
    known = survey.where("sketch is null").drop("sketch")
    texts = texts.where("doc_id is not null")
    groups = known.where("n > 0 and doc_id is not null").groupBy("n", "f1", "f2").agg(F.min("doc_id").alias("node"))
    nodes = broadcast_if_small(groups.select(F.col("node").alias("doc")))

    prefixes = texts.mapInArrow(_prefixes(size, percent / 100, counts), "token long, doc long, ask long, n long, at long")
    index = saved(prefixes.join(nodes, "doc", "left_semi"), "prefixes")
    met = index.groupBy("token").agg(F.min("doc").alias("hub"), F.max("doc").alias("last")).where("hub < last")
    index = saved(index.join(met.select("token", "hub"), "token").distinct(), "met-prefixes")

    # Sizes of a linked pair differ by no more than the similarity allows.
    fits = "least(n, other_n) * 100 >= greatest(n, other_n) * {0}".format(percent)
    sizes = broadcast_if_small(index.select(F.col("doc").alias("hub"), F.col("n").alias("other_n"),
                                            F.col("ask").alias("other_ask")).distinct())
    rest = index.select("token", "doc", "n", "ask", "at", F.col("doc").alias("part"))
    tried = joined = None
    for turn in range(HUB_TURNS):
        # Each turn draws another hub for every shingle, so that near copies which one hub misses meet others.
        lot = F.col("doc") if turn == 0 else F.xxhash64("doc", F.lit(turn))
        hubs = rest.groupBy("token").agg(F.min(F.struct(lot.alias("lot"), F.col("doc"), F.col("part"))).alias("h"))
        to_hub = (rest.join(hubs.select("token", F.col("h.doc").alias("hub"), F.col("h.part").alias("hub_part")), "token")
                  .where("part <> hub_part").groupBy("doc", "hub", "n", "ask").agg(F.count("*").alias("common"))
                  .join(sizes, "hub").where(fits).where("common >= least(ask, other_ask)")
                  .select(F.least("hub", "doc").alias("a"), F.greatest("hub", "doc").alias("b")).distinct())
        to_hub = saved(to_hub if tried is None else to_hub.join(tried, ["a", "b"], "left_anti"), "hub-pairs")
        links = saved(_verified(to_hub, texts, size, percent), "hub-links")
        tried = to_hub if tried is None else tried.unionByName(to_hub)
        found = not links.isEmpty()
        if joined is None or found:
            joined = components(links if joined is None else links.unionByName(
                joined.select(F.col("id").alias("a"), F.col("component").alias("b"))))
        placed = (rest.drop("part").join(joined.withColumnRenamed("id", "doc"), "doc", "left")
                  .select("token", "doc", "n", "ask", "at", F.coalesce("component", "doc").alias("part")))
        apart = placed.groupBy("token").agg(F.min("part").alias("low"), F.max("part").alias("high")).where("low < high")
        rest = saved(placed.join(apart.select("token"), "token", "left_semi"), "unjoined")
        if not found:
            break

    other = rest.select("token", *[F.col(c).alias(f"other_{c}") for c in ("doc", "n", "ask", "at", "part")])
    # Two sizes settle how much a linked pair shares, and so how early in both orders it must first meet.
    overlap = F.ceil(F.lit(percent) * (F.col("n") + F.col("other_n")) / (100 + percent))
    early = (F.col("at") <= F.col("n") - overlap) & (F.col("other_at") <= F.col("other_n") - overlap)
    # What two prefixes do not share must lie behind the end of one of them, which bounds the whole overlap.
    behind = [F.ceil(F.lit(percent) * F.col(n) / 100) - F.col(ask) for n, ask in (("n", "ask"), ("other_n", "other_ask"))]
    need = F.greatest(F.least("ask", "other_ask"), overlap - F.greatest(*behind))
    meetings = (rest.join(other, "token").where("doc < other_doc and part <> other_part").where(fits).where(early)
                .select(F.col("doc").alias("a"), F.col("other_doc").alias("b"), need.alias("need")).distinct()
                .join(tried, ["a", "b"], "left_anti"))
    own = index.groupBy("doc").agg(F.collect_list("token").alias("tokens"))
    pairs = (meetings.join(own.select(F.col("doc").alias("a"), F.col("tokens").alias("one")), "a")
             .join(own.select(F.col("doc").alias("b"), F.col("tokens").alias("two")), "b")
             .where(F.size(F.array_intersect("one", "two")) >= F.col("need")).select("a", "b"))
    more = saved(_verified(saved(pairs, "pairs"), texts, size, percent), "links")
    final = components(joined.select(F.col("id").alias("a"), F.col("component").alias("b")).unionByName(more))

    owner = (groups.join(final.withColumnRenamed("id", "node"), "node", "left")
             .select("n", "f1", "f2", F.coalesce("component", "node").alias("component")))
    return (known.join(owner, ["n", "f1", "f2"], "left")
            .select("doc_id", F.col("n").alias("n_shingles"),
                    F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id")))


def one_of_each(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """The documents without near duplicates of a smaller ``doc_id``, with all their columns.

    Documents without a ``doc_id`` stay. Of rows that repeat an id and its text, one stays.
    """
    groups = saved(similar_texts(docs, size, percent).select("doc_id", "component_id").where("doc_id is not null"), "groups")
    later = groups.where("component_id <> doc_id").select("doc_id").distinct()
    kept = docs.join(broadcast_if_small(later), "doc_id", "left_anti").select(*docs.columns)
    repeated = broadcast_if_small(groups.groupBy("doc_id").count().where("count > 1").select("doc_id"))
    if repeated.isEmpty():
        return kept
    return (kept.join(repeated, "doc_id", "left_anti").select(*docs.columns)
            .unionByName(kept.join(repeated, "doc_id", "left_semi").select(*docs.columns).dropDuplicates(["doc_id", "text"])))
