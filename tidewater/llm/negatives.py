"""Mine hard negatives: rows of other labels that score almost as high as an anchor's positives.

Vectors are kept in blocks that store one dimension after the other. For an anchor, a block's dimensions are read in
descending order of the anchor's own components. What is still unread can change a score only between
bounds that follow from the smallest and largest value of each dimension; whoever cannot get into the anchor's
results any more leaves the candidates, so that few of them are read to the last dimension.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.tables import saved
from tidewater.operators.sizing import broadcast_if_small

BLOCK_ROWS = 16_384
STEP = 4  # dimensions that are read before candidates are tested again
PACKED = "size int, ids binary, labels binary, values binary"


def _packed(rows: pa.RecordBatch) -> Iterator[tuple[int, bytes, bytes, bytes]]:
    """Rows of equal length as one block: ids, labels, and their components dimension by dimension."""
    lengths = np.diff(rows.column("vector").offsets.to_numpy())
    for size in np.unique(lengths).tolist():
        own = rows.filter(pa.array(lengths == size))
        values = own.column("vector").flatten().to_numpy().reshape(len(own), size)
        yield (size, own.column("id").to_numpy().tobytes(), own.column("label").to_numpy().tobytes(), np.ascontiguousarray(values.T).tobytes())


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, BLOCK_ROWS):
            packed = list(zip(*_packed(batch.slice(at, BLOCK_ROWS)), strict=True))
            yield pa.RecordBatch.from_arrays([pa.array(packed[0], pa.int32()), *(pa.array(x, pa.binary()) for x in packed[1:])],
                                             ["size", "ids", "labels", "values"])


class _Scan:
    """One anchor's walk through the dimensions of a block."""

    def __init__(self, values: np.ndarray, low: np.ndarray, high: np.ndarray, anchor: np.ndarray, rows: np.ndarray):
        self.values, self.anchor, self.rows = values, anchor, rows
        self.order = np.argsort(-np.abs(anchor), kind="stable")[:np.count_nonzero(anchor)]
        ends = np.sort(np.stack([anchor * low, anchor * high])[:, self.order], axis=0)
        # What the dimensions from each place on can still add at least and at most.
        self.least, self.most = (np.r_[np.cumsum(e[::-1])[::-1], 0] for e in ends)
        self.scores = np.zeros(len(rows), np.int64)

    def steps(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Lower and upper bound of each remaining candidate's score, equal at the end."""
        for at in range(0, len(self.order), STEP):
            for d in self.order[at:at + STEP]:
                self.scores += self.values[d, self.rows] * self.anchor[d]
            past = min(at + STEP, len(self.order))
            yield self.scores + self.least[past], self.scores + self.most[past]

    def keep(self, stay: np.ndarray) -> None:
        if not stay.all():
            self.rows, self.scores = self.rows[stay], self.scores[stay]


def _best(ids: np.ndarray, scores: np.ndarray, most: int) -> np.ndarray:
    return np.lexsort((ids, -scores))[:most]


def _nearest(scan: _Scan, ids: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The candidates with the highest scores."""
    for lower, upper in scan.steps():
        if len(lower) > most:
            scan.keep(upper >= np.partition(lower, -most)[-most])
    found = _best(ids[scan.rows], scan.scores, most)
    return ids[scan.rows][found], scan.scores[found]


def _within(scan: _Scan, ids: np.ndarray, windows: list[tuple[int, int]], most: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each window of scores, the candidates in it with the highest ones."""
    for lower, upper in scan.steps():
        stay = np.zeros(len(lower), bool)
        for low, high in windows:
            sure = lower[(lower >= low) & (upper <= high)]
            if len(sure) > most:
                low = np.partition(sure, -most)[-most]
            stay |= (upper >= low) & (lower <= high)
        scan.keep(stay)
    for low, high in windows:
        inside = np.flatnonzero((scan.scores >= low) & (scan.scores <= high))
        own = inside[_best(ids[scan.rows][inside], scan.scores[inside], most)]
        yield ids[scan.rows][own], scan.scores[own]


def _searched(most: int, low: int, high: int, negatives: bool):
    """Results of every anchor of a set in one block: its nearest rows of the same label, or negatives for each positive."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pair in batch.to_pylist():
                ids, anchors = np.frombuffer(pair["ids"], np.int64), np.frombuffer(pair["anchor_ids"], np.int64)
                labels, own_labels = np.frombuffer(pair["labels"], np.int32), np.frombuffer(pair["anchor_labels"], np.int32)
                values = np.frombuffer(pair["values"], np.int64).reshape(-1, len(ids))
                vectors = np.frombuffer(pair["anchor_values"], np.int64).reshape(-1, len(anchors)).T
                floor, ceiling = values.min(1), values.max(1)
                out: list[tuple] = []
                for number, (one, label, vector) in enumerate(zip(anchors.tolist(), own_labels, vectors, strict=True)):
                    if negatives:
                        positives = [p for p in pair["positives"][number] if -(-low * p["score"] // 100) <= high * p["score"] // 100]
                        windows = [(-(-low * p["score"] // 100), high * p["score"] // 100) for p in positives]
                        if windows:
                            scan = _Scan(values, floor, ceiling, vector, np.flatnonzero(labels != label))
                            for p, (found, scores) in zip(positives, _within(scan, ids, windows, most), strict=True):
                                out += [(one, p["id"], p["score"], i, s) for i, s in zip(found.tolist(), scores.tolist(), strict=True)]
                    else:
                        scan = _Scan(values, floor, ceiling, vector, np.flatnonzero((labels == label) & (ids != one)))
                        found, scores = _nearest(scan, ids, most)
                        out += [(one, None, None, i, s) for i, s in zip(found.tolist(), scores.tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in out], pa.int64()) for k in range(5)],
                                                 ["anchor_id", "positive_id", "positive_score", "id", "score"])

    return run


def _anchor_set(group: pa.Table) -> pa.Table:
    """The anchors of one set as one row, in the order of their ids."""
    rows = group.sort_by("id").combine_chunks().to_batches()[0]
    (size, ids, labels, values), = _packed(rows)
    return pa.table({"size": pa.array([size], pa.int32()), "turn": group["turn"][:1], "anchor_ids": pa.array([ids], pa.binary()),
                     "anchor_labels": pa.array([labels], pa.binary()), "anchor_values": pa.array([values], pa.binary()),
                     "positives": pa.array([rows.column("positives").to_pylist()], POSITIVES)})


POSITIVES = pa.list_(pa.list_(pa.struct([("id", pa.int64()), ("score", pa.int64())])))
ANCHORS = ("size int, turn int, anchor_ids binary, anchor_labels binary, anchor_values binary, "
           "positives array<array<struct<id:long,score:long>>>")


def hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90,
                   anchor_rows: int = 1000) -> DataFrame:
    """For each anchor and each of its nearest positives, the best rows of other labels within a window of scores.

    ``vectors`` has ``id`` (long), ``label`` (int) and ``vector`` (array of whole numbers); ``anchors`` has the ``id`` of those
    to mine for. A score is the inner product with the anchor; higher ones come first, and smaller ids on ties. An anchor's positives
    are its first rows of the same label. Negatives score between ``low`` and ``high`` hundredths of the positive.
    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score`` and ``negative_score``.

    Rows with a null id, label, vector or component take no part, nor do empty vectors; vectors of different length are not compared. Rows
    that repeat an id count once, with the smallest label and vector. Components are cut to what keeps scores within 64 bits.

    All anchors meet all rows, in blocks: sets of about ``anchor_rows`` anchors with blocks of vectors.
    """
    ends = F.floor(F.sqrt(F.lit(float(1 << 62)) / F.size("vector"))) - 1
    rows = (vectors.select(F.col("id").cast("long").alias("id"), F.col("label").cast("int").alias("label"), F.col("vector").cast("array<long>").alias("vector"))
            .where("id is not null and label is not null and size(vector) > 0").where(F.forall("vector", lambda x: x.isNotNull()))
            .groupBy("id").agg(F.min(F.struct("label", "vector")).alias("own")).select("id", "own.label", "own.vector")
            .withColumn("vector", F.transform("vector", lambda x: F.greatest(F.least(x, ends), -ends))))
    rows = saved(rows, "mined-vectors")
    blocks = saved(rows.mapInArrow(_blocks, PACKED), "vector-blocks")
    chosen = saved(rows.join(anchors.select(F.col("id").cast("long").alias("id")).distinct(), "id"), "anchors")
    turns = max(1, -(-chosen.count() // anchor_rows))

    def search(own: DataFrame, most: int, mined: bool) -> DataFrame:
        sets = own.withColumns({"turn": F.pmod(F.xxhash64("id"), F.lit(turns)).cast("int"), "size": F.size("vector")})
        # An anchor takes about as much room as its vector, so this many sets are small enough to broadcast.
        sets = broadcast_if_small(sets.groupBy("size", "turn").applyInArrow(_anchor_set, ANCHORS), 100)
        return (blocks.withColumn("turn", F.explode(F.sequence(F.lit(0), F.lit(turns - 1)))).join(sets, ["size", "turn"])
                .mapInArrow(_searched(most, low, high, mined), "anchor_id long, positive_id long, positive_score long, id long, score long"))

    def first(found: DataFrame, keys: list[str], most: int) -> DataFrame:
        order = Window.partitionBy(*keys).orderBy(F.desc("score"), "id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)

    none = F.array().cast("array<struct<id:long,score:long>>")
    near = first(search(chosen.withColumn("positives", none), positives, False), ["anchor_id"], positives)
    near = near.groupBy(F.col("anchor_id").alias("id")).agg(F.sort_array(F.collect_list(F.struct("id", "score"))).alias("positives"))
    mined = first(search(chosen.join(near, "id"), negatives, True), ["anchor_id", "positive_id"], negatives)
    return mined.select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
