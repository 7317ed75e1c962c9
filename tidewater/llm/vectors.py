"""Link embeddings that point almost the same way, exactly, with each vector stored once.

Unit vectors are rotated and split into blocks. If two vectors are close, their
squared distance is small in at least one block, in proportion to the block's
size. Neighbouring vectors are packed into tiles that know the range of each of their
coordinates. Tiles are joined by range: two of them meet where they come close enough in all coordinates
of some block, and their vectors are then compared in full.
"""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.llm.components import components
from tidewater.llm.tables import saved
from tidewater.operators.sizing import broadcast_if_small

SLACK = 1e-9
SIDE_BITS = 20
# Tiles that a task of the join holds at once, and how many parts the tiles have at least.
HELD_TILES, LEAST_PARTS = 64, 8
MEMBER = "id long, label int, key binary, size int, sides int"


def rotation(size: int) -> np.ndarray:
    """A fixed random rotation, which spreads the length of any vector over all blocks."""
    q, r = np.linalg.qr(np.random.default_rng(17).standard_normal((size, size)))
    return q * np.sign(np.diag(r))


def _blocks(size: int, most: int) -> list[slice]:
    edges = np.linspace(0, size, min(most, size) + 1).astype(int)
    return [slice(a, b) for a, b in itertools.pairwise(edges)]


def _reach(size: int, block: slice, cosine: float) -> float:
    """Largest distance in a block that a linked pair must keep in at least one of them."""
    return float(np.sqrt((2 - 2 * cosine) * (block.stop - block.start) / size) + SLACK)


def _units(vectors: np.ndarray) -> np.ndarray:
    own = vectors.astype(np.float64)
    own /= np.abs(own).max(1, keepdims=True)
    return own / np.sqrt(np.einsum("ij,ij->i", own, own))[:, None]


def _described(blocks: int, kind: str, with_vectors: bool):
    """A digest of every vector and, where it can have links, its size and the sides of the axes it lies on."""

    turns: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def turn(size: int) -> tuple[np.ndarray, np.ndarray]:
        """The first axes of each block in turn, and the value of each one's side."""
        if size not in turns:
            order = [b.start + i for i in range(size) for b in _blocks(size, blocks) if b.start + i < b.stop][:SIDE_BITS]
            turns[size] = rotation(size)[:, order], 1 << np.arange(SIDE_BITS - 1, SIDE_BITS - 1 - len(order), -1)
        return turns[size]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column("vector")
            offsets, items = column.offsets.to_numpy(), column.values
            values = items.fill_null(0).to_numpy(zero_copy_only=False).astype(kind) + 0.0
            values[np.isnan(values)] = np.nan
            missing = items.is_null().to_numpy(zero_copy_only=False)
            keys: list[bytes | None] = [None] * len(column)
            sizes, sides = np.zeros(len(column), np.int32), np.zeros(len(column), np.int32)
            for i in np.flatnonzero(column.is_valid().to_numpy(zero_copy_only=False)):
                a, b = offsets[i], offsets[i + 1]
                holes = missing[a:b].tobytes() if missing[a:b].any() else b""
                keys[i] = hashlib.blake2b(values[a:b].tobytes() + holes, digest_size=20).digest()
                if not holes and np.isfinite(values[a:b]).all() and values[a:b].any():
                    sizes[i] = b - a
            sizes[~batch.column("label").is_valid().to_numpy(zero_copy_only=False)] = 0
            for size in np.unique(sizes[sizes > 0]).tolist():
                own = np.flatnonzero(sizes == size)
                axes, worth = turn(size)
                sides[own] = ((values[offsets[own][:, None] + np.arange(size)].astype(np.float64) @ axes) > 0) @ worth
            out = [batch.column("id"), batch.column("label"), pa.array(keys, pa.binary()), pa.array(sizes), pa.array(sides)]
            if with_vectors:
                out.append(pa.array([values[a:b].tobytes() if n else None for a, b, n in zip(offsets[:-1], offsets[1:], sizes, strict=True)],
                                    pa.binary()))
            yield pa.RecordBatch.from_arrays(out, ["id", "label", "key", "size", "sides", "vector"][:len(out)])

    return run


def _tile(blocks: int, cosine: float, kind: str):
    """The vectors of one part of a cell as one row, with the range that each block's coordinates reach."""

    def run(group: pa.Table) -> pa.Table:
        size = group["size"][0].as_py()
        vectors = np.frombuffer(b"".join(group["vector"].to_pylist()), kind).reshape(-1, size)
        turned = _units(vectors) @ rotation(size)
        low, high = turned.min(0), turned.max(0)
        ranges = []
        for block in _blocks(size, blocks):
            half = _reach(size, block, cosine) / 2
            ranges.append([{"low": a - half, "high": b + half} for a, b in zip(low[block].tolist(), high[block].tolist(), strict=True)])
        return pa.table({
            "label": group["label"][:1], "size": group["size"][:1],
            "tile": pa.array([group["cell"][0].as_py() << 31 | group["part"][0].as_py()], pa.int64()),
            "ranges": pa.array([ranges], pa.list_(pa.list_(pa.struct([("low", pa.float64()), ("high", pa.float64())])))),
            "ids": pa.array([group["id"].to_numpy().tobytes()], pa.binary()),
            "copies": pa.array([group["copies"].to_numpy().tobytes()], pa.binary()),
            "vectors": pa.array([vectors.tobytes()], pa.binary())})

    return run


TILE = ("label int, size int, tile long, ranges array<array<struct<low:double,high:double>>>, ids binary, copies binary, vectors binary")


def _compared(cosine: float, kind: str):
    """Links between two tiles, or within one: how many each vector has, and enough of them to join the vectors."""

    def linked(one: np.ndarray, two: np.ndarray, rough: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
        """Which pairs have the cosine. Single precision decides all but the close cases."""
        slack = (one.shape[1] + 8) * 2.0 ** -22
        close = rough[0] @ rough[1].T
        near = close >= cosine + slack
        a, b = np.nonzero((close >= cosine - slack) & ~near)
        for at in range(0, len(a), 1 << 16):
            x, y = a[at:at + (1 << 16)], b[at:at + (1 << 16)]
            near[x, y] = np.einsum("ij,ij->i", one[x], two[y]) >= cosine
        return near

    def links(pair: dict) -> Iterator[tuple[np.ndarray, np.ndarray | None, np.ndarray]]:
        size, same = pair["size"], pair["tile"] == pair["other_tile"]
        ids, others = (np.frombuffer(pair[n], np.int64) for n in ("ids", "other_ids"))
        copies, other_copies = (np.frombuffer(pair[n], np.int64) for n in ("copies", "other_copies"))
        one, two = (_units(np.frombuffer(pair[n], kind).reshape(-1, size)) for n in ("vectors", "other_vectors"))
        short, other_short = one.astype(np.float32), two.astype(np.float32)
        counts, other_counts = np.zeros(len(ids), np.int64), np.zeros(len(others), np.int64)
        group, edges = np.arange(len(others)), []
        for first in range(0, len(ids), 256):
            near = linked(one[first:first + 256], two, (short[first:first + 256], other_short))
            a, b = np.nonzero(near)
            # Within a tile every pair stands there twice, and every vector meets itself.
            kept = (ids[first + a] != others[b]) & ((first + a < b) if same else True)
            a, b = first + a[kept], b[kept]
            counts += np.bincount(a, other_copies[b], len(ids)).astype(np.int64)
            other_counts += np.bincount(b, copies[a], len(others)).astype(np.int64)
            heads = np.flatnonzero(np.diff(a, prepend=-1))
            for x, past in zip(heads.tolist(), [*heads[1:].tolist(), len(a)][:len(heads)], strict=True):
                x, own = a[x], b[x:past]
                if same:
                    own = np.r_[x, own]
                # One link to each group is enough, and the groups become one.
                groups, at = np.unique(group[own], return_index=True)
                edges += [(ids[x], others[y]) for y in own[at].tolist() if ids[x] != others[y]]
                if len(groups) > 1:
                    group[np.isin(group, groups)] = groups[0]
        for own, n in ((ids, counts), (others, other_counts)):
            yield own[n > 0], None, n[n > 0]
        if edges:
            ends = np.array(edges, np.int64)
            yield ends[:, 0], ends[:, 1], np.zeros(len(ends), np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                for a, b, n in links(batch.slice(row, 1).to_pylist()[0]):
                    yield pa.RecordBatch.from_arrays([pa.array(a), pa.nulls(len(a), pa.int64()) if b is None else pa.array(b), pa.array(n)],
                                                     ["a", "b", "links"])

    return run


def _meeting(tiles: DataFrame) -> DataFrame:
    """Every two tiles of one label and size that come within reach in some block, and each tile with itself.

    All conditions are ranges, so Spark joins parts of the table with each other. Equal labels as a join key would
    bring each label's tiles to one task, and copies of the tiles to disk.
    """
    others = tiles.select([F.col(c).alias(f"other_{c}") for c in tiles.columns])
    overlap = F.zip_with("ranges", "other_ranges", lambda a, b: F.forall(
        F.zip_with(a, b, lambda x, y: (x["low"] <= y["high"]) & (y["low"] <= x["high"])), lambda ok: ok))
    return tiles.join(others, F.col("label").between(F.col("other_label"), F.col("other_label"))
                      & F.col("size").between(F.col("other_size"), F.col("other_size"))
                      & (F.col("tile") <= F.col("other_tile")) & F.exists(overlap, lambda ok: ok)).drop("ranges", "other_ranges")


def linked_vectors(vectors: DataFrame, cosine: float = 0.98, blocks: int = 4, part: int = 2000) -> DataFrame:
    """Links between vectors of equal label with at least the given cosine.

    ``vectors`` has ``vec_id`` (long), ``embedding`` (array of floats) and
    ``label`` (int). Returns ``vec_id``, ``n_links`` (other vectors linked
    directly) and ``component_id`` (smallest id reachable by links, itself included).
    Vectors with a null label, and null, empty, zero or non-finite vectors, have no links;
    nor do vectors of different length. Equal rows are links of each other;
    rows that repeat an id with equal vectors count once.

    Equal vectors are compared once for all of them. A tile holds about ``part`` vectors at most, and tasks
    read the tiles they compare from the one saved table, so disk grows with the vectors and not with their pairs.
    """
    single = isinstance(vectors.schema["embedding"].dataType.elementType, T.FloatType)
    kind = "f4" if single else "f8"
    rows = vectors.select(F.col("vec_id").cast("long").alias("id"), F.col("label").cast("int").alias("label"),
                          F.col("embedding").cast(f"array<{'float' if single else 'double'}>").alias("vector"))
    members = saved(rows.mapInArrow(_described(blocks, kind, False), MEMBER).distinct(), "vector-members")
    nodes = saved(members.where("size > 0").groupBy("label", "key", "size", "sides")
                  .agg(F.min("id").alias("id"), F.count("*").alias("copies")), "distinct-vectors")
    # A label with many vectors is cut by more axes.
    crowd = nodes.groupBy("label", "size").agg(
        F.greatest(F.lit(0), F.least(F.lit(SIDE_BITS), F.ceil(F.log2(F.count("*") / part)))).cast("int").alias("axes"))
    celled = (nodes.where("id is not null").join(broadcast_if_small(crowd), ["label", "size"])
              .withColumn("cell", F.expr(f"shiftright(sides, {SIDE_BITS} - axes)").cast("long")))
    parts = broadcast_if_small(celled.groupBy("label", "size", "cell").agg(F.ceil(F.count("*") / part).cast("int").alias("parts")))
    placed = (celled.join(parts, ["label", "size", "cell"])
              .select("label", "key", "id", "copies", "size", "cell", F.pmod(F.xxhash64("key"), F.col("parts")).cast("long").alias("part")))
    once = (rows.mapInArrow(_described(blocks, kind, True), f"{MEMBER}, vector binary").where("size > 0")
            .groupBy("label", "key").agg(F.any_value("vector").alias("vector")))
    count = max(LEAST_PARTS, -(-(parts.agg(F.sum("parts")).first()[0] or 0) // HELD_TILES))
    place = ["label", "size", "cell", "part"]
    tiles = saved(once.join(placed, ["label", "key"]).repartition(count, *place).groupBy(*place)
                  .applyInArrow(_tile(blocks, cosine, kind), TILE), "vector-tiles").coalesce(count)
    found = saved(_meeting(tiles).mapInArrow(_compared(cosine, kind), "a long, b long, links long"), "vector-links")
    counts = found.where("b is null").groupBy(F.col("a").alias("id")).agg(F.sum("links").alias("links"))
    joined = components(found.where("b is not null").select("a", "b"))
    known = (nodes.join(counts, "id", "left").join(joined, "id", "left")
             .select("label", "key", "id", "copies", "links", "component"))
    return (members.join(known, ["label", "key"], "left")
            .select(members["id"].alias("vec_id"), (F.coalesce("links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).alias("n_links"),
                    F.coalesce("component", known["id"], members["id"]).alias("component_id")))
