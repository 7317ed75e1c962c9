"""Repair the order of chat roles at least cost, and render the chat.

Chat models are trained on turns in a legal order: an optional system message,
then user and assistant in turn, with tool results after an assistant's turn. A dynamic
program over this order chooses for every turn whether it keeps its role, joins the message
before it, takes another role, or has empty messages put before it.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.tables import saved
from tidewater.operators.sequence import POSITION, null_safe_join, number_rows
from tidewater.operators.sizing import broadcast_if_small

ROLES = ["system", "user", "assistant", "tool"]
START = len(ROLES)
FOLLOWS = {START: [0, 1], 0: [1], 1: [2], 2: [1, 3], 3: [2, 3]}
ENDS = {1, 2}
MERGE, RELABEL, INSERT, UNNAMED = 2.0, 10.0, 7.0, 1.0
PART = 256  # turns that one step of the program handles together


def _fillers() -> dict[tuple[int, int], tuple[int, ...]]:
    """The fewest roles to put between two others to make their order legal."""
    found = {}
    for one, two in itertools.product(range(START + 1), range(START)):
        for n in range(START + 1):
            paths = [p for p in itertools.product(range(START), repeat=n)
                     if all(b in FOLLOWS[a] for a, b in itertools.pairwise((one, *p, two)))]
            if paths:
                found[one, two] = paths[0]
                break
    return found


FILLERS = _fillers()
# Cost of a turn with one role after another; equal neighbours merge.
STEP = np.full((START + 1, START), np.inf)
for (_one, _two), _path in FILLERS.items():
    STEP[_one, _two] = min(INSERT * len(_path), MERGE if _one == _two else np.inf)


def _role_costs(role: str | None) -> np.ndarray:
    if role in ROLES:
        return np.where(np.arange(START) == ROLES.index(role), 0.0, RELABEL)
    return np.full(START, UNNAMED)


def _costs(roles: list[str | None]) -> np.ndarray:
    """Least cost of these turns from each role before them to each last role."""
    total = STEP + _role_costs(roles[0])
    for role in roles[1:]:
        total = (total[:, :, None] + STEP[None, :START]).min(1) + _role_costs(role)
    return total


def repair(roles: list[str | None], before: int = START, last: int | None = None) -> list[int]:
    """The cheapest legal role of each turn, after the role ``before`` and ending with ``last``."""
    best, back = STEP[before] + _role_costs(roles[0]), []
    for role in roles[1:]:
        ways = best[:, None] + STEP[:START]
        back.append(ways.argmin(0))
        best = ways.min(0) + _role_costs(role)
    role = int(np.argmin([c if r in ENDS else np.inf for r, c in enumerate(best)])) if last is None else last
    chosen = [role]
    for choice in reversed(back):
        chosen.append(int(choice[chosen[-1]]))
    return chosen[::-1]


def _groups(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[list[tuple]]:
    """Neighbouring rows with equal first columns, across batches."""
    rows = itertools.chain.from_iterable(zip(*(c.to_pylist() for c in b.columns), strict=True) for b in batches)
    for _, group in itertools.groupby(rows, key=lambda r: r[:keys]):
        yield list(group)


def _written(rows: Iterator[tuple], schema: pa.Schema, most: int = 2000) -> Iterator[pa.RecordBatch]:
    for rows_now in iter(lambda: list(itertools.islice(rows, most)), []):
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows_now, strict=True), schema, strict=True)],
                                         schema=schema)


def _mapped(function: Callable, keys: int, schema: pa.Schema):
    return lambda batches: _written((r for g in _groups(batches, keys) for r in function(g)), schema)


def _part_costs(group: list[tuple]) -> Iterator[tuple]:
    yield *group[0][:3], _costs([r[3] for r in group]).ravel().tolist()


def _part_ends(group: list[tuple]) -> Iterator[tuple]:
    """The role before and at the end of each part of one conversation, by the same program over whole parts."""
    tables = [np.array(r[3]).reshape(START + 1, START) for r in group]
    best, back = tables[0][START], []
    for table in tables[1:]:
        ways = best[:, None] + table[:START]
        back.append(ways.argmin(0))
        best = ways.min(0)
    ends = [int(np.argmin([c if r in ENDS else np.inf for r, c in enumerate(best)]))]
    for choice in reversed(back):
        ends.append(int(choice[ends[-1]]))
    ends = ends[::-1]
    for i, row in enumerate(group):
        yield *row[:3], ends[i - 1] if i else START, ends[i], i == len(group) - 1


def _rendered(group: list[tuple]) -> Iterator[tuple]:
    before, last, final = group[0][6:9]
    chosen = repair([r[4] for r in group], before, last)
    for i, (row, role) in enumerate(zip(group, chosen, strict=True)):
        merged = role == before and STEP[before, role] == MERGE
        inserted = () if merged else FILLERS[before, role]
        close = "" if merged or before == START else "<|end|>\n"
        empty = "".join(f"<|{ROLES[r]}|>\n<|end|>\n" for r in inserted)
        text = ("\n" if merged else f"{close}{empty}<|{ROLES[role]}|>\n") + (row[5] or "")
        text += "<|end|>\n" if final and i == len(group) - 1 else ""
        action = "merged" if merged else "kept" if row[4] == ROLES[role] else "relabelled"
        yield row[0], row[3], row[4], ROLES[role], action, len(inserted), text
        before = role


def _parted(turns: DataFrame) -> DataFrame:
    """The distinct turns with ``part`` and ``piece``: neighbouring turns of one conversation, at most ``PART`` of them.

    A part spans ``PART`` turn numbers. Where many rows share these, they are sorted over
    all tasks, numbered, and cut into pieces.
    """
    keys, order = ["conv_id", "part"], ["turn", "role", "text"]
    rows = (turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), "role", "text")
            .withColumn("part", F.floor(F.coalesce("turn", F.lit(0)) / PART)))
    crowded = broadcast_if_small(rows.groupBy(*keys).count().where(F.col("count") > PART)
                                 .select(F.col("conv_id").alias("full_conv"), F.col("part").alias("full_part")))
    if crowded.isEmpty():
        return rows.distinct().withColumn("piece", F.lit(0).cast("long"))
    full = F.col("conv_id").eqNullSafe(F.col("full_conv")) & (F.col("part") == F.col("full_part"))
    # Each stretch of the sorted rows is one task's, so no stretch is long, whatever the rows share.
    stretches = saved(rows.join(crowded, full, "left_semi").distinct().repartitionByRange(*keys, *order)
                      .sortWithinPartitions(*keys, *order).withColumn("stretch", F.spark_partition_id()), "crowded-turns")
    numbered = number_rows(stretches, keys, order, F.col("stretch"))
    return (rows.join(crowded, full, "left_anti").distinct().withColumn("piece", F.lit(0).cast("long"))
            .unionByName(numbered.withColumn("piece", F.floor(F.col(POSITION) / PART)).drop("stretch", POSITION)))


def format_chats(turns: DataFrame) -> DataFrame:
    """Legal roles and rendered text of every turn.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. Returns
    ``conv_id``, ``turn``, ``role``, ``new_role``, ``action`` (``kept``, ``merged`` with
    the message before it, or ``relabelled``), ``n_inserted`` (empty messages put before
    it) and ``rendered``. Joined in order of turns, the rendered pieces of a conversation are the whole
    chat. Null texts are empty; null and unknown roles take the role that fits. A
    repeated row counts once; rows of one turn with different content stay in order of role and text.
    Rows with a null ``conv_id`` form one conversation, and a null turn comes first.

    Conversations of any length are handled in parts: the cost of each part from
    every role to every other is small, and joining those costs settles where each part begins and ends.
    """
    rows, keys = _parted(turns), ["conv_id", "part", "piece"]
    parted = rows.repartition(*keys).sortWithinPartitions(*keys, "turn", "role", "text")
    number, flag, word = pa.int64(), pa.bool_(), pa.string()
    costs = parted.select(*keys, "role").mapInArrow(
        _mapped(_part_costs, 3, pa.schema([*((k, number) for k in keys), ("costs", pa.list_(pa.float64()))])),
        "conv_id long, part long, piece long, costs array<double>")
    ends = saved(costs.repartition("conv_id").sortWithinPartitions(*keys).mapInArrow(
        _mapped(_part_ends, 1, pa.schema([*((k, number) for k in keys), ("before", number), ("last", number), ("final", flag)])),
        "conv_id long, part long, piece long, before long, last long, final boolean"), "chat-parts")
    placed = (null_safe_join(rows, ends, keys)
              .select(*keys, "turn", "role", "text", "before", "last", "final")
              .repartition(*keys).sortWithinPartitions(*keys, "turn", "role", "text"))
    return placed.mapInArrow(
        _mapped(_rendered, 3, pa.schema([("conv_id", number), ("turn", number), ("role", word), ("new_role", word),
                                         ("action", word), ("n_inserted", number), ("rendered", word)])),
        "conv_id long, turn long, role string, new_role string, action string, n_inserted long, rendered string")
