"""Hard negatives against plain Python over all pairs. All vectors are made up for the tests."""

import math
import random

import pytest

from tidewater.llm import negatives, queries
from tidewater.sources.tables import read_table


def mined(rows, anchors, positives, most, low, high):
    """``rows`` maps an id to its label and vector."""
    out = []
    for one in anchors & set(rows):
        label, vector = rows[one]
        scored = sorted((-sum(a * b for a, b in zip(vector, v, strict=True)), i, other) for i, (other, v) in rows.items()
                        if i != one and len(v) == len(vector))
        for score, positive, _ in [r for r in scored if r[2] == label][:positives]:
            fits = [r for r in scored if r[2] != label and low * -score <= 100 * -r[0] <= high * -score][:most]
            out += [(one, positive, rank + 1, i, -score, -s) for rank, (s, i, _) in enumerate(fits)]
    return sorted(out)


@pytest.mark.parametrize("spread", [1, 3, 1000])
def test_negatives_of_odd_vectors(spark, monkeypatch, spread):
    monkeypatch.setattr(negatives, "BLOCK_ROWS", 40)
    draw = random.Random(spread)
    rows = {i: (draw.randrange(3), [draw.randint(-spread, 2 * spread) for _ in range(9 if i % 11 else 4)]) for i in range(300)}
    rows[300], rows[301] = (1, [0] * 9), (9, [spread] * 9)
    table = [(i, label, v) for i, (label, v) in rows.items()] + [(5, *rows[5]), (None, 1, [1] * 9), (400, None, [1] * 9),
                                                               (401, 1, None), (402, 1, []), (403, 1, [None] * 9)]
    vectors = spark.createDataFrame(table, "id long, label int, vector array<long>").selectExpr("*", "1 as turn", "2 as score").repartition(3)
    anchors = set(range(0, 404, 3))
    found = negatives.hard_negatives(vectors, spark.createDataFrame([(i,) for i in anchors], "id long"), 3, 4, anchor_rows=30)
    assert sorted(tuple(r) for r in found.collect()) == mined(rows, anchors, 3, 4, 30, 90)


def test_no_vectors_give_no_negatives(spark):
    empty = spark.createDataFrame([], "id long, label int, vector array<long>")
    assert negatives.hard_negatives(empty, empty.select("id")).count() == 0


def test_registered_negatives_of_whole_embeddings(spark, tables):
    got = queries.mined_negatives(spark, tables)
    assert got.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    rows = {}
    for r in read_table(spark, tables, "embeddings").collect():
        if r.label is not None and r.embedding is not None and all(x is not None and math.isfinite(x) for x in r.embedding):
            label = (r.label + 1) % 10 if r.vec_id % 7 == 0 else r.label
            rows[r.vec_id] = (label, [math.floor(256 * x) for x in r.embedding])
    assert sorted(tuple(r) for r in got.collect()) == mined(rows, {i for i in rows if i % 100 == 0}, 5, 10, 30, 90)
