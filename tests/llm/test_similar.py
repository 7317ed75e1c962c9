"""Similarity groups and components against brute force."""

import random
import re

from tidewater.llm.components import components
from tidewater.llm.jaccard import one_of_each, similar_texts

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def groups(edges, ids):
    root = {i: i for i in ids}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x
    for a, b in edges:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {i: find(i) for i in ids}


def shingles(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def test_components_of_chains_stars_and_cliques(spark):
    rng = random.Random(3)
    edges = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(200, 230)]
    edges += [(rng.randint(300, 340), rng.randint(300, 340)) for _ in range(25)] + [(5, 5)]
    rng.shuffle(edges)
    got = {r.id: r.component for r in components(spark.createDataFrame(edges + edges[:9], "a long, b long")).collect()}
    linked = {x for a, b in edges if a != b for x in (a, b)}
    assert got == groups([e for e in edges if e[0] != e[1]], linked)
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_groups_match_brute_force(spark):
    rng = random.Random(8)
    words = [f"w{i}" for i in range(300)] + ["the", "of", "É"] * 40
    docs = []
    for _ in range(12):
        base = [rng.choice(words) for _ in range(rng.choice([3, 12, 40, 130]))]
        docs.append(" ".join(base))
        for _ in range(7):
            own = list(base)
            for _ in range(rng.randint(0, max(1, len(own) // 25))):
                own[rng.randrange(len(own))] = rng.choice(words)
            docs.append("\n ".join(own).upper() if rng.random() < 0.2 else " ".join(own))
    docs += [None, "", " \t", "one", "One", "one two", "the the the the the", "the the the", docs[0], "long " * 40000]
    rows = [(i * 7 % 1009, text) for i, text in enumerate(docs)]
    for size, percent in ((3, 90), (5, 80)):
        sets = {i: shingles(text, size) for i, text in rows}
        edges = [(a, b) for a in sets for b in sets
                 if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
        expected = groups(edges, sets)
        got = similar_texts(spark.createDataFrame(rows, "doc_id long, text string"), size, percent).collect()
        assert sorted(tuple(r) for r in got) == sorted((i, len(s), expected[i]) for i, s in sets.items())


def test_rows_without_an_id_are_returned_unlinked(spark):
    text = " ".join(f"w{i}" for i in range(60))
    rows = [(None, text), (3, text), (None, text + " end"), (2, text + " end"), (None, None), (None, "alone")]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((tuple(r) for r in similar_texts(frame).collect()), key=str)
    assert got == sorted([(3, 56, 2), (2, 57, 2), (None, 56, None), (None, 57, None), (None, 0, None), (None, 1, None)], key=str)
    assert sorted((r.doc_id or 0 for r in one_of_each(frame).collect())) == [0, 0, 0, 0, 2]


def test_one_document_of_each_group_stays(spark):
    text = " ".join(f"w{i}" for i in range(60))
    rows = [(3, text, 1), (2, text + " end", 2), (9, "other words stand here alone", 3), (4, None, 4), (5, None, 5)]
    kept = one_of_each(spark.createDataFrame(rows, "doc_id long, text string, n long"))
    assert kept.columns == ["doc_id", "text", "n"] and sorted(r.doc_id for r in kept.collect()) == [2, 4, 5, 9]
    assert one_of_each(kept.where("false")).count() == 0


def test_a_row_that_was_loaded_twice_stays_once(spark):
    text = "some made up words that are long enough"
    rows = [(1, text, "a"), (1, text, "a"), (2, text, "b"), (3, "another one of them", "c"), (3, "with two quite different texts", "d"), (None, text, "e")]
    kept = one_of_each(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    assert sorted((tuple(r) for r in kept.collect()), key=repr) == sorted([rows[0], *rows[3:]], key=repr)
