"""Score texts for abuse by a learned lexicon, misspellings included.

Terms and word stems that mark toxic documents are learned from labels and kept in a trie. A
Levenshtein automaton runs over the trie: each word of a text is followed through all
terms at once, with a few edits allowed. The words around a match then tell
abuse from quotation, and the weighted matches of a text give its score.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from tidewater.llm.tables import saved

WORDS = re.compile(r"[^\W\d_]+|[\"“”«»„]")
QUOTES = frozenset("\"“”«»„")
# Words that report or reject what others said, in the four languages of the corpus.
REPORTING = frozenset("said says called quote quoted word term insult means dit mot insulte sagte wort beleidigung dijo palabra insulto".split())
NEAR = 6
MOST_WORDS = 500_000


class Lexicon(dict):
    """Edits between a word and its nearest term (0, 1, ...), or -1 if none is near enough; filled as words are met."""

    def __init__(self, terms: list[str], stems: list[str]):
        self.trie: list[dict[str, int]] = [{}]
        self.allowed: dict[int, int] = {}
        self.stems: set[int] = set()
        for text in [*terms, *stems]:
            node = 0
            for letter in text:
                if letter not in self.trie[node]:
                    self.trie[node][letter] = len(self.trie)
                    self.trie.append({})
                node = self.trie[node][letter]
            if text in stems:
                self.stems.add(node)
            else:
                self.allowed[node] = 0 if len(text) < 5 else 1 if len(text) < 9 else 2
        self.letters = {x for node in self.trie for x in node}
        self.steps: dict[tuple[frozenset, str], frozenset] = {}
        self.start = self._closed({(0, 0)})

    def _closed(self, states: set[tuple[int, int]]) -> frozenset:
        """With the states reached by leaving out letters of a term; of equal nodes the fewest edits stay."""
        least: dict[int, int] = {}
        todo = sorted(states, key=lambda x: x[1])
        while todo:
            node, edits = todo.pop(0)
            if edits < least.get(node, 3):
                least[node] = edits
                if edits < 2:
                    todo += [(child, edits + 1) for child in self.trie[node].values()]
        return frozenset(least.items())

    def _step(self, states: frozenset, letter: str) -> frozenset:
        after = set()
        for node, edits in states:
            child = self.trie[node].get(letter)
            if child is not None:
                after.add((child, edits))
            if edits < 2:
                after.add((node, edits + 1))
                after.update((other, edits + 1) for other in self.trie[node].values())
        return self._closed(after)

    def __missing__(self, word: str) -> int:
        states = self.start
        found = -1
        for letter in word:
            letter = letter if letter in self.letters else ""
            after = self.steps.get((states, letter))
            if after is None:
                after = self.steps[states, letter] = self._step(states, letter)
            states = after
            if not states:
                break
            if self.stems and any(edits == 0 and node in self.stems for node, edits in states):
                found = 0
                break
        else:
            fits = [edits for node, edits in states if edits <= self.allowed.get(node, -1)]
            found = min(fits, default=-1)
        if len(self) > MOST_WORDS:
            self.clear()
        self[word] = found
        return found


@dataclass
class ToxicityModel:
    """Learned terms and stems, and the weights of ``features``."""

    terms: list[str]
    stems: list[str]
    weights: list[float] = field(default_factory=lambda: [-4.0, 6.0, 1.0, 0.5])


def features(text: str, lexicon: Lexicon) -> tuple[float, float, float, float]:
    """1, then the damped counts of plain, misspelled, and quoted or reported terms."""
    words = WORDS.findall(text.lower())
    hits = [i for i, edits in enumerate(map(lexicon.__getitem__, words)) if edits >= 0]
    exact = fuzzy = quoted = 0
    for i in hits:
        before, after = words[max(0, i - NEAR):i], words[i + 1:i + 1 + NEAR]
        if (not QUOTES.isdisjoint(before) and not QUOTES.isdisjoint(after)) or not REPORTING.isdisjoint(before):
            quoted += 1
        elif lexicon[words[i]]:
            fuzzy += 1
        else:
            exact += 1
    return 1.0, *(float(np.log1p(n)) for n in (exact, fuzzy, quoted))


def _fitted(rows: np.ndarray, toxic: np.ndarray, start: list[float]) -> list[float]:
    """Logistic regression by gradient descent, held near ``start`` where the labels say nothing."""
    weights, prior = np.array(start), np.array(start)
    for _ in range(4000):
        chance = 1 / (1 + np.exp(-rows @ weights))
        weights -= rows.T @ (chance - toxic) / len(toxic) + 0.0003 * (weights - prior)
    return weights.tolist()


def learn_toxicity(docs: DataFrame, most: int = 12_000, support: float = 0.02, purity: float = 0.95) -> ToxicityModel:
    """Learn terms, stems and weights from labelled documents.

    ``docs`` has ``doc_id``, ``text`` and ``toxic`` (0 or 1). At most ``most``
    labelled documents, chosen by a hash of ``doc_id``, are used. A term stands in at least
    the share ``support`` of the toxic documents and, weighted for the sizes of both classes,
    ``purity`` of its documents are toxic. A stem is a beginning that many such
    words share. Rows with a null text or label are left out. If the others are all toxic or all clean,
    nothing can be learned and every text scores low.
    """
    place = F.xxhash64(F.col("doc_id").cast("string"))
    sample = (docs.where(F.col("text").isNotNull() & F.col("toxic").isin(0, 1))
              .select(place.alias("place"), "text", F.col("toxic").cast("int").alias("toxic")))
    cut = sample.select("place").orderBy("place").limit(most).agg(F.max("place")).first()[0]
    sample = saved(sample.where(F.col("place") <= F.lit(cut)), "toxicity-sample")
    counts = {r.toxic: r["count"] for r in sample.groupBy("toxic").count().collect()}
    if len(counts) < 2:
        return ToxicityModel([], [])
    enough = max(3, support * counts[1])
    words = (sample.select("place", "toxic", F.explode(F.array_distinct(F.split(F.lower("text"), r"[^\p{L}]+"))).alias("word"))
             .where(F.length("word") > 2))

    def marked(parts: DataFrame, key: str) -> DataFrame:
        share = F.col("bad") / counts[1]
        return (parts.groupBy(key).agg(F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good"),
                                       F.approx_count_distinct("word").alias("forms"))
                .where((F.col("bad") >= enough) & (share >= purity * (share + F.col("good") / counts[0]))))

    most_terms = 500
    terms = marked(words, "word").orderBy(F.desc("bad"), "word").limit(most_terms).collect()
    begins = words.select("toxic", "word", F.explode(F.sequence(F.lit(4), F.lit(6))).alias("size")).where(
        F.length("word") > F.col("size")).withColumn("stem", F.expr("left(word, size)"))
    found = [r.stem for r in marked(begins, "stem").where("forms >= 8")
             .orderBy(F.desc("bad"), "stem").limit(most_terms).collect()]
    stems = sorted(s for s in found if not any(s != other and s.startswith(other) for other in found))
    model = ToxicityModel([r.word for r in terms if not r.word.startswith(tuple(stems) or ("\0",))], stems)
    rows = sample.select(features_of(docs, model)("text").alias("f"), "toxic").collect()
    model.weights = _fitted(np.array([r.f for r in rows]), np.array([r.toxic for r in rows]), model.weights)
    return model


def features_of(docs: DataFrame, model: ToxicityModel) -> Callable[[str], Column]:
    """A column function that gives the ``features`` of a text."""
    shipped = docs.sparkSession.sparkContext.broadcast({"terms": model.terms, "stems": model.stems})

    @arrow_udf("array<double>")
    def counted(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        held = shipped.value  # stays with the Python process, and so does the lexicon
        if "lexicon" not in held:
            held["lexicon"] = Lexicon(held["terms"], held["stems"])
        for column in columns:
            yield pa.array([features(text.as_py() or "", held["lexicon"]) for text in column], pa.list_(pa.float64()))

    return counted


def toxicity_of(docs: DataFrame, model: ToxicityModel) -> Callable[[str], Column]:
    """A column function that gives the chance, 0 to 1, that a text is toxic.

    Null and empty texts score as texts without any match. Texts are read whole.
    """
    counted = features_of(docs, model)
    weights = F.array(*map(F.lit, model.weights))

    def score(text: str) -> Column:
        total = F.aggregate(F.zip_with(counted(text), weights, lambda x, w: x * w), F.lit(0.0), lambda a, b: a + b)
        return 1 / (1 + F.exp(-total))

    return score
