"""Guess the language of texts from averaged subword embeddings.

Runs of two to four bytes are hashed to embeddings, whose average passes
through a linear softmax. Both layers are trained together by stochastic gradient descent;
afterwards they fold into one score per bucket and language, so that reading a text
is a table lookup. Confidences are calibrated on passages kept out of training.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from tidewater.llm.hashing import small_batches, text_bytes

BUCKET_BITS = 16
SIZES = (2, 3, 4)
MOST_BYTES = 1 << 18

# Bytes as features see them: A to Z lower-cased, every ASCII character that is no letter a space.
SEEN = np.arange(256, dtype=np.uint32)
SEEN[:128] = [ord(chr(c).lower()) if chr(c).isalpha() else 32 for c in range(128)]


def buckets(data: np.ndarray, size: int) -> np.ndarray:
    """The bucket of the ``size`` bytes that start at each place."""
    code = np.zeros(max(0, len(data) - size + 1), np.uint32)
    for i in range(size):
        code = code * np.uint32(257) + data[i:i + len(code)]
    return ((code + np.uint32(size)) * np.uint32(2654435761)) >> np.uint32(32 - BUCKET_BITS)


@dataclass
class LanguageModel:
    """Scores per bucket and language, and what turns their average into a confidence."""

    labels: list[str]
    table: np.ndarray
    bias: np.ndarray
    heat: float = 1.0
    least: float = 0.4  # texts of lower confidence are rejected

    def logits(self, data: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Average scores of every row of a byte buffer."""
        total = np.zeros((len(rows) - 1, len(self.labels)))
        count = np.zeros(len(rows) - 1)
        data = SEEN[data]
        for size in SIZES:
            lengths = np.maximum(rows[1:] - rows[:-1] - size + 1, 0)
            count += lengths
            for first in range(0, max(0, len(data) - size + 1), MOST_BYTES):
                # Piece by piece; sums of the rows that begin or go on in this piece.
                scores = self.table[buckets(data[first:first + MOST_BYTES + size - 1], size)]
                begin = np.clip(rows[:-1] - first, 0, len(scores))
                end = np.clip(rows[:-1] + lengths - first, 0, len(scores))
                has = np.flatnonzero(end > begin)
                if len(has):
                    edges = np.stack([begin[has], end[has]], 1).ravel()
                    padded = np.concatenate([scores, np.zeros((1, scores.shape[1]), scores.dtype)])
                    total[has] += np.add.reduceat(padded, edges, axis=0, dtype=np.float64)[::2]
        return total / np.maximum(count, 1)[:, None] + self.bias

    def guess(self, data: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Label number and calibrated confidence of every row."""
        chances = softmax(self.logits(data, rows) / self.heat)
        return chances.argmax(1), chances.max(1)


def softmax(logits: np.ndarray) -> np.ndarray:
    raised = np.exp(logits - logits.max(-1, keepdims=True))
    return raised / raised.sum(-1, keepdims=True)


def train(texts: list[str], languages: list[str], width: int = 16, rounds: int = 6, rate: float = 0.5) -> LanguageModel:
    """Fit a model to labelled passages. A fifth of them only calibrate its confidence."""
    labels = sorted(set(languages))
    random = np.random.default_rng(1)
    inputs = random.uniform(-0.5, 0.5, (1 << BUCKET_BITS, width)) / width
    output, bias = np.zeros((width, len(labels))), np.zeros(len(labels))
    target = np.array([labels.index(x) for x in languages])
    bags = []
    for text in texts:
        data = SEEN[np.frombuffer(text.encode(), np.uint8)]
        own = np.concatenate([buckets(data, size) for size in SIZES])
        found, counts = np.unique(own, return_counts=True)
        bags.append((found, counts / max(1, len(own))))
    order = random.permutation(len(texts))
    aside, own = order[:len(order) // 5], order[len(order) // 5:]
    steps = rounds * len(own)
    for step in range(steps):
        if step % len(own) == 0:
            random.shuffle(own)
        i = own[step % len(own)]
        found, share = bags[i]
        pace = rate * (1 - step / steps)
        middle = share @ inputs[found]
        error = softmax(middle @ output + bias)
        error[target[i]] -= 1
        back = output @ error
        output -= pace * np.outer(middle, error)
        bias -= 0.01 * pace * error
        inputs[found] -= pace * np.outer(share, back) * len(found) ** 0.5
    model = LanguageModel(labels, (inputs @ output).astype(np.float32), bias)
    if len(aside):
        logits = np.stack([bags[i][1] @ model.table[bags[i][0]] for i in aside]) + bias
        heats = np.geomspace(0.05, 20, 60)
        losses = [-np.log(softmax(logits / h)[np.arange(len(aside)), target[aside]] + 1e-12).mean() for h in heats]
        model.heat = float(heats[int(np.argmin(losses))])
    return model


def learn_languages(docs: DataFrame, most: int = 4000, passage: int = 1000) -> LanguageModel:
    """Fit a model to a sample of labelled documents.

    ``docs`` has ``doc_id``, ``text`` and ``lang``. At most ``most`` documents
    are used, chosen by a hash of ``doc_id``; each gives one passage of
    up to ``passage`` characters, every other one a short passage of 80, from a place that
    the hash chooses. Rows with a null text or language, or without a letter, are left out. Without any
    other row the model knows no language.
    """
    docs = docs.where(F.col("text").isNotNull() & F.col("lang").isNotNull())
    # Hashes are spread evenly, so a bound on them leaves each task few rows to offer.
    share = min(1.0, 1.5 * most / max(1, docs.count()))
    place = F.xxhash64(F.col("doc_id").cast("string"))
    length = F.when(place % 2 == 0, passage).otherwise(80)
    start = F.pmod(F.shiftright(place, 8), F.greatest(F.length("text") - length, F.lit(1))) + 1
    sample = (docs.where(F.col("text").rlike(r"\p{L}") & (place <= F.lit(int(share * (2**64 - 1)) - 2**63 if share < 1 else 2**63 - 1)))
              .select(place.alias("place"), F.col("text").substr(start.cast("int"), length).alias("passage"), "lang")
              .orderBy("place", "passage", "lang").limit(most).collect())
    if not sample:
        return LanguageModel([], np.zeros((0, 0), np.float32), np.zeros(0))
    return train([r.passage for r in sample], [r.lang for r in sample])


def language_of(docs: DataFrame, model: LanguageModel) -> Callable[[str], Column]:
    """A column function that gives ``lang``, ``score`` and ``accepted`` for a text column.

    A text that is null or has no letter gets ``und``, a score of 0 and is not
    accepted. Others get a learned language and the calibrated chance that it
    is right; they are accepted if it is at least the model's ``least``. A model that knows no language
    gives every text ``und`` and 0, and accepts those with a letter.
    """
    if not model.labels:
        return lambda text: F.struct(F.lit("und").alias("lang"), F.lit(0.0).alias("score"),
                                     F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False)).alias("accepted"))
    shipped = docs.sparkSession.sparkContext.broadcast(vars(model))

    @arrow_udf("struct<label:int,score:double>")
    def guess(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own_model = LanguageModel(**shipped.value)
        for column in columns:
            labels, scores = [np.zeros(0, np.int64)], [np.zeros(0)]
            for part in small_batches(pa.RecordBatch.from_arrays([column], ["text"]), "text"):
                own = own_model.guess(*text_bytes(part.column(0)))
                labels.append(own[0])
                scores.append(own[1])
            yield pa.StructArray.from_arrays([pa.array(np.concatenate(labels), pa.int32()), pa.array(np.concatenate(scores))],
                                             ["label", "score"])

    def judged(text: str) -> Column:
        names = F.array(*map(F.lit, model.labels))
        found = guess(text)
        readable = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))
        return F.transform(F.array(found), lambda x: F.struct(
            F.when(readable, F.get(names, x["label"])).otherwise("und").alias("lang"),
            F.when(readable, x["score"]).otherwise(0.0).alias("score"),
            (readable & (x["score"] >= model.least)).alias("accepted")))[0]

    return judged


def drop_unreadable(docs: DataFrame, training: DataFrame) -> DataFrame:
    """The documents whose language the model accepts, with all their columns."""
    judged = language_of(docs, learn_languages(training))
    return docs.where(judged("text")["accepted"])
