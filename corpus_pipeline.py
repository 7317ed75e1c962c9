"""Clean a text corpus for training: language, near copies, repeats, benchmarks, tokens.

``run`` passes the ``documents`` table of a folder through ``STAGES``. Each
stage takes the session, the documents that the one before it kept, and the folder of tables.
Every stage is written as Parquet to the shared checkpoint folder and read
again, so a failure repeats one stage at most. A stage may only start once the result of the one before it is
written: it first deletes the intermediate tables which that result was made from.

Texts are long, so the stages set the session's limit for batches of rows that go to Python to ``BATCH_BYTES``.
It stays set, as a stage's result is computed only when it is written.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import bpe, contamination, jaccard, language, passages
from tidewater.llm.tables import BATCH_BYTES, BATCH_LIMIT, discard, recorded, saved
from tidewater.sources.tables import read_table


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
# Folders of the intermediate tables behind the last stage's result.
behind: list[str] = []


def stage(step: Stage) -> Stage:
    """A step that clears away the intermediate tables of the one before it."""
    @functools.wraps(step)
    def run_step(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
        discard(spark, behind)
        spark.conf.set(BATCH_LIMIT, BATCH_BYTES)
        with recorded(behind):
            return step(spark, docs, tables)
    return run_step


@stage
def readable(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents in a language that the corpus's own labels teach."""
    return language.drop_unreadable(docs, docs)


@stage
def distinct_texts(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group of near copies (five-word shingles, similarity of 0.8 or more)."""
    return jaccard.one_of_each(docs, size=5, percent=80)


@stage
def unrepeated(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents without passages of 50 words that an earlier one holds."""
    return passages.drop_repeats(docs)


@stage
def uncontaminated(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents without benchmark passages."""
    return contamination.drop_contaminated(docs, read_table(spark, tables, "benchmark"))


@stage
def tokenized(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Token ids of each document; ``intact`` says that they decode to the same text."""
    coded = bpe.round_trip_function(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = docs.select("doc_id", "lang", "source", "text", coded("text").alias("coded"))
    return rows.select("doc_id", "lang", "source", F.size("coded.ids").cast("long").alias("n_tokens"), F.col("coded.ids").alias("tokens"),
                       (F.col("coded.decoded") == F.coalesce("text", F.lit(""))).alias("intact"))


STAGES = [
    ("language", readable),
    ("near copies", distinct_texts),
    ("repeated passages", unrepeated),
    ("benchmark passages", uncontaminated),
    ("tokens", tokenized),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    docs, written = read_table(spark, tables, "documents"), []
    for name, step in STAGES:
        earlier = list(written)
        written.clear()
        result = step(spark, docs, tables)
        with recorded(written):
            docs = saved(result, name.replace(" ", "-"))
        discard(spark, earlier)
    discard(spark, behind)
    return docs
