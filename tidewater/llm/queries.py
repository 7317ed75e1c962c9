"""Corpus jobs over a folder of tables: each applies one operator to its whole table.

Every function takes the session and the folder that holds ``documents``,
``pages``, ``benchmark``, ``labels``, ``embeddings`` and ``conversations`` as
Parquet. Sorted lists of texts are reported as one string, and long results
as a SHA-256 digest, so that runs are easy to compare.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import (
    archives,
    bpe,
    chat,
    contamination,
    jaccard,
    language,
    licenses,
    negatives,
    passages,
    phrases,
    toxicity,
    urls,
    vectors,
)
from tidewater.sources.tables import read_table

URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def url_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Host, path, winning rule and verdict of every page's URL."""
    pages = read_table(spark, tables, "pages").select("page_id", "url")
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    judged = urls.judge_urls(pages.select("url"), rules)
    return (pages.join(judged.withColumnRenamed("url", "judged_url"), F.col("url").eqNullSafe(F.col("judged_url")))
            .select("page_id", "host", "path", "rule", "verdict"))


def benchmark_contamination(spark: SparkSession, tables: str) -> DataFrame:
    """Words of each document that lie in benchmark windows of ten words, and the items they come from."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    report = contamination.contamination_report(docs, read_table(spark, tables, "benchmark"))
    return report.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
        F.array_join("near_items", ",").alias("near_items"))


def license_labels(spark: SparkSession, tables: str) -> DataFrame:
    """License phrases and notices in each document."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    report = licenses.license_report(docs, licenses.license_templates(spark))
    return report.withColumns({c: F.array_join(c, ",") for c in ("base_labels", "labels")})


def similar_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents whose three-word shingles agree to nine tenths."""
    return jaccard.similar_texts(read_table(spark, tables, "documents"), size=3, percent=90)


def unrepeated_documents(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of each document without passages of 50 words that an earlier one holds."""
    left = passages.without_repeats(read_table(spark, tables, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def encoded_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Token count and digests of each document after byte-pair encoding and decoding."""
    coded = bpe.round_trip_function(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return (read_table(spark, tables, "documents").select("doc_id", coded("text").alias("coded")).select("doc_id", "coded.*")
            .select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                    F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
                    F.sha2("decoded", 256).alias("decoded_sha256")))


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Language of each document, learned from three quarters of the labelled ones."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    judged = language.language_of(docs, language.learn_languages(docs.where(~held_out)))
    return (docs.select("doc_id", held_out.alias("held_out"), judged("text").alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.accepted"))


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity of each document, learned from four fifths of the labelled ones."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    labels = read_table(spark, tables, "labels").select("doc_id", "toxic")
    score = toxicity.toxicity_of(docs, toxicity.learn_toxicity(docs.where(~held_out).join(labels, "doc_id")))
    return (docs.select("doc_id", held_out.alias("held_out"), score("text").alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def linked_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """Embeddings of one label with a cosine of 0.98 or more, their groups, and the one of each group to keep."""
    linked = vectors.linked_vectors(read_table(spark, tables, "embeddings"))
    return linked.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def formatted_chats(spark: SparkSession, tables: str) -> DataFrame:
    """Every conversation turn with a legal role, rendered for training."""
    return chat.format_chats(read_table(spark, tables, "conversations"))


def fixed_phrases(spark: SparkSession, tables: str) -> DataFrame:
    """The phrases of two to four words that belong together most in each language."""
    return phrases.collocations(read_table(spark, tables, "documents"))


def archived_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Every page as the record that its web archive holds: a response, or a revisit of an equal one."""
    records = archives.read_packages(archives.write_packages(read_table(spark, tables, "pages")), payloads=False)
    return (records.where(F.col("record_type").isin("response", "revisit"))
            .select(F.col("record_id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                    F.col("refers_to").cast("long").alias("refers_to"), "intact"))


def mined_negatives(spark: SparkSession, tables: str) -> DataFrame:
    """Hard negatives of every hundredth embedding, with components in steps of 1/256.

    Every seventh embedding carries the label after its own, as a model's wrong label would.
    """
    rows = read_table(spark, tables, "embeddings").where(F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    rows = rows.select(F.col("vec_id").alias("id"), label.alias("label"),
                       F.transform("embedding", lambda x: F.floor(x.cast("double") * 256)).alias("vector"))
    return negatives.hard_negatives(rows, rows.where("id % 100 = 0").select("id"))
