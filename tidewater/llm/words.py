"""Words and word n-grams as column expressions, and posting lists of chosen n-grams."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# ASCII characters that no word holds; everything above ASCII belongs to words.
BREAKS = "".join(chr(c) for c in range(0x80) if not chr(c).isalnum() or chr(c).isupper())
BREAK_PATTERN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def ascii_lower(text: Column) -> Column:
    """Lower-case A to Z only, so that other alphabets keep their bytes."""
    return F.translate(text, UPPER, UPPER.lower())


def words(text: Column) -> Column:
    """Lower-cased words of a text; none for null, empty or wordless text."""
    trimmed = F.trim(ascii_lower(F.coalesce(text, F.lit(""))), F.lit(BREAKS))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, BREAK_PATTERN))


def grams(sequence: str, size: int) -> Column:
    """Every run of ``size`` neighbouring elements of an array column, as structs in order.

    Runs that would pass the end are padded with nulls.
    """
    whole = F.col(sequence)
    shifted = [F.slice(whole, i + 1, F.greatest(F.size(whole), F.lit(1))) for i in range(1, size)]
    return F.arrays_zip(whole, *shifted).cast(
        "array<struct<" + ",".join(f"w{i}:string" for i in range(size)) + ">>")


def gram_key(gram: str, size: int) -> Column:
    return F.xxhash64(*[F.col(f"{gram}.w{i}") for i in range(size)])


def phrase_grams(phrases: DataFrame, size: int) -> DataFrame:
    """One row per n-gram of each phrase.

    ``phrases`` has ``phrase`` (its key) and ``words``; the result has
    ``phrase``, ``at`` (the gram's place), ``key`` and ``gram``.
    """
    spread = phrases.select("phrase", F.posexplode(grams("words", size)).alias("at", "gram"))
    return (spread.where(F.col(f"gram.w{size - 1}").isNotNull())
            .select("phrase", "at", gram_key("gram", size).alias("key"), "gram"))


def postings(docs: DataFrame, wanted: DataFrame, size: int) -> DataFrame:
    """Places of wanted n-grams in every document, and each document's length.

    ``docs`` has ``doc_id`` and ``text``; ``wanted`` has distinct ``key`` and
    ``gram`` as ``phrase_grams`` makes them, and is broadcast if the caller
    marked it so. Returns ``doc_id``, ``at`` and ``key``: one row for each place,
    and one row with a null key for each document, whose ``at`` is its number of
    words. One pass over the text gives both.
    """
    ended = docs.select("doc_id", F.concat(words(F.col("text")), F.array(F.lit(""))).alias("words"))
    placed = (ended.select("doc_id", F.posexplode(grams("words", size)).alias("at", "own"))
              .select("doc_id", "at", "own", gram_key("own", size).alias("own_key")))
    found = placed.join(wanted, (F.col("own_key") == F.col("key")) & (F.col("own") == F.col("gram")), "left")
    return (found.where(F.col("key").isNotNull() | (F.col("own.w0") == ""))
            .select("doc_id", F.col("at").cast("long").alias("at"), "key"))
