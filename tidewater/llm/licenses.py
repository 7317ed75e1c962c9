"""Find license notices in texts by diagonal voting.

Word trigrams of the texts meet those of license templates. A trigram at word
``i`` of a text and word ``j`` of a template votes for diagonal ``i - j``: the
place where the template would start. Diagonals a few words apart are merged,
so that a notice with inserted or missing words still gathers its votes, and a
span counts when enough of the template lies in it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.words import phrase_grams, postings, words
from tidewater.operators.sizing import broadcast_if_small, materialize

GRAM_WORDS = 3

# Phrases that name a license wherever they stand word for word.
EXACT_PHRASES = [
    ("mit", "under the mit license"),
    ("apache-2", "apache license version 2"),
    ("cc-by-nc", "cc by nc"),
]

# Notices as their publishers word them; a text may differ by a few words.
NOTICES = [
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files, to deal in the Software without restriction"),
    ("apache-2", "Licensed under the Apache License, Version 2.0; you may not use this file except in compliance "
                 "with the License"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted "
            "provided that the following conditions are met"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
            "is hereby granted"),
    ("gpl-2", "licensed under the GNU General Public License, version 2"),
    ("gpl-3", "licensed under the GNU General Public License, version 3"),
    ("gpl-3", "either version 3 of the License, or (at your option) any later version"),
    ("agpl-3", "licensed under the GNU Affero General Public License, version 3"),
    ("lgpl", "licensed under the GNU Lesser General Public License"),
    ("mpl-2", "subject to the terms of the Mozilla Public License, v. 2.0"),
    ("cc-by", "licensed under a Creative Commons Attribution 4.0 International License"),
    ("cc-by-sa", "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("cc-by-nc", "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
    ("unlicense", "This is free and unencumbered software released into the public domain"),
    ("all-rights-reserved", "All rights reserved"),
]


def license_templates(spark: SparkSession) -> DataFrame:
    """The built-in templates: ``label``, ``text`` and ``exact`` (must stand word for word)."""
    rows = [(label, text, True) for label, text in EXACT_PHRASES] + [(label, text, False) for label, text in NOTICES]
    return spark.createDataFrame(rows, "label string, text string, exact boolean")


def license_spans(docs: DataFrame, templates: DataFrame, drift: int = 3,
                  share: float = 0.8) -> tuple[DataFrame, DataFrame]:
    """Places of license templates in texts, and the length of every text.

    ``docs`` has ``doc_id`` and ``text``; ``templates`` has ``label``, ``text`` (of three words or more) and ``exact``. The first
    result has ``doc_id``, ``label``, ``exact``, ``first`` and ``past`` (word
    places), ``score`` (share of the template found there) and ``verified``:
    a whole exact phrase, or at least ``share`` of another template within its own length
    plus ``drift`` words. Diagonals up to ``drift`` words apart, and closer than the template is long, are merged,
    and of notices that start at the same word (such as two versions of one license) the best wins.
    The second result has ``doc_id`` and ``n_words``.

    Null and empty texts have no words and no spans. Repeated rows count
    once; texts that share a ``doc_id`` are read as one.
    """
    phrases = materialize(
        templates.select("label", "exact", words(F.col("text")).alias("words")).distinct()
        .where(F.size("words") >= GRAM_WORDS)
        .withColumns({"length": F.size("words"), "phrase": F.struct("label", "exact", F.size("words").alias("length"), F.xxhash64("words").alias("version"))}))
    terms = materialize(phrase_grams(phrases, GRAM_WORDS))
    index = materialize(postings(docs, broadcast_if_small(terms.select("key", "gram").distinct()), GRAM_WORDS))
    votes = (index.join(broadcast_if_small(terms.select("phrase", "key", F.col("at").alias("own_at"))), "key")
             .select("doc_id", "phrase", "at", "own_at").distinct()
             .groupBy("doc_id", "phrase", (F.col("at") - F.col("own_at")).alias("diagonal"))
             .agg(F.count("*").alias("votes"), F.min("at").alias("first"), F.max("at").alias("last")))
    order = Window.partitionBy("doc_id", "phrase").orderBy("diagonal")
    apart = F.col("diagonal") - F.lag("diagonal").over(order)
    merged = (votes.withColumn("fresh", F.when((apart <= F.least(F.lit(drift), F.col("phrase.length") - 1)) & ~F.col("phrase.exact"), 0).otherwise(1))
              .withColumn("group", F.sum("fresh").over(order))
              .groupBy("doc_id", "phrase", "group")
              .agg(F.sum("votes").alias("votes"), F.min("first").alias("first"),
                   (F.max("last") + GRAM_WORDS).alias("past")))
    score = F.least(F.lit(1.0), F.col("votes") / (F.col("length") - GRAM_WORDS + 1))
    fits = F.col("past") - F.col("first") <= F.col("length") + drift
    rival = Window.partitionBy("doc_id", "first", "phrase.exact")
    spans = (merged.join(broadcast_if_small(phrases.select("phrase", "length")), "phrase")
             .withColumn("best", F.max(score).over(rival))
             .select("doc_id", "phrase.label", "phrase.exact", "first", "past", score.alias("score"),
                     (fits & (score >= F.when(F.col("phrase.exact"), 1.0).otherwise(F.greatest("best", F.lit(share))))).alias("verified")))
    return spans, index.where("key is null").groupBy("doc_id").agg(F.max("at").alias("n_words"))


def license_report(docs: DataFrame, templates: DataFrame) -> DataFrame:
    """Per text: ``n_words``, exact phrase places (``n_base``, ``first_word``, ``last_word``, ``base_labels``),
    all ``labels``, and ``score``: the largest share of any template found."""
    spans, sizes = license_spans(docs, templates)
    whole = F.col("exact") & F.col("verified")
    found = spans.groupBy("doc_id").agg(
        F.count(F.when(whole, 1)).alias("n_base"),
        F.min(F.when(whole, F.col("first"))).alias("first_word"),
        F.max(F.when(whole, F.col("first"))).alias("last_word"),
        F.array_sort(F.collect_set(F.when(whole, F.col("label")))).alias("base_labels"),
        F.array_sort(F.collect_set(F.when(F.col("verified"), F.col("label")))).alias("labels"),
        F.max("score").alias("score"))
    none = F.array().cast("array<string>")
    return (sizes.join(found, "doc_id", "left")
            .select("doc_id", "n_words", F.coalesce("n_base", F.lit(0)).cast("long").alias("n_base"), "first_word",
                    "last_word", F.coalesce("base_labels", none).alias("base_labels"),
                    F.coalesce("labels", none).alias("labels"), F.coalesce("score", F.lit(0.0)).alias("score")))
