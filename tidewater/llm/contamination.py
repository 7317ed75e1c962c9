"""Find benchmark passages in training documents.

A positional inverted index holds the places of every benchmark word n-gram in
the corpus. Lists are read from the rarest n-gram of each benchmark window; the
documents found there have all their lists shifted by the n-gram's place in the
item and intersected, which gives exact phrases, and phrases with small edits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.words import phrase_grams, postings, words
from tidewater.operators.sizing import broadcast_if_small, materialize

TERM_WORDS = 3


def _phrases(benchmark: DataFrame) -> DataFrame:
    return (benchmark.select("item_id", words(F.col("text")).alias("words")).where(F.size("words") > 0).distinct()
            .withColumn("phrase", F.struct(F.col("item_id").cast("string").alias("item_id"),
                                           F.xxhash64("words").alias("version"))))


def _runs(index: DataFrame, items: DataFrame, window: int, size: int) -> DataFrame:
    """Unbroken runs of item words in documents that hold a rarest term of the item.

    Each stretch of terms as long as half a window gives its rarest one, so that
    a window still leads to its document when one word of it was changed.
    """
    terms = items.select("phrase", "length", "at", "key")
    seen = index.where("key is not null").groupBy("key").agg(F.count("*").alias("seen"))
    stretch = max(1, window // 2 - size + 1)
    counted = terms.join(seen, "key", "left").withColumn("seen", F.coalesce("seen", F.lit(0)))
    ahead = Window.partitionBy("phrase").orderBy("at").rowsBetween(0, stretch - 1)
    rarest = (counted.withColumn("rare", F.min(F.when(F.col("seen") > 0, F.struct("seen", "at", "key"))).over(ahead))
              .where((F.col("at") <= F.col("length") - size - stretch + 1) | (F.col("at") == 0))
              .where("rare is not null").select("phrase", F.col("rare.key").alias("key")).distinct())
    leads = index.join(rarest, "key").select("doc_id", "phrase").distinct()
    lists = (index.join(terms.withColumnRenamed("at", "item_at"), "key").join(leads, ["doc_id", "phrase"], "left_semi")
             .select("doc_id", "phrase", "length", "at", "item_at").distinct()
             .withColumn("shift", F.col("at") - F.col("item_at")))
    order = Window.partitionBy("doc_id", "phrase", "shift").orderBy("item_at")
    return (lists.withColumn("run", F.col("item_at") - F.row_number().over(order))
            .groupBy("doc_id", "phrase", "length", "shift", "run")
            .agg(F.min("at").alias("first"), (F.max("at") + size).alias("past"))
            .drop("run"))


def _near(runs: DataFrame, window: int, slop: int) -> DataFrame:
    """Runs of one item, in order and at most ``slop`` words apart, taken together.

    Words that an item repeats make further runs on other shifts, which may lie between
    two that belong together. So each run continues the chain with most item words among all
    that end close before it on a near shift, not just the run before it.
    """
    order = Window.partitionBy("doc_id", "phrase").orderBy("first", "shift")
    reached = F.max("past").over(order.rowsBetween(Window.unboundedPreceding, -1))
    need = F.least(F.lit(window), F.col("length"))
    stretches = (runs.withColumn("fresh", F.when(F.col("first") - reached <= slop, 0).otherwise(1))
                 .withColumn("stretch", F.sum("fresh").over(order))
                 .groupBy("doc_id", "phrase", "length", "stretch")
                 .agg(F.array_sort(F.collect_list(F.struct(*[F.col(c).cast("long").alias(c) for c in ("first", "shift", "past")])))
                      .alias("runs"), F.sum(F.col("past") - F.col("first")).alias("most"))
                 .where((F.size("runs") > 1) & (F.col("most") >= need)))

    def chain(matched, first, run, count):
        return F.struct(matched.alias("matched"), first.alias("first"), run["past"].alias("past"), run["shift"].alias("shift"),
                        count.cast("long").alias("runs"))

    def step(state, run):
        near = F.filter(state["open"], lambda c: c["past"] >= run["first"] - slop)
        # Words count once, in the document and in the item.
        added = lambda c: F.least(run["past"] - run["first"], run["past"] - c["past"],
                                  run["past"] - run["shift"] - c["past"] + c["shift"])
        longer = F.transform(F.filter(near, lambda c: (F.abs(c["shift"] - run["shift"]) <= slop) & (added(c) > 0)),
                             lambda c: chain(c["matched"] + added(c), c["first"], run, c["runs"] + 1))
        best = F.array_max(F.concat(longer, F.array(chain(run["past"] - run["first"], run["first"], run, F.lit(1)))))
        return F.transform(F.array(best), lambda c: F.struct(
            F.concat(near, F.array(c)).alias("open"),
            F.when((c["runs"] > 1) & (c["matched"] >= need), F.concat(state["found"], F.array(c)))
            .otherwise(state["found"]).alias("found")))[0]

    none = F.array().cast("array<struct<matched:long,first:long,past:long,shift:long,runs:long>>")
    found = F.aggregate("runs", F.struct(none.alias("open"), none.alias("found")), step, lambda state: state["found"])
    return (stretches.select("doc_id", "phrase", F.explode(found).alias("c"))
            .groupBy("doc_id", "phrase", F.col("c.first").alias("first")).agg(F.max("c.past").alias("past")))


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, window: int = 10,
                      slop: int = 3) -> tuple[DataFrame, DataFrame]:
    """Benchmark phrases in documents, and the length of every document.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and
    ``text``. The first result has ``doc_id``, ``item_id`` (as text), ``kind``,
    ``first`` and ``past`` (word places): ``exact`` spans consist of windows of
    ``window`` consecutive item words; ``near`` spans hold as many item words in
    order, with at most ``slop`` words between their parts. An item of fewer words is
    one window. The second result has ``doc_id`` and ``n_words``.

    Null, empty and wordless texts match nothing and have no words. Repeated
    rows count once, and documents that share a ``doc_id`` are read as one.
    An empty benchmark gives no matches.
    """
    phrases = materialize(_phrases(benchmark).withColumn("length", F.size("words")))
    lengths = {min(TERM_WORDS, r[0]) for r in phrases.select(F.least("length", F.lit(TERM_WORDS))).distinct().collect()}
    sizes, matches = None, None
    for size in sorted(lengths | {TERM_WORDS}):
        chosen = phrases.where(F.least("length", F.lit(TERM_WORDS)) == size)
        items = materialize(phrase_grams(chosen, size).join(chosen.select("phrase", "length"), "phrase"))
        wanted = broadcast_if_small(items.select("key", "gram").distinct())
        index = materialize(postings(docs, wanted, size))
        if size == TERM_WORDS:
            sizes = index.where("key is null").groupBy("doc_id").agg(F.max("at").alias("n_words"))
        runs = materialize(_runs(index, items, window, size))
        exact = runs.where(F.col("past") - F.col("first") >= F.least(F.lit(window), F.col("length")))
        spans = [x.select("doc_id", F.col("phrase.item_id").alias("item_id"), F.lit(kind).alias("kind"), "first", "past")
                 for kind, x in (("exact", exact), ("near", _near(runs, window, slop)))]
        both = spans[0].unionByName(spans[1])
        matches = both if matches is None else matches.unionByName(both)
    return matches, sizes


def contamination_report(docs: DataFrame, benchmark: DataFrame, window: int = 10, slop: int = 3) -> DataFrame:
    """Per document: its words, how many lie in exact benchmark windows, and of which items.

    Returns ``doc_id``, ``n_words``, ``n_hit``, ``items`` (sorted array of text
    ids) and ``near_items`` (items found only with small edits).
    """
    matches, sizes = benchmark_matches(docs, benchmark, window, slop)
    order = Window.partitionBy("doc_id").orderBy("first", "past")
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    hit = (matches.where("kind = 'exact'")
           .withColumn("reached", F.coalesce(F.max("past").over(earlier), F.lit(0)))
           .groupBy("doc_id")
           .agg(F.sum(F.greatest(F.lit(0), F.col("past") - F.greatest("first", "reached"))).alias("n_hit"),
                F.array_sort(F.collect_set("item_id")).alias("items")))
    near = matches.where("kind = 'near'").groupBy("doc_id").agg(F.collect_set("item_id").alias("near_items"))
    none = F.array().cast("array<string>")
    return (sizes.join(hit, "doc_id", "left").join(near, "doc_id", "left")
            .select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
                    F.coalesce("items", none).alias("items"),
                    F.array_sort(F.array_except(F.coalesce("near_items", none), F.coalesce("items", none)))
                    .alias("near_items")))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """The documents without any exact benchmark window, with all their columns."""
    matches, _ = benchmark_matches(docs, benchmark, window)
    hit = matches.where("kind = 'exact'").select("doc_id").distinct()
    return docs.join(broadcast_if_small(hit), "doc_id", "left_anti").select(*docs.columns)
