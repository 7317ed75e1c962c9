"""Connected components of a link table, as repeated Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.operators.sizing import materialize


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def components(links: DataFrame) -> DataFrame:
    """The smallest id reachable from every linked id.

    ``links`` has ``a`` and ``b``, in any order and with repeats; null ends and
    self-links are ignored. Returns ``id`` and ``component`` for each id that has a link
    to another one. Links are rewired in turns, first all larger neighbours of an id and
    then its smaller ones, to the smallest id in sight; every turn keeps the
    components and the link table stays as small as it was, until each
    component is a star around its smallest id. Turns are written to the shared checkpoint
    folder, so a lost executor does not restart them.
    """
    edges = materialize(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .distinct())
    before = _state(edges)
    while before[0]:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("least"))
        larger = (both.join(least, "a").where("b > a")
                  .select(F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct())
        smallest = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = (larger.join(smallest, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
                   .unionByName(smallest.select("a", F.col("least").alias("b"))).where("a <> b").distinct())
        edges = materialize(smaller)
        after = _state(edges)
        if after == before:
            break
        before = after
    return (edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
            .unionByName(edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()))
