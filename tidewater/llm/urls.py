"""Judge URLs by host and path rules.

A rule covers its host with all subdomains, where the path starts with the
rule's path. Every URL is expanded into its host suffixes and path folders;
these meet the rules in an equi-join on a short hash prefix, and the full
digest and the whole path then confirm each match. The longest rule wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.words import ascii_lower
from tidewater.operators.sizing import broadcast_if_small

PREFIX_DIGITS = 8


def url_host(url: Column) -> Column:
    return ascii_lower(F.coalesce(F.regexp_extract(url, r"://([^/?#]*)", 1), F.lit("")))


def url_path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"://[^/?#]*([^?#]*)", 1), F.lit(""))


def _digest(host: Column, folder: Column) -> Column:
    return F.sha2(F.concat_ws("\n", host, folder), 256)


def _folder(path: Column) -> Column:
    """The path up to its last slash, which is what expansions of a URL can equal."""
    return F.regexp_extract(path, r"(?s)^(.*/)", 1)


def judge_urls(urls: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """The rule and verdict of each distinct URL.

    ``urls`` has a column ``url``; ``rules`` has ``host``, ``path`` and
    ``verdict`` (``allow`` or ``block``). Returns ``url``, ``host``, ``path``,
    ``rule`` (host and path of the winning rule, or null) and ``verdict``
    (``default`` where no rule fits).

    Copies of a URL give one row. A null URL, or one without ``://``, has an
    empty host and path, which no rule fits. Among rules of equal length the
    longer host wins, then ``block``. Rules with a null host or verdict are ignored; a null
    path counts as empty. An empty rules table leaves every URL to ``default``.
    """
    known = (rules.where(F.col("host").isNotNull() & F.col("verdict").isNotNull() & (F.col("host") != ""))
             .select(ascii_lower(F.col("host")).alias("rule_host"), F.coalesce("path", F.lit("")).alias("rule_path"),
                     F.col("verdict").alias("rule_verdict")).distinct()
             .withColumn("full", _digest(F.col("rule_host"), _folder(F.col("rule_path"))))
             .withColumn("short", F.substring("full", 1, PREFIX_DIGITS)))
    known = broadcast_if_small(known)
    # No rule can match deeper hosts or folders than the rules themselves have.
    deepest = known.agg(F.max(F.size(F.split("rule_host", r"\."))), F.max(F.size(F.split("rule_path", "/")))).first()
    labels_most, folders_most = deepest[0] or 1, deepest[1] or 1

    parts = (urls.select("url").distinct()
             .withColumns({"host": url_host(F.col("url")), "path": url_path(F.col("url"))})
             .withColumns({"labels": F.slice(F.reverse(F.split("host", r"\.")), 1, labels_most),
                           "folders": F.slice(F.split("path", "/"), 1, folders_most)}))
    depth = F.size(F.split("path", "/"))
    hosts = F.transform(F.sequence(F.lit(1), F.size("labels")),
                        lambda i: F.array_join(F.reverse(F.slice("labels", 1, i)), "."))
    folders = F.transform(F.sequence(F.lit(1), F.least(depth, F.lit(folders_most))),
                          lambda i: F.when(i == 1, "").otherwise(
                              F.concat(F.array_join(F.slice("folders", 1, i - 1), "/"), F.lit("/"))))
    expanded = (parts.select("url", "host", "path", F.explode(hosts).alias("suffix"), folders.alias("prefixes"))
                .select("url", "host", "path", "suffix", F.explode("prefixes").alias("prefix"))
                .withColumn("own_full", _digest(F.col("suffix"), F.col("prefix"))))
    matched = expanded.join(
        known, (F.substring("own_full", 1, PREFIX_DIGITS) == F.col("short")) & (F.col("own_full") == F.col("full"))
        & F.expr("startswith(path, rule_path)"), "left")
    rule = F.concat("rule_host", "rule_path")
    rank = F.when(F.col("full").isNotNull(), F.struct(
        F.length(rule).alias("size"), F.length("rule_host").alias("host_size"),
        (F.col("rule_verdict") == "block").alias("blocks"), rule.alias("rule"), F.col("rule_verdict").alias("verdict")))
    return (matched.groupBy("url", "host", "path").agg(F.max(rank).alias("best"))
            .select("url", "host", "path", F.col("best.rule").alias("rule"),
                    F.coalesce("best.verdict", F.lit(default)).alias("verdict")))
