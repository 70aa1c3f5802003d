"""Judge URLs by allow and block rules for hosts and path prefixes.

A URL is expanded into the expressions that a rule may have: each suffix of its
host with each prefix of its path. Expressions and rules meet in an equi-join on
a 32-bit hash prefix; the full digests then confirm the match, and the longest
rule wins. Only the shapes that occur in the rules (number of host labels,
length of path) are expanded, so a URL gives few rows however long it is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

RULE_SCHEMA = "verdict string, host string, path string"


def url_host(url: Column) -> Column:
    """What lies between the first ``://`` and the path, A to Z in lower case; empty without ``://``."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to the query or fragment; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _digest(host: Column, path: Column) -> Column:
    return F.sha2(F.concat(host, path), 256)


def _prefix(digest: Column) -> Column:
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")


def rule_table(spark: SparkSession, rules: list[tuple[str, str, str]]) -> DataFrame:
    """Rules given as (verdict, host, path prefix)."""
    return spark.createDataFrame(rules, RULE_SCHEMA)


def match_rules(urls: DataFrame, rules: DataFrame, url_column: str = "url") -> DataFrame:
    """The longest rule that fits each distinct URL: columns url, rule, verdict.

    A rule fits its host and all subdomains, if the path starts with the rule's.
    Of equally long rules the one with the longer host wins, then block, then the
    first in order. URLs that no rule fits are not returned. Rules with a null
    host, path or verdict are left out.
    """
    rules = rules.select("verdict", "host", "path").dropna()
    labels = F.size(F.split("host", r"\.", -1))
    shapes = rules.select(labels.alias("labels"), F.length("path").alias("size")).distinct()
    wanted = [F.struct(F.lit(row.labels).alias("labels"), F.lit(row.size).alias("size")) for row in shapes.collect()]
    if not wanted:
        wanted = [F.struct(F.lit(0).alias("labels"), F.lit(-1).alias("size"))]
    digest = _digest(F.col("host"), F.col("path"))
    known = rules.select(
        "verdict", F.concat("host", "path").alias("rule"), F.length("host").alias("host_size"),
        digest.alias("rule_digest"), _prefix(digest).alias("prefix"),
    )
    parts = urls.select(F.col(url_column).alias("url")).dropna().distinct()
    parts = parts.select("url", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    fits = F.filter(
        F.array(*wanted),
        lambda s: (s["labels"] <= F.size(F.split("host", r"\.", -1))) & (s["size"] <= F.length("path")),
    )
    expressions = parts.select("url", "host", "path", F.explode(fits).alias("shape")).select(
        "url",
        _digest(
            F.array_join(F.slice(F.split("host", r"\.", -1), -F.col("shape.labels"), F.col("shape.labels")), "."),
            F.substring(F.col("path"), F.lit(1), F.col("shape.size")),
        ).alias("digest"),
    )
    found = expressions.withColumn("prefix", _prefix(F.col("digest"))).join(known, "prefix")
    rank = F.struct(F.length("rule").alias("a"), "host_size", (F.col("verdict") == "block").alias("b"), "rule", "verdict")
    best = found.where("digest = rule_digest").groupBy("url").agg(F.max(rank).alias("best"))
    return best.select("url", "best.rule", "best.verdict")


def judge_urls(pages: DataFrame, rules: DataFrame, id_column: str, url_column: str = "url", default: str = "allow") -> DataFrame:
    """Every page with its host, path, winning rule and verdict.

    Columns: the id column, host, path, rule (null when none fits) and verdict
    (then `default`). A null URL or one without ``://`` has an empty host and path.
    Repeated rows are all returned; other columns are not read.
    """
    url = F.col(url_column)
    rows = pages.select(F.col(id_column), url.alias("url"), url_host(url).alias("host"), url_path(url).alias("path"))
    matches = match_rules(pages, rules, url_column)
    return rows.join(matches, "url", "left").select(
        id_column, "host", "path", "rule", F.coalesce("verdict", F.lit(default)).alias("verdict")
    )
