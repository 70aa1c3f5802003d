"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _larger_to_least(links: DataFrame) -> DataFrame:
    """Link every node's larger neighbours to the least node of its neighbourhood."""
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))


def _smaller_to_least(links: DataFrame) -> DataFrame:
    """Link every node, and its smaller neighbours, to the least of these."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    smaller = links.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return smaller.union(least).where("a <> b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """The least node that each linked node can reach: columns node and component.

    `links` has columns a and b; direction, repeats and loops do not matter.
    Nodes without a link to another are not returned.

    Each round moves links towards the least node of each neighbourhood, first
    those of larger, then those of smaller neighbours, until every component is a
    star. Few rounds are needed even for long chains, and links never grow in
    number. Only minima are taken over a neighbourhood, so a node with very many
    links needs no task of its own. Rounds are kept in the shared checkpoint
    folder; the driver sees one row a round.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    seen = None
    while True:
        links = _smaller_to_least(_larger_to_least(links)).checkpoint()
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        seen = state
