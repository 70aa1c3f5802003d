"""Crawl order rebuilt from page cursors.

A page follows the latest earlier page whose ``next_token`` it requested.
That as-of lookup is a window over pages sharing one token (no pair join),
and chain starts and depths come from pointer jumping: each round doubles
the distance every page has climbed, so a chain of length L needs about
log2(L) rounds of one join each, with lineage cut after every round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def page_parents(pages: DataFrame) -> DataFrame:
    """``page_id`` and ``parent``: the page it follows, or null at a chain start."""
    offers = pages.where(F.col("meta.next_token").isNotNull()).select(
        F.col("meta.next_token").alias("token"),
        "fetched_ts",
        F.lit(1).alias("_kind"),
        F.col("page_id").alias("_offer"),
        F.lit(None).cast("bigint").alias("page_id"),
    )
    requests = pages.where(F.col("request_token").isNotNull()).select(
        F.col("request_token").alias("token"),
        "fetched_ts",
        F.lit(0).alias("_kind"),
        F.lit(None).cast("bigint").alias("_offer"),
        "page_id",
    )
    # Requests sort before offers at the same instant, so only strictly
    # earlier pages can be followed.
    before = (
        Window.partitionBy("token")
        .orderBy("fetched_ts", "_kind", F.col("_offer").asc_nulls_first(), "page_id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    linked = (
        offers.unionByName(requests)
        .withColumn("parent", F.last("_offer", ignorenulls=True).over(before))
        .where(F.col("_kind") == 0)
        .select("page_id", "parent")
    )
    return pages.select("page_id").join(linked, "page_id", "left")


def chain_positions(parents: DataFrame, max_rounds: int = 64) -> DataFrame:
    """``chain_start`` and 0-based ``position`` of every page by pointer jumping."""
    state = parents.select(
        "page_id",
        F.coalesce("parent", "page_id").alias("anc"),
        F.when(F.col("parent").isNull(), 0).otherwise(1).alias("dist"),
        F.col("parent").isNull().alias("done"),
    )
    for _ in range(max_rounds):
        # Finished pages stay out of the join, where all of a chain would meet at its start.
        climbing = state.where(~F.col("done")).alias("s")
        step = climbing.join(state.alias("a"), F.col("s.anc") == F.col("a.page_id")).select(
            "s.page_id", "a.anc", (F.col("s.dist") + F.col("a.dist")).alias("dist"), "a.done"
        )
        state = state.where("done").unionByName(step).checkpoint()
        if state.where(~F.col("done")).isEmpty():
            break
    return state.select(
        "page_id",
        F.col("anc").alias("chain_start"),
        F.col("dist").cast("int").alias("position"),
    )


def refetched_pages(pages: DataFrame) -> DataFrame:
    """``refetch``: an earlier page asked for the same cursor and got the same post ids."""
    ids = F.coalesce(F.transform("data", lambda p: p["id"]), F.array().cast("array<string>"))
    # A hash names cursor and ids, nulls included. First pages without posts all share one;
    # their least time is found by a partial aggregation, and adaptive execution splits their join.
    asked = F.sha2(F.to_json(F.struct("request_token", ids.alias("ids")), {"ignoreNullFields": "false"}), 256)
    fetches = pages.select("page_id", "fetched_ts", asked.alias("asked"))
    first = fetches.groupBy("asked").agg(F.min("fetched_ts").alias("first_ts"))
    return fetches.join(first, "asked").select("page_id", (F.col("first_ts") < F.col("fetched_ts")).alias("refetch"))


def crawl_chain_positions(pages: DataFrame) -> DataFrame:
    """Chain start, position along the chain, and refetch flag for every page."""
    positions = chain_positions(page_parents(pages))
    return positions.join(refetched_pages(pages), "page_id").select(
        "page_id", "chain_start", "position", "refetch"
    )
