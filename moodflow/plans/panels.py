"""The dashboard's panels over result documents, as DataFrames.

Input is the flat document layout (``text``, ``label``, ``arrival_ms``...).
Every panel first aggregates by its keys (partial aggregation before the
shuffle, so a bot text or a dominant label costs one row per map task),
then ranks the small aggregate. Nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodflow.functions.topk import top_with_other
from moodflow.operators.filters import epoch_ms, filter_arrival_range, filter_valid_arrival

MINUTE_MS = 60_000
DAY_MS = 86_400_000


def total_records(docs: DataFrame) -> DataFrame:
    """How many documents the view holds; null when it holds none."""
    return docs.agg(F.nullif(F.count(F.lit(1)), F.lit(0)).alias("n"))


def label_counts(docs: DataFrame, size: int = 5) -> DataFrame:
    """Documents per label, top ``size`` by count then label, the rest as Other."""
    counts = docs.groupBy("label").agg(F.count(F.lit(1)).alias("n"))
    return top_with_other(counts, "label", "n", size)


def sentiment_counts(docs: DataFrame, size: int = 5) -> DataFrame:
    """The count panel: valid arrivals only, per label, top five and Other."""
    return label_counts(filter_valid_arrival(docs), size)


def sentiment_rate(docs: DataFrame, start, end, size: int = 5) -> DataFrame:
    """Counts per minute over ``[start, end)`` for the top labels and Other."""
    lo, hi = epoch_ms(start), epoch_ms(end)
    minutes = (hi - lo) / MINUTE_MS
    window = filter_valid_arrival(docs).where((F.col("arrival_ms") >= lo) & (F.col("arrival_ms") < hi))
    return label_counts(window, size).select(
        "label", "is_other", (F.col("n") / F.lit(minutes)).alias("per_minute")
    )


def latest_valid_arrival(docs: DataFrame) -> int | None:
    """The largest valid arrival, one scalar fetched to the driver (never the wall clock)."""
    return filter_valid_arrival(docs).agg(F.max("arrival_ms")).first()[0]


def _rate_between(docs: DataFrame, lo: int, hi: int, minutes: float, size: int) -> DataFrame:
    """Rate over ``(lo, hi]``; literal bounds let the range reach the scan."""
    kept = filter_valid_arrival(docs).where((F.col("arrival_ms") > lo) & (F.col("arrival_ms") <= hi))
    return label_counts(kept, size).select(
        "label", "is_other", (F.col("n") / F.lit(minutes)).alias("per_minute")
    )


def last_minute_sentiment_rate(docs: DataFrame, size: int = 5) -> DataFrame:
    """Counts over ``(m - 1 min, m]`` with ``m`` the latest valid arrival."""
    m = latest_valid_arrival(docs)
    if m is None:
        return _rate_between(docs.limit(0), 0, 0, 1.0, size)
    return _rate_between(docs, m - MINUTE_MS, m, 1.0, size)


def today_sentiment_rate(docs: DataFrame, size: int = 5) -> DataFrame:
    """Per-minute rate over the UTC day of the latest valid arrival."""
    m = latest_valid_arrival(docs)
    if m is None:
        return _rate_between(docs.limit(0), 0, 0, 1440.0, size)
    day_start = m - m % DAY_MS
    return _rate_between(docs, day_start - 1, day_start + DAY_MS - 1, 1440.0, size)


def arrival_bounds(docs: DataFrame) -> DataFrame:
    """Earliest and latest arrival (epoch ms, 0 included)."""
    return docs.agg(F.min("arrival_ms").alias("min_ms"), F.max("arrival_ms").alias("max_ms"))


def sentiment_treemap(docs: DataFrame, outer: int = 5, inner: int = 3) -> DataFrame:
    """Top labels, top texts within each, Other at both levels, with shares.

    The metric counts non-null arrival times. Labels are few, so the outer
    ranking works on a tiny table; texts are many, so the inner ranking keeps
    ``inner + 1`` candidates per label in each map task before shuffling.
    """
    # The (label, text) aggregate feeds both levels; checkpointing it to the
    # shared folder scans the documents once instead of once per branch.
    pairs = (
        docs.where(F.col("label").isNotNull())
        .groupBy("label", "text")
        .agg(F.count("arrival_ms").alias("n"))
        .checkpoint()
    )
    label_tops = top_with_other(
        pairs.groupBy("label").agg(F.sum("n").alias("n")), "label", "n", outer, other_flag="label_other"
    )
    winners = label_tops.where(~F.col("label_other")).select(F.col("label").alias("_win"))
    bucketed = (
        pairs.join(F.broadcast(winners), pairs["label"] == winners["_win"], "left")
        .select(
            F.col("_win").alias("label"),
            F.col("_win").isNull().alias("label_other"),
            "text",
            "n",
        )
        .groupBy("label", "label_other", "text")
        .agg(F.sum("n").alias("n"))
    )
    leaves = top_with_other(bucketed, "text", "n", inner, within=["label", "label_other"], other_flag="text_other")
    return leaves.select(
        "label",
        "label_other",
        "text",
        "text_other",
        "n",
        (F.col("n") / F.sum("n").over(Window.partitionBy())).alias("share"),
    )


def recent_messages(docs: DataFrame, size: int = 50, inner: int = 3) -> DataFrame:
    """The 50 texts most recently arrived, each with its 3 most recent labels.

    The metric is the latest ``arrival_ms``. Merged rows carry the latest
    arrival of their members.
    """
    pairs = (
        docs.where(F.col("text").isNotNull())
        .groupBy("text", "label")
        .agg(F.max("arrival_ms").alias("last_ms"))
        .checkpoint()
    )
    texts = pairs.groupBy("text").agg(F.max("last_ms").alias("last_ms"))
    text_tops = top_with_other(texts, "text", "last_ms", size, other_flag="text_other", merge="max")
    winners = text_tops.where(~F.col("text_other")).select(F.col("text").alias("_win"))
    bucketed = (
        pairs.join(F.broadcast(winners), pairs["text"] == winners["_win"], "left")
        .select(
            F.col("_win").alias("text"),
            F.col("_win").isNull().alias("text_other"),
            "label",
            "last_ms",
        )
        .groupBy("text", "text_other", "label")
        .agg(F.max("last_ms").alias("last_ms"))
    )
    leaves = top_with_other(
        bucketed, "label", "last_ms", inner, within=["text", "text_other"], other_flag="label_other", merge="max"
    )
    return leaves.select("text", "text_other", "label", "label_other", "last_ms")


def text_options(docs: DataFrame, prefix: str, lo=None, hi=None) -> DataFrame:
    """Distinct texts starting with ``prefix`` in the slider range, with counts, text descending."""
    kept = filter_arrival_range(docs, lo, hi).where(F.col("text").startswith(prefix))
    return kept.groupBy("text").agg(F.count(F.lit(1)).alias("n")).orderBy(F.col("text").desc())


def daily_sentiment_counts(docs: DataFrame) -> DataFrame:
    """Label counts per UTC day of arrival, valid arrivals with a label only."""
    day = F.to_date(F.timestamp_millis(F.col("arrival_ms")))
    return (
        filter_valid_arrival(docs)
        .where(F.col("label").isNotNull())
        .groupBy(day.alias("day"), "label")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def minute_label_series(docs: DataFrame) -> DataFrame:
    """Label counts per UTC minute of arrival; minutes without documents have no row."""
    minute = F.date_trunc("minute", F.timestamp_millis(F.col("arrival_ms")))
    return (
        filter_valid_arrival(docs)
        .where(F.col("label").isNotNull())
        .groupBy(minute.alias("minute"), "label")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def most_frequent_text(docs: DataFrame) -> DataFrame:
    """The single most frequent non-null text (ties: smallest), as a one-row table."""
    return (
        docs.where(F.col("text").isNotNull())
        .groupBy("text")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.col("n").desc(), F.col("text").asc())
        .limit(1)
        .select("text")
    )


# Items each per-label frequent-items sketch tracks; counts are exact while a
# label has fewer distinct texts than about three quarters of this.
SKETCH_ITEMS = 10_000
# Candidate texts taken from each sketch before the tie-break on text.
CANDIDATES = 64


def approx_sentiment_treemap(docs: DataFrame, outer: int = 5, inner: int = 3, items: int = SKETCH_ITEMS) -> DataFrame:
    """The treemap with exact labels and sketched texts: bounded memory per label.

    Label totals are exact (six groups). Within each outer bucket a
    frequent-items sketch (``approx_top_k``) of at most ``items`` entries
    finds the top texts and their estimated counts; the inner Other row is
    the bucket's exact total minus the estimates of its winners. No
    (label, text) aggregate of all distinct texts is ever built.
    """
    counted = docs.where(F.col("label").isNotNull() & F.col("arrival_ms").isNotNull())
    totals = counted.groupBy("label").agg(F.count(F.lit(1)).alias("n"))
    label_tops = top_with_other(totals, "label", "n", outer, other_flag="label_other")
    winners = label_tops.where(~F.col("label_other")).select(F.col("label").alias("_win"))
    texts = counted.where(F.col("text").isNotNull())
    buckets = (
        texts.join(F.broadcast(winners), texts["label"] == winners["_win"], "left")
        .groupBy(F.col("_win").alias("label"), F.col("_win").isNull().alias("label_other"))
        .agg(
            F.count(F.lit(1)).alias("_total"),
            F.expr(f"approx_top_k(text, {CANDIDATES}, {items})").alias("_found"),
        )
        # Candidates by estimated count, then text, so ties break as in the exact panel.
        .withColumn(
            "_top",
            F.transform(
                F.sort_array(F.transform("_found", lambda x: F.struct((-x["count"]).alias("neg"), x["item"].alias("item")))),
                lambda x: F.struct(x["item"].alias("item"), (-x["neg"]).alias("count")),
            ),
        )
    )
    leaves = buckets.select(
        "label", "label_other", "_total", F.posexplode(F.slice("_top", 1, inner)).alias("_rank", "_item")
    ).select(
        "label",
        "label_other",
        F.col("_item.item").alias("text"),
        F.lit(False).alias("text_other"),
        F.col("_item.count").cast("bigint").alias("n"),
    )
    rest = buckets.where(F.size("_top") > inner).select(
        "label",
        "label_other",
        F.lit(None).cast("string").alias("text"),
        F.lit(True).alias("text_other"),
        (
            F.col("_total")
            - F.aggregate(F.slice("_top", 1, inner), F.lit(0).cast("bigint"), lambda acc, x: acc + x["count"])
        ).cast("bigint").alias("n"),
    )
    rows = leaves.unionByName(rest)
    return rows.select(
        "label", "label_other", "text", "text_other", "n",
        (F.col("n") / F.sum("n").over(Window.partitionBy())).alias("share"),
    )
