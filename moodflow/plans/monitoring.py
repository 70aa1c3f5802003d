"""Operational views of the stream and the result indices.

Hot keys, floods of one text, shard balance, model timing and label drift.
Exact rankings aggregate first and rank the aggregate; the approximate
variants use Spark's sketches (HyperLogLog++, Greenwald-Khanna, frequent
items) whose memory does not grow with the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodflow.functions.topk import top_with_other

QUANTILES = (0.5, 0.95, 0.99)


def top_texts(texts: DataFrame, size: int = 20) -> DataFrame:
    """Most frequent texts (whole strings), the rest merged; share of non-null texts."""
    counts = texts.where(F.col("text").isNotNull()).groupBy("text").agg(F.count(F.lit(1)).alias("n"))
    tops = top_with_other(counts, "text", "n", size)
    return tops.select(
        "text", "is_other", "n", (F.col("n") / F.sum("n").over(Window.partitionBy())).alias("share")
    )


def top_partition_keys(records: DataFrame, size: int = 10) -> DataFrame:
    """Keys carrying most records with their shard; all other rows as one Other row."""
    counts = records.groupBy("partition_key").agg(
        F.count(F.lit(1)).alias("n"), F.min("shard_id").alias("shard_id")
    )
    ranked = top_with_other(counts.drop("shard_id"), "partition_key", "n", size)
    # At most ``size`` winners: broadcast them to pick up their shard.
    named = counts.drop("n").join(F.broadcast(ranked.where(~F.col("is_other"))), "partition_key")
    other = ranked.where(F.col("is_other")).withColumn("shard_id", F.lit(None).cast("string"))
    cols = ["partition_key", "shard_id", "is_other", "n"]
    both = named.select(*cols).unionByName(other.select(*cols))
    return both.withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy()))


def shard_balance(records: DataFrame) -> DataFrame:
    """Rows per shard and landing day, the day's share, and the rows of the day's hottest key."""
    per_key = records.groupBy(
        F.to_date("landed_ts").alias("day"), "shard_id", "partition_key"
    ).agg(F.count(F.lit(1)).alias("c"))
    key_day = per_key.groupBy("day", "partition_key").agg(F.sum("c").alias("kc"))
    hot = (
        key_day.withColumn(
            "_r",
            F.row_number().over(Window.partitionBy("day").orderBy(F.col("kc").desc(), F.col("partition_key").asc())),
        )
        .where(F.col("_r") == 1)
        .select("day", F.col("partition_key").alias("_hot"))
    )
    # One row a day, whatever the traffic.
    tagged = per_key.join(F.broadcast(hot), "day").withColumn(
        "hc", F.when(F.col("partition_key") == F.col("_hot"), F.col("c")).otherwise(F.lit(0))
    )
    per_shard = tagged.groupBy("shard_id", "day").agg(
        F.sum("c").alias("n"), F.sum("hc").alias("hot_n")
    )
    return per_shard.select(
        "shard_id",
        "day",
        "n",
        (F.col("n") / F.sum("n").over(Window.partitionBy("day"))).alias("share"),
        "hot_n",
    )


def nearest_rank_percentiles(values: DataFrame, group: list[str], value: str, quantiles=QUANTILES) -> DataFrame:
    """Exact nearest-rank percentiles per group without gathering a group's rows.

    Values are counted per (group, value) first, so each group's window runs
    over its distinct values, not its rows. p is the smallest v with at least
    ceil(p * n) values at or below it.
    """
    counts = values.where(F.col(value).isNotNull()).groupBy(*group, value).agg(F.count(F.lit(1)).alias("_c"))
    by_value = Window.partitionBy(*group).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    cum = counts.withColumn("_cum", F.sum("_c").over(by_value)).withColumn(
        "_n", F.sum("_c").over(Window.partitionBy(*group))
    )
    aggs = [
        F.min(F.when(F.col("_cum") >= F.ceil(F.lit(q) * F.col("_n")), F.col(value))).alias(f"p{round(q * 100)}_ms")
        for q in quantiles
    ]
    return cum.groupBy(*group).agg(*aggs)


def inference_time_summary(docs: DataFrame) -> DataFrame:
    """Per index: documents, timed documents, min, max, mean and exact percentiles of timing."""
    flat = docs.select("index_name", F.col("sentiment._2").alias("ms"))
    basic = flat.groupBy("index_name").agg(
        F.count(F.lit(1)).alias("n_docs"),
        F.count("ms").alias("n_timed"),
        F.min("ms").alias("min_ms"),
        F.max("ms").alias("max_ms"),
        F.avg("ms").alias("mean_ms"),
    )
    pct = nearest_rank_percentiles(flat, ["index_name"], "ms")
    return basic.join(pct, "index_name", "left").select(
        "index_name", "n_docs", "n_timed", "min_ms", "max_ms", "mean_ms", "p50_ms", "p95_ms", "p99_ms"
    )


def label_counts_by_index(docs: DataFrame, prefix: str = "sentiment") -> DataFrame:
    """Rows per (index, stored label), share of the index, and whether the index is in view."""
    counts = docs.groupBy("index_name", F.col("sentiment._1").alias("label")).agg(F.count(F.lit(1)).alias("n"))
    return counts.select(
        "index_name",
        "label",
        "n",
        (F.col("n") / F.sum("n").over(Window.partitionBy("index_name"))).alias("share"),
        F.col("index_name").startswith(prefix).alias("in_view"),
    )


def label_agreement(docs: DataFrame) -> DataFrame:
    """Counts per (stored label, new label) pair; ``docs`` carries both labels."""
    return docs.groupBy("stored_label", "new_label").agg(F.count(F.lit(1)).alias("n"))


def approx_distinct_texts(docs: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-null texts."""
    return docs.agg(F.approx_count_distinct("text", rsd).cast("bigint").alias("n"))


def approx_inference_quantiles(docs: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, p95 and p99 of timing in one pass; rank error about 1/accuracy of n."""
    pct = F.percentile_approx("inference_ms", list(QUANTILES), accuracy)
    return docs.agg(F.count("inference_ms").alias("n_timed"), pct.alias("_p")).select(
        "n_timed",
        F.col("_p")[0].cast("bigint").alias("p50_ms"),
        F.col("_p")[1].cast("bigint").alias("p95_ms"),
        F.col("_p")[2].cast("bigint").alias("p99_ms"),
    )


def approx_top_texts(texts: DataFrame, size: int = 20, support: float = 0.005, floor: float = 0.005) -> DataFrame:
    """Heavy-hitter texts with bounded memory, then exact counts of the candidates.

    ``freqItems`` keeps at most 1/support counters per task and returns every
    text above the support (with possible false positives). The candidates,
    at most 1/support of them, are broadcast and counted exactly in a second
    scan, so each estimate is the true count; texts below ``floor`` of the
    total are dropped.
    """
    present = texts.where(F.col("text").isNotNull()).select("text")
    total = present.count()
    candidates = present.stat.freqItems(["text"], support).select(F.explode("text_freqItems").alias("text"))
    counted = present.join(F.broadcast(candidates), "text", "left_semi").groupBy("text").agg(
        F.count(F.lit(1)).alias("n_est")
    )
    return (
        counted.where(F.col("n_est") >= F.lit(floor * total))
        .orderBy(F.col("n_est").desc(), F.col("text").asc())
        .limit(size)
    )
