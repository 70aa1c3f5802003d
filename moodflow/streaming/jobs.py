"""Structured Streaming jobs: scoring the message stream and keeping panels live.

The scoring stream is stateless (a projection), so each micro-batch scales
with its own input, and the file sink's commit log makes every result row
appear exactly once across restarts. Live label counts keep only bounded state
in the stream; `moodflow.streaming.panels` has the panels over texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from moodflow.functions.topk import top_with_other
from moodflow.operators.filters import original_topic_posts
from moodflow.operators.payloads import message_text, trim_text
from moodflow.operators.scoring import score_text
from moodflow.schemas import STREAM_MESSAGES
from moodflow.session import path_exists
from moodflow.sources.tables import flatten_search_pages, message_layout
from moodflow.sources.versions import VersionWriter, latest_version

SCORED_COLUMNS = ("seq_no", "shard_id", "arrival_ts", "text", "score", "label", "inference_ms")
RESULT_SCHEMA = (
    "seq_no bigint, shard_id string, arrival_ts timestamp, text string, score double, label string, inference_ms bigint, arrival_date date"
)
VALID_ARRIVAL = "1970-01-01 00:00:00.001"


def scored_messages(records: DataFrame, lexicon: DataFrame, text_mode: str = "json") -> DataFrame:
    """Batch or stream: one scored row per record, payload decoded to text."""
    messages = message_layout(records).withColumn("text", message_text(F.col("data"), text_mode))
    return score_text(messages, lexicon).withColumn("inference_ms", F.lit(None).cast("bigint"))


def with_arrival_date(scored: DataFrame) -> DataFrame:
    return scored.withColumn("arrival_date", F.to_date("arrival_ts"))


def stored_layout(scored: DataFrame) -> DataFrame:
    """Result rows as they are stored: the payload as received, quotes and escapes kept, with its arrival date."""
    received = scored.withColumn("text", message_text(F.col("data"), "raw"))
    return with_arrival_date(received).select(*SCORED_COLUMNS, "arrival_date")


def start_scoring_stream(
    records: DataFrame,
    lexicon: DataFrame,
    results_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    processing_time: str | None = None,
    spread: int | None = None,
) -> StreamingQuery:
    """Append one scored row per record to ``results_dir``, partitioned by arrival date.

    ``records`` is a streaming read of the message layout. Reusing
    ``checkpoint_dir`` resumes from the last committed offsets. ``spread``
    redistributes each micro-batch over that many tasks before scoring, for
    sources with fewer partitions than there are cores (scoring is CPU-bound).
    """
    if spread:
        records = records.repartition(spread)
    scored = stored_layout(scored_messages(records, lexicon))
    writer = (
        scored.writeStream.format("parquet")
        .outputMode("append")
        .partitionBy("arrival_date")
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "1 second")
    return writer.start(results_dir)


def read_scoring_results(spark: SparkSession, results_dir: str) -> DataFrame:
    """The results folder through its commit log, in the scored layout."""
    return spark.read.schema(RESULT_SCHEMA).parquet(results_dir).select(*SCORED_COLUMNS)


def bounded_intake(records: DataFrame, start_at) -> DataFrame:
    """Records landed at or after ``start_at``: the backlog before it is skipped.

    ``start_at`` is a fixed parameter of the job, so a restart keeps the same
    cut-off and reads everything that landed while it was stopped.
    """
    return records.where(F.col("landed_ts") >= F.lit(start_at).cast("timestamp"))


def label_count_panel(counts: DataFrame, size: int = 5) -> DataFrame:
    """From per-(label, valid) counts: top labels among valid rows, Other, and the total.

    ``total`` (all records, valid arrival or not) is repeated on every row.
    The input is the complete aggregate, at most two rows per label.
    """
    valid = counts.where(F.col("valid")).groupBy("label").agg(F.sum("count").alias("n"))
    ranked = top_with_other(valid, "label", "n", size)
    return ranked.withColumn("total", F.lit(None).cast("bigint")).unionByName(
        counts.agg(F.sum("count").alias("total")).select(
            F.lit(None).cast("string").alias("label"),
            F.lit(None).cast("boolean").alias("is_other"),
            F.lit(None).cast("bigint").alias("n"),
            "total",
        )
    ).withColumn("total", F.max("total").over(Window.partitionBy())).where(F.col("is_other").isNotNull())


def start_live_label_counts(records: DataFrame, lexicon: DataFrame, panel_dir: str, checkpoint_dir: str) -> StreamingQuery:
    """Per-label counts of the scoring stream, state bounded by the labels.

    A complete-mode aggregate holds at most two rows per label; each trigger
    replaces the panel table with its top five, Other and the total.
    """
    panels = VersionWriter(records.sparkSession, panel_dir)
    scored = scored_messages(records, lexicon)
    counts = scored.groupBy(
        "label", F.coalesce(F.col("arrival_ts") >= F.lit(VALID_ARRIVAL).cast("timestamp"), F.lit(False)).alias("valid")
    ).count()

    def publish(batch: DataFrame, batch_id: int) -> None:
        panels.write_table(batch_id, label_count_panel(batch))

    return (
        counts.writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )


def read_panel(spark: SparkSession, panel_dir: str) -> DataFrame:
    """The panel table as the last trigger left it."""
    return spark.read.parquet(latest_version(spark, panel_dir))


def start_topic_sentiment_stream(pages: DataFrame, lexicon: DataFrame, panel_dir: str, checkpoint_dir: str) -> StreamingQuery:
    """Landed search pages to topic label counts in one stream (state: one row per label)."""
    posts = trim_text(original_topic_posts(flatten_search_pages(pages)))
    counts = score_text(posts, lexicon).groupBy("label").agg(F.count(F.lit(1)).alias("n"))
    panels = VersionWriter(pages.sparkSession, panel_dir)

    def publish(batch: DataFrame, batch_id: int) -> None:
        panels.write_table(batch_id, top_with_other(batch, "label", "n", 5))

    return (
        counts.writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )


def start_flatten_stream(pages: DataFrame, target_dir: str, checkpoint_dir: str) -> StreamingQuery:
    """Landed search pages flattened to posts as they arrive; each page read once."""
    return (
        flatten_search_pages(pages)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start(target_dir)
    )


def saved_start_at(spark: SparkSession, checkpoint_dir: str, start_at) -> str:
    """The intake cut-off of a scoring stream, fixed at its first start.

    The first start saves ``start_at`` (default: the current time) beside the
    checkpoint; every restart on that checkpoint reads the saved value back,
    so it neither re-reads the backlog nor skips what landed while stopped.
    """
    path = f"{checkpoint_dir.rstrip('/')}-start-at"
    if not path_exists(spark, path):
        value = F.current_timestamp() if start_at is None else F.lit(start_at).cast("timestamp")
        spark.range(1).select(F.unix_micros(value).alias("micros")).write.parquet(path)
    return spark.read.parquet(path).select(F.timestamp_micros("micros").cast("string").alias("at")).first()["at"]


def days_from(day: str) -> str:
    """A path pattern for dates (YYYY-MM-DD) from ``day`` on."""
    later = [f"{day[:at]}[{int(digit) + 1}-9]*" for at, digit in enumerate(day) if digit.isdigit() and digit != "9"]
    return "{" + ",".join([day, *later]) + "}"


def start_bounded_scoring_stream(
    spark: SparkSession,
    landing_dir: str,
    lexicon: DataFrame,
    results_dir: str,
    checkpoint_dir: str,
    start_at=None,
    max_files_per_trigger: int = 1,
) -> StreamingQuery:
    """The scoring stream over a landing folder, skipping records landed before ``start_at``.

    The folder has one folder ``landed_date=YYYY-MM-DD`` for each day. Those of earlier days are
    not even listed, however much they hold; of the first day, earlier records are filtered out.
    The file source bounds each trigger by files: with landed files of at most ``n`` records,
    ``max_files_per_trigger=k`` reads at most ``k * n`` records per trigger.
    """
    cutoff = saved_start_at(spark, checkpoint_dir, start_at)
    records = (
        spark.readStream.schema(STREAM_MESSAGES)
        .option("maxFilesPerTrigger", str(max_files_per_trigger))
        .option("recursiveFileLookup", "true")
        .parquet(f"{landing_dir}/landed_date={days_from(cutoff[:10])}")
    )
    return start_scoring_stream(bounded_intake(records, cutoff), lexicon, results_dir, checkpoint_dir)
