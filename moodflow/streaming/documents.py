"""From posts to the message stream and from the stream to the documents that the dashboard reads."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from moodflow.operators import payloads, timing
from moodflow.operators.sampling import dense_index
from moodflow.schemas import RESULT_DOCUMENT, STREAM_MESSAGES
from moodflow.session import path_exists
from moodflow.sources.versions import version_path, write_whole

LOG = logging.getLogger(__name__)

# Positions of one published batch; the batch number is above them.
_POSITION_BITS = 32


def to_result_documents(scored: DataFrame) -> DataFrame:
    """The result-document layout: stored text, (label, timing) struct, arrival in epoch ms."""
    return scored.select(
        "data",
        F.struct(F.col("label").alias("_1"), F.col("inference_ms").alias("_2")).alias("sentiment"),
        F.unix_millis("arrival_ts").alias("approximateArrivalTimestamp"),
    )


def start_document_stream(
    messages: DataFrame, model: tuple[str, Callable[[], object]], target: str, checkpoint_dir: str,
    fmt: str = "parquet", options: dict | None = None, processing_time: str | None = None,
) -> StreamingQuery:
    """Score a stream and append one result document for each message to the index ``target``.

    ``messages`` is a streaming read in the message layout; where it starts and how much it reads at
    once are options of that read. ``model`` is a key and a loader as for `score_with_timing`, which measures the
    inference time. A restart on the same checkpoint neither loses nor repeats a document with a
    file sink. Without ``processing_time`` the stream ends when it has caught up.
    """
    texts = messages.withColumn("text", payloads.message_text(F.col("data"), "json"))
    scored = timing.score_with_timing(texts, *model)
    documents = to_result_documents(scored.withColumn("data", payloads.message_text(F.col("data"), "raw")))
    writer = documents.writeStream.format(fmt).options(**(options or {})).outputMode("append")
    writer = writer.option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)
    return writer.start(target)


def read_documents(spark: SparkSession, target: str, fmt: str = "parquet") -> DataFrame:
    """One index that a document stream wrote, in the layout the panels use."""
    documents = spark.read.format(fmt).schema(RESULT_DOCUMENT).load(target)
    return documents.select(
        F.col("data").alias("text"), F.col("sentiment._1").alias("label"), F.col("sentiment._2").alias("inference_ms"),
        F.col("approximateArrivalTimestamp").alias("arrival_ms"),
    )


def publish_posts(posts: DataFrame, location: str, seed: str, number: int) -> int:
    """Append posts to the message stream at ``location`` as batch ``number``; returns how many.

    Positions rise with arrival, then page and place, and continue from batch to batch. A batch
    that is there already is not published again and counts 0.
    """
    published = Observation("published")
    keyed = payloads.assign_partition_keys(payloads.encode_payloads(payloads.trim_text(posts)), "post_id", seed)
    ordered = dense_index(keyed.withColumn("_order", F.struct("arrival_ts", "page_id", "position")), "_order")
    messages = ordered.select(
        (F.lit(number << _POSITION_BITS) + F.col("idx")).alias("seq_no"),
        F.format_string("shardId-%012d", "shard").alias("shard_id"),
        "partition_key", "data", "arrival_ts", F.current_timestamp().alias("landed_ts"),
    )
    counted = messages.observe(published, F.count("*").alias("n"))
    spark, folder = posts.sparkSession, version_path(location, number)
    if path_exists(spark, folder):
        return 0
    write_whole(spark, folder, lambda hidden: counted.write.parquet(hidden))
    return published.get["n"]


def start_publishing(posts: DataFrame, location: str, checkpoint_dir: str, seed: str) -> StreamingQuery:
    """Publish a stream of posts to the message stream at ``location``, and log how many were accepted."""

    def publish(batch: DataFrame, batch_id: int) -> None:
        LOG.info("batch %d: %d posts accepted and published", batch_id, publish_posts(batch, location, seed, batch_id))

    return posts.writeStream.foreachBatch(publish).option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start()


def read_published(spark: SparkSession, location: str) -> DataFrame:
    """The published messages as a stream; batches that are still being written are not listed."""
    return spark.readStream.schema(STREAM_MESSAGES).option("recursiveFileLookup", "true").parquet(location)
