"""Removing copies: redelivered stream records, retried result writes, refetched posts.

Each dedupe is one shuffle on its key. Keys here are near-unique (a stream
position, a document's content, a post id), so no group grows with a hot
partition key or a bot text: the flood spreads over many positions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, LongType, StructField, StructType

from moodflow.schemas import STREAM_MESSAGES
from moodflow.session import path_exists
from moodflow.sources.versions import write_whole


def dedupe_redelivered_messages(records: DataFrame) -> DataFrame:
    """One record per stream position (shard_id, seq_no): the first one landed.

    Ties on ``landed_ts`` go to the earliest ``arrival_ts``, then the smallest
    payload in byte order, nulls last in both.
    """
    first = Window.partitionBy("shard_id", "seq_no").orderBy(
        F.col("landed_ts").asc(),
        F.col("arrival_ts").asc_nulls_last(),
        F.col("data").asc_nulls_last(),
    )
    return (
        records.withColumn("_n", F.row_number().over(first))
        .where(F.col("_n") == 1)
        .drop("_n")
    )


def start_dedupe_stream(records: DataFrame, target: str, checkpoint_dir: str, horizon_days: int = 3) -> StreamingQuery:
    """Append the first delivery of each stream position to ``target``; see `read_deduped`.

    A trigger compares its records with those kept from the last ``horizon_days`` before them, found by
    their landing day, so it reads a bounded part of the table. Redeliveries are dropped; a copy
    that landed at the same time as the kept one may win by the tie rules and is kept as well.
    """
    spark = records.sparkSession

    def keep_first(batch: DataFrame, batch_id: int) -> None:
        first = dedupe_redelivered_messages(batch)
        earliest = batch.agg(F.min("landed_ts")).first()[0]
        if path_exists(spark, target) and earliest is not None:
            since = F.date_sub(F.to_date(F.lit(earliest)), horizon_days)
            kept = _read_kept(spark, target).where(F.col("landed_date") >= since)
            kept = kept.groupBy("shard_id", "seq_no").agg(F.min("landed_ts").alias("kept_ts"))
            first = first.join(kept, ["shard_id", "seq_no"], "left").where("kept_ts is null or landed_ts <= kept_ts")
        rows = first.select(*STREAM_MESSAGES.fieldNames(), F.to_date("landed_ts").alias("landed_date"))
        write_whole(spark, f"{target}/batch={batch_id}", lambda folder: rows.write.partitionBy("landed_date").parquet(folder))

    return records.writeStream.foreachBatch(keep_first).option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start()


def _read_kept(spark: SparkSession, target: str) -> DataFrame:
    schema = StructType([*STREAM_MESSAGES.fields, StructField("batch", LongType()), StructField("landed_date", DateType())])
    return spark.read.schema(schema).parquet(target)


def read_deduped(spark: SparkSession, target: str) -> DataFrame:
    """What `dedupe_redelivered_messages` gives for all records that a dedupe stream has read.

    Ties across triggers, and redeliveries after the horizon, are settled here.
    """
    return dedupe_redelivered_messages(_read_kept(spark, target).drop("batch", "landed_date"))


def dedupe_result_documents(docs: DataFrame) -> DataFrame:
    """One document per content (index, text, label, timing, arrival), with its copy count.

    Nulls compare equal to nulls; a missing label struct differs from a struct
    of nulls. The smallest doc id names the survivor.
    """
    content = [
        "index_name",
        F.col("data").alias("data"),
        F.col("sentiment").isNull().alias("_no_struct"),
        F.col("sentiment._1").alias("label"),
        F.col("sentiment._2").alias("inference_ms"),
        F.col("approximateArrivalTimestamp").alias("arrival_ms"),
    ]
    return (
        docs.select("doc_id", *content)
        .groupBy("index_name", "data", "_no_struct", "label", "inference_ms", "arrival_ms")
        .agg(F.min("doc_id").alias("doc_id"), F.count(F.lit(1)).alias("copies"))
        .select("doc_id", "index_name", "data", "label", "inference_ms", "arrival_ms", "copies")
    )


def unique_search_posts(posts: DataFrame) -> DataFrame:
    """Each post id once, with the fields of its first fetch and its fetch count.

    The earliest occurrence is the minimum of a struct that leads with the
    fetch time, page id and place, so it is found by a partial (map-side)
    aggregation instead of sorting every occurrence.
    """
    first = F.min(
        F.struct(
            F.col("arrival_ts").alias("ts"),
            F.col("page_id").alias("page_id"),
            F.col("position").alias("position"),
            "text",
            "lang",
            "is_retweet",
            "created_at",
        )
    )
    return (
        posts.where(F.col("post_id").isNotNull())
        .groupBy("post_id")
        .agg(first.alias("_first"), F.count(F.lit(1)).alias("times_fetched"))
        .select(
            "post_id",
            F.col("_first.text").alias("text"),
            F.col("_first.lang").alias("lang"),
            F.col("_first.is_retweet").alias("is_retweet"),
            F.col("_first.created_at").alias("created_at"),
            F.col("_first.ts").alias("first_fetched_ts"),
            "times_fetched",
        )
    )
