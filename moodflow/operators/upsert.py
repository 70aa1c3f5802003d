"""Merging scored records into a results table keyed by stream position.

A merge scores the batch and appends it as new versions of its keys
(``shard_id``, ``seq_no``), so it costs as much as the batch, however large the
table is. Reading picks one version per key. The winner rule is a total order
on the row's own fields, so merging a batch twice, or retrying a failed merge,
gives the same table. ``compact_scored_table`` writes a table without its
outdated versions when they have piled up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodflow.operators.payloads import message_text
from moodflow.operators.scoring import score_text

KEY = ("shard_id", "seq_no")
TABLE_COLUMNS = ("shard_id", "seq_no", "arrival_ts", "text", "score", "label", "last_landed_ts")


def _winners(versions: DataFrame) -> DataFrame:
    """One row per key: latest landing, then smallest payload, then earliest arrival (nulls last)."""
    order = Window.partitionBy(*KEY).orderBy(
        F.col("last_landed_ts").desc(),
        F.col("data").asc_nulls_last(),
        F.col("arrival_ts").asc_nulls_last(),
    )
    return versions.withColumn("_n", F.row_number().over(order)).where(F.col("_n") == 1).drop("_n")


def merge_scored_records(batch: DataFrame, table_dir: str, lexicon: DataFrame) -> None:
    """Merge a batch of stream records (message layout plus ``landed_ts``) into ``table_dir``."""
    incoming = batch.select(*KEY, "arrival_ts", "data", F.col("landed_ts").alias("last_landed_ts"))
    scored = score_text(incoming.withColumn("text", message_text(F.col("data"), "json")), lexicon)
    scored.select(*TABLE_COLUMNS, "data").write.mode("append").parquet(table_dir)


def read_scored_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The keyed results table: the current version of each key."""
    return _winners(spark.read.parquet(table_dir)).select(*TABLE_COLUMNS)


def compact_scored_table(spark: SparkSession, table_dir: str, target_dir: str) -> None:
    """Write the current versions to a new folder, which then takes the place of ``table_dir``.

    Stop merging first: versions that arrive meanwhile are not copied.
    """
    _winners(spark.read.parquet(table_dir)).write.parquet(target_dir)


def start_upsert_stream(records: DataFrame, lexicon: DataFrame, table_dir: str, checkpoint_dir: str, available_now: bool = True):
    """Merge each micro-batch of the record stream into the keyed table."""

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_scored_records(batch, table_dir, lexicon)

    writer = records.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()
