"""Warnings of hours whose messages are clearly more negative than the day before.

A trigger finds the stream positions whose counted record it adds or replaces, and
turns these changes into differences of the hourly counts. It therefore reads the
new records, earlier records of the same range of positions, and one row an hour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType, IntegerType, StructField, StructType

from moodflow.functions.sentiment import NEGATIVE, VERY_NEGATIVE
from moodflow.schemas import STREAM_MESSAGES
from moodflow.session import path_exists
from moodflow.sources.versions import VersionWriter, latest_version, version_path, write_whole

HOUR = 3600
COUNTS = "hour timestamp, n bigint, n_negative bigint"
# Of the deliveries of one position the smallest in this order of fields counts.
DELIVERY = StructType(
    [
        STREAM_MESSAGES["landed_ts"],
        StructField("no_arrival", BooleanType()),
        STREAM_MESSAGES["arrival_ts"],
        StructField("no_data", BooleanType()),
        STREAM_MESSAGES["data"],
        StructField("negative", IntegerType()),
    ]
)
CHANGES = StructType(
    [STREAM_MESSAGES["shard_id"], STREAM_MESSAGES["seq_no"], StructField("old", DELIVERY), StructField("new", DELIVERY)]
)


def _changes(spark: SparkSession, batch: DataFrame, history: str) -> DataFrame:
    """Positions whose counted delivery a batch adds or replaces, with the old and the new one."""
    delivery = F.struct(
        "landed_ts", F.col("arrival_ts").isNull().alias("no_arrival"), "arrival_ts", F.col("data").isNull().alias("no_data"),
        "data", F.col("label").isin(NEGATIVE, VERY_NEGATIVE).cast("int").alias("negative"),
    )
    none = F.lit(None).cast(DELIVERY)
    rows = batch.select("shard_id", "seq_no", none.alias("old"), delivery.alias("new"))
    if path_exists(spark, history):
        # Positions rise with time, so this range skips the files of older batches.
        first, last = batch.agg(F.min("seq_no"), F.max("seq_no")).first()
        known = spark.read.schema(CHANGES).option("recursiveFileLookup", "true").parquet(history)
        known = known.where(F.col("seq_no").between(first, last))
        rows = rows.unionByName(known.select("shard_id", "seq_no", F.col("new").alias("old"), none.alias("new")))
    best = rows.groupBy("shard_id", "seq_no").agg(F.min("old").alias("old"), F.min("new").alias("new"))
    return best.where("new is not null and (old is null or new < old)").select(*CHANGES.fieldNames())


def _differences(changes: DataFrame) -> DataFrame:
    """Hourly counts to add: new deliveries, and replaced ones with a minus. Only valid arrivals count."""

    def row(name: str, sign: int):
        valid = F.unix_millis(f"{name}.arrival_ts") >= 1
        hour = F.date_trunc("hour", f"{name}.arrival_ts")
        n, n_negative = F.lit(sign).cast("bigint"), (F.col(f"{name}.negative") * sign).cast("bigint")
        return F.when(valid, F.struct(hour.alias("hour"), n.alias("n"), n_negative.alias("n_negative")))

    return changes.select(F.inline(F.array_compact(F.array(row("new", 1), row("old", -1)))))


def hourly_alerts(counts: DataFrame) -> DataFrame:
    """Compare each hour with the 24 hours before it.

    ``counts`` has one row an hour: hour, n, n_negative. An hour raises an alert when its share of
    negative messages exceeds that of the day before by more than two standard errors.
    """
    day = Window.partitionBy().orderBy(F.unix_seconds("hour")).rangeBetween(-24 * HOUR, -1)
    before = lambda name: F.coalesce(F.sum(name).over(day), F.lit(0))
    rows = counts.select("hour", "n", "n_negative", before("n").alias("before_n"), before("n_negative").alias("before_negative"))
    # Both sides times n * before_n and squared, in whole numbers.
    n, k, m, j = (F.col(name).cast("decimal(19,0)") for name in ("n", "n_negative", "before_n", "before_negative"))
    excess = (k * m - j * n).cast("decimal(19,0)")
    spread = 4 * (n * j).cast("decimal(19,0)") * (m - j).cast("decimal(18,0)")
    return rows.withColumn("alert", (excess > 0) & (excess * excess > spread))


def start_mood_alerts(scored: DataFrame, panel_dir: str, checkpoint_dir: str) -> StreamingQuery:
    """Publish `hourly_alerts` of all records so far with every trigger, late ones and redeliveries included.

    ``scored`` is a stream of records (message layout plus ``landed_ts``) with their label. Each position counts once, by
    the same delivery as in `dedupe_redelivered_messages`; earlier hours are corrected when records land late.
    """
    spark = scored.sparkSession
    history = f"{panel_dir}-positions"
    counts, panels = VersionWriter(spark, f"{panel_dir}-hours"), VersionWriter(spark, panel_dir)

    def publish(batch: DataFrame, batch_id: int) -> None:
        changed = version_path(history, batch_id)
        if not path_exists(spark, changed):
            changes = _changes(spark, batch, history)
            write_whole(spark, changed, lambda folder: changes.write.parquet(folder))
        hours = _differences(spark.read.schema(CHANGES).parquet(changed))
        before = latest_version(spark, f"{panel_dir}-hours", below=batch_id)
        if before:
            hours = hours.unionByName(spark.read.schema(COUNTS).parquet(before))
        sums = hours.groupBy("hour").agg(F.sum("n").alias("n"), F.sum("n_negative").alias("n_negative")).where("n > 0")
        counts.write_table(batch_id, sums)
        panels.write_table(batch_id, hourly_alerts(spark.read.schema(COUNTS).parquet(version_path(f"{panel_dir}-hours", batch_id))))

    return scored.writeStream.foreachBatch(publish).option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start()
