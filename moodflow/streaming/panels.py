"""Dashboard panels that follow a stream of scored messages.

Each trigger works on what is new. The stream's state holds one aggregate for each key
(a text, a label), spread over the executors, and hands on only the keys that a trigger
changed. As counts and latest arrivals never fall, a panel's new leaders are among its old
leaders and the changed keys, so a trigger reads a few rows of the trigger before and no
old results. The changed keys are ranked where the state holds them, so only possible leaders
are sent between executors. Every trigger publishes a whole new version of its panel.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from moodflow.functions.sentiment import LABELS
from moodflow.functions.topk import top_with_other
from moodflow.operators.filters import epoch_ms
from moodflow.plans.panels import MINUTE_MS, recent_messages
from moodflow.sources.versions import VersionWriter, latest_version

RECENT_TEXTS, RECENT_LABELS = 50, 3
TREEMAP_LABELS, TREEMAP_TEXTS = 5, 3

# Rows of the treemap's state: one text of a label, all its texts, all its messages.
TEXT, ALL_TEXTS, MESSAGES = 0, 1, 2


def _start(stream: DataFrame, mode: str, checkpoint_dir: str, publish: Callable[[DataFrame, int], None]) -> StreamingQuery:
    writer = stream.writeStream.outputMode(mode).foreachBatch(publish)
    return writer.option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start()


def _follow_leaders(
    changes: DataFrame, panel_dir: str, checkpoint_dir: str,
    find: Callable[[DataFrame], DataFrame], choose: Callable[[DataFrame], DataFrame], panel: Callable[[DataFrame], DataFrame],
) -> StreamingQuery:
    """Keep the rows that ``choose`` picks from the old leaders and those ``find`` picks from the changed keys; publish their ``panel``.

    An old leader that changed but is not found again has enough found rows ahead of it to lose its place.
    """
    spark = changes.sparkSession
    leaders, panels = VersionWriter(spark, f"{panel_dir}-leaders"), VersionWriter(spark, panel_dir)

    def publish(batch: DataFrame, batch_id: int) -> None:
        before = latest_version(spark, f"{panel_dir}-leaders", below=batch_id)
        found = find(batch)
        known = found.unionByName(spark.read.schema(found.schema).parquet(before)) if before else found
        leaders.write_table(batch_id, choose(known))
        chosen = spark.read.schema(found.schema).parquet(latest_version(spark, f"{panel_dir}-leaders"))
        panels.write_table(batch_id, panel(chosen))

    return _start(changes, "update", checkpoint_dir, publish)


def _rank(*keys: str, by: str) -> Column:
    return F.row_number().over(Window.partitionBy(*keys).orderBy(F.col(by).desc_nulls_last(), "text"))


def latest_changes(changes: DataFrame) -> DataFrame:
    """Changed texts among the latest changed ones of any label, with all their labels. ``changes`` has each text once."""
    pairs = changes.select("text", "labels", F.inline("labels")).withColumn("place", _rank("label", by="arrival_ms"))
    return pairs.where(F.col("place") <= RECENT_TEXTS + 1).select("text", F.inline("labels"))


def _latest_texts(known: DataFrame) -> DataFrame:
    """Texts among the latest of any label, with all their labels.

    One text more than the panel lists tells whether others are left. The latest texts of all
    are among the latest of their labels.
    """
    pairs = known.groupBy("text", "label").agg(F.max("arrival_ms").alias("arrival_ms"))
    placed = pairs.withColumn("place", _rank("label", by="arrival_ms"))
    labels = F.collect_list(F.struct("label", "arrival_ms")).alias("labels")
    texts = placed.groupBy("text").agg(F.min("place").alias("place"), labels)
    return texts.where(F.col("place") <= RECENT_TEXTS + 1).select("text", F.inline("labels"))


def start_recent_messages(scored: DataFrame, panel_dir: str, checkpoint_dir: str) -> StreamingQuery:
    """Follow the most recent texts with their labels. ``scored`` has text, label and arrival_ms."""
    of = {label: F.col("label") == label for label in LABELS}
    latest = [F.max(F.when(found, F.col("arrival_ms"))).alias(label) for label, found in of.items()]
    seen = [F.count_if(found).alias(f"n_{label}") for label, found in of.items()]
    texts = scored.where("text is not null").groupBy("text").agg(*latest, *seen)
    labels = [F.when(F.col(f"n_{x}") > 0, F.struct(F.lit(x).alias("label"), F.col(x).alias("arrival_ms"))) for x in LABELS]
    changes = texts.select("text", F.array_compact(F.array(*labels)).alias("labels"))
    panel = lambda leaders: recent_messages(leaders, RECENT_TEXTS, RECENT_LABELS)
    return _follow_leaders(changes, panel_dir, checkpoint_dir, latest_changes, _latest_texts, panel)


def largest_changes(changes: DataFrame) -> DataFrame:
    """The largest rows of each label and level. ``changes`` has each text of a label once."""
    placed = changes.withColumn("place", _rank("label", "level", by="n"))
    return placed.where(F.col("place") <= TREEMAP_TEXTS + 1).drop("place")


def _largest_texts(known: DataFrame) -> DataFrame:
    return largest_changes(known.groupBy("label", "level", "text").agg(F.max("n").alias("n")))


def _treemap(leaders: DataFrame) -> DataFrame:
    """The panel from each label's totals and largest texts.

    There are six labels and five have a place, so Other stands for one label at most.
    """
    by_size = Window.partitionBy().orderBy(F.desc("n"), "label")
    labels = leaders.where(F.col("level") == MESSAGES).select("label", (F.row_number().over(by_size) > TREEMAP_LABELS).alias("label_other"))
    texts = leaders.where(F.col("level") == TEXT).withColumn("place", _rank("label", by="n"))
    listed = texts.where(F.col("place") <= TREEMAP_TEXTS)
    more = texts.where(F.col("place") > TREEMAP_TEXTS).select("label")
    whole = leaders.where(F.col("level") == ALL_TEXTS).join(more, "label", "left_semi")
    rest = whole.select("label", "n").unionByName(listed.join(more, "label", "left_semi").select("label", (-F.col("n")).alias("n")))
    rest = rest.groupBy("label").agg(F.sum("n").alias("n")).select("label", F.lit(None).cast("string").alias("text"), F.lit(True).alias("text_other"), "n")
    rows = listed.select("label", "text", F.lit(False).alias("text_other"), "n").unionByName(rest).join(labels, "label")
    return rows.select(
        F.when(~F.col("label_other"), F.col("label")).alias("label"), "label_other", "text", "text_other", "n",
        (F.col("n") / F.sum("n").over(Window.partitionBy())).alias("share"),
    )


def start_treemap(scored: DataFrame, panel_dir: str, checkpoint_dir: str) -> StreamingQuery:
    """Follow the largest texts of each label. ``scored`` has text, label and arrival_ms."""
    level = lambda number, text: F.struct(F.lit(number).alias("level"), text.alias("text"))
    has_text, no_text = F.col("text").isNotNull(), F.lit(None).cast("string")
    levels = F.array(F.when(has_text, level(TEXT, F.col("text"))), F.when(has_text, level(ALL_TEXTS, no_text)), level(MESSAGES, no_text))
    rows = scored.select("label", "arrival_ms", F.inline(F.array_compact(levels)))
    changes = rows.groupBy("label", "level", "text").agg(F.count("arrival_ms").alias("n"))
    return _follow_leaders(changes, panel_dir, checkpoint_dir, largest_changes, _largest_texts, _treemap)


def start_sentiment_rate(scored: DataFrame, panel_dir: str, checkpoint_dir: str, start: str, end: str, size: int = 5) -> StreamingQuery:
    """Follow the label counts per minute of ``[start, end)``, however late a message lands."""
    lo, hi = epoch_ms(start), epoch_ms(end)
    inside = scored.where((F.col("arrival_ms") >= max(lo, 1)) & (F.col("arrival_ms") < hi))
    counts = inside.groupBy("label").agg(F.count("*").alias("n"))
    panels = VersionWriter(scored.sparkSession, panel_dir)

    def publish(batch: DataFrame, batch_id: int) -> None:
        ranked = top_with_other(batch, "label", "n", size)
        panels.write_table(batch_id, ranked.select("label", "is_other", (F.col("n") * MINUTE_MS / (hi - lo)).alias("per_minute")))

    return _start(counts, "complete", checkpoint_dir, publish)
