"""Mood on the tracked topics over time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodflow.operators.dedupe import unique_search_posts
from moodflow.operators.filters import TOPIC_TERMS, mentions_topic, original_topic_posts
from moodflow.operators.payloads import trim_text
from moodflow.operators.scoring import score_text


def topic_sentiment_by_day(posts: DataFrame, lexicon: DataFrame, terms: Sequence[str] = TOPIC_TERMS) -> DataFrame:
    """Labels of original English posts per topic and day of posting: topic, day, label, n, share.

    A post counts once, however often it was fetched, under each topic that it mentions. Shares
    are of the posts of that topic and day.
    """
    scored = score_text(trim_text(original_topic_posts(unique_search_posts(posts))), lexicon)
    topics = F.array_compact(F.array(*[F.when(mentions_topic(F.col("text"), [term]), F.lit(term.lower())) for term in terms]))
    counts = (
        scored.select(F.explode(topics).alias("topic"), F.to_date("created_at").alias("day"), "label")
        .groupBy("topic", "day", "label")
        .agg(F.count("*").alias("n"))
    )
    return counts.withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy("topic", "day")))
