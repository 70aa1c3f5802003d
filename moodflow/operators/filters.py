"""Row filters of the search producer and of the dashboard's controls.

Each is a single predicate, so Catalyst pushes what it can into the Parquet
scan (``PushedFilters``) and the rest runs in the same code-generated stage.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Hashtags and mentions the search producer tracks.
TOPIC_TERMS = ("#onArm", "@Arm", "#Arm", "#GenAI")

# A letter, digit or underscore of any script: a topic term must not touch one.
WORD_CHAR = r"[\p{L}\p{N}_]"


def topic_pattern(terms: Sequence[str] = TOPIC_TERMS) -> str:
    """Case-insensitive whole-token match of any term."""
    alternation = "|".join(_escape(t) for t in terms)
    return rf"(?i)(?<!{WORD_CHAR})(?:{alternation})(?!{WORD_CHAR})"


def _escape(term: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() and ch != "_" else ch for ch in term)


def mentions_topic(text: Column, terms: Sequence[str] = TOPIC_TERMS) -> Column:
    """True when the text holds a tracked term as a whole token; null text is false."""
    return F.coalesce(text.rlike(topic_pattern(terms)), F.lit(False))


def filter_topics(posts: DataFrame, terms: Sequence[str] = TOPIC_TERMS) -> DataFrame:
    """Posts that mention a tracked topic; null text is dropped."""
    return posts.where(mentions_topic(F.col("text"), terms))


def not_retweet(flag: Column) -> Column:
    """A missing flag counts as an original post."""
    return ~F.coalesce(flag, F.lit(False))


def drop_retweets(posts: DataFrame) -> DataFrame:
    """Posts whose retweet flag is false or missing."""
    return posts.where(not_retweet(F.col("is_retweet")))


def filter_language(posts: DataFrame, lang: str = "en") -> DataFrame:
    """Posts whose source language tag equals ``lang`` exactly; nothing is detected."""
    return posts.where(F.col("lang") == F.lit(lang))


def original_topic_posts(posts: DataFrame, lang: str = "en") -> DataFrame:
    """The search producer's three checks together: topic, not a retweet, language."""
    return filter_language(drop_retweets(filter_topics(posts)), lang)


def filter_valid_arrival(docs: DataFrame) -> DataFrame:
    """Documents with a known, positive arrival time (epoch milliseconds >= 1)."""
    return docs.where(F.col("arrival_ms") >= 1)


def epoch_ms(value: datetime | str | int | None) -> int | None:
    """Epoch milliseconds of a UTC datetime or ISO string; integers pass through."""
    if value is None or isinstance(value, int):
        return value
    if isinstance(value, str):
        value = datetime.fromisoformat(value)
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    return int(round(value.timestamp() * 1000))


def filter_arrival_range(docs: DataFrame, lo=None, hi=None) -> DataFrame:
    """Documents arriving in ``[lo, hi]`` (both inclusive, either optional)."""
    lo_ms, hi_ms = epoch_ms(lo), epoch_ms(hi)
    cond = F.lit(True)
    if lo_ms is not None:
        cond = cond & (F.col("arrival_ms") >= F.lit(lo_ms))
    if hi_ms is not None:
        cond = cond & (F.col("arrival_ms") <= F.lit(hi_ms))
    return docs.where(cond)


def filter_existing_texts(docs: DataFrame, exclude: bool = False) -> DataFrame:
    """Documents that have a stored text, an empty one too; with ``exclude`` those that have none."""
    return docs.where(F.col("text").isNull() if exclude else F.col("text").isNotNull())


# A selection larger than this is joined without a broadcast hint.
MAX_BROADCAST_SELECTION = 10_000


def filter_selected_texts(
    docs: DataFrame, selected: DataFrame | Sequence[str] | None, exclude: bool = False
) -> DataFrame:
    """Keep (or with ``exclude`` drop) documents whose whole text is a selected value.

    ``selected`` is a list of values or a one-column DataFrame of them. With
    nothing selected every row is kept; null texts survive exclusion.
    """
    if selected is None:
        return docs
    if isinstance(selected, DataFrame):
        values = (
            selected.select(F.col(selected.columns[0]).alias("_sel"))
            .where(F.col("_sel").isNotNull())
            .distinct()
        )
        size = values.limit(MAX_BROADCAST_SELECTION + 1).count()
        if size == 0:
            return docs
        if size <= MAX_BROADCAST_SELECTION:
            values = F.broadcast(values)
        how = "left_anti" if exclude else "left_semi"
        return docs.join(values, docs["text"] == values["_sel"], how)
    values = [v for v in selected if v is not None]
    if not values:
        return docs
    match = F.col("text").isin(values)
    return docs.where(~F.coalesce(match, F.lit(False)) if exclude else match)
