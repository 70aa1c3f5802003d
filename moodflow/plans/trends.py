"""What changes from day to day: tags, moods, labels and what the search quota brings in.

Each job counts by day first and compares days on those counts, so that its second
half works on as many rows as there are days and words, labels or tags.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodflow.functions import sentiment as S
from moodflow.operators.dedupe import unique_search_posts
from moodflow.operators.filters import drop_retweets, filter_language, filter_valid_arrival, mentions_topic, not_retweet
from moodflow.operators.scoring import lexicon_map
from moodflow.sources.tables import flatten_search_pages


def rising_hashtags(posts: DataFrame, size: int = 10, days_before: int = 7, lang: str = "en") -> DataFrame:
    """The tags of each day that rise most over their daily mean of the days before.

    Tags are hashtags and mentions in any case. Each original post counts once for each of its
    tags on the day it was written, however often it was fetched. Days without a tag count 0.
    Returns day, rank, tag, n (posts of the day) and before_n (posts of the days before).
    """
    unique = filter_language(drop_retweets(unique_search_posts(posts)), lang).where("created_at is not null")
    split = unique.select(F.to_date("created_at").alias("day"), S.sentence_texts(F.col("text")).alias("sentences"))
    tokens = split.select("day", F.explode(F.array_distinct(F.flatten(F.transform("sentences", S.sentence_tokens)))).alias("tag"))
    daily = tokens.where(F.col("tag").rlike("^[#@]")).groupBy("day", "tag").agg(F.count("*").alias("n"))
    before = Window.partitionBy("tag").orderBy(F.unix_date("day")).rangeBetween(-days_before, -1)
    compared = daily.withColumn("before_n", F.coalesce(F.sum("n").over(before), F.lit(0)))
    # The rise times the number of days, a whole number.
    rise = F.col("n") * days_before - F.col("before_n")
    place = F.row_number().over(Window.partitionBy("day").orderBy(rise.desc(), "tag"))
    return compared.withColumn("rank", place).where(F.col("rank") <= size).select("day", "rank", "tag", "n", "before_n")


def explain_mood_changes(messages: DataFrame, lexicon: DataFrame) -> DataFrame:
    """How much each opinion word moved the mood from one day with messages to the next.

    ``messages`` has day and text. A day's mood is the sum of the weights of its opinion words
    over the number of its messages; a word's contribution is its part of the change, and the
    contributions of a day add up to mood_change. The first day has nothing to compare with.
    """
    lex = lexicon_map(lexicon)
    # A row without a word stands for the message itself.
    parts = F.concat(F.array(F.lit(None).cast("string")), S.sentence_texts(F.col("text")))
    tokens = messages.select("day", F.explode(parts).alias("sentence")).select(
        "day", F.col("sentence").isNull().alias("is_message"), S.sentence_tokens(F.col("sentence")).alias("tokens")
    )
    message = F.array(F.struct(F.lit(None).cast("string").alias("word"), F.lit(1).alias("weight")))
    found = tokens.select("day", F.inline(F.when(F.col("is_message"), message).otherwise(S.opinion_words(F.col("tokens"), lex))))
    sums = found.groupBy("day", "word").agg(F.sum("weight").alias("total")).checkpoint()

    # One row for each day; words are at most those of the lexicon on each day.
    order = Window.partitionBy().orderBy("day")
    days = sums.where("word is null").select("day", F.col("total").alias("n"))
    days = days.select("day", "n", F.lag("n").over(order).alias("before_n"), F.lead("day").over(order).alias("next_day"))
    words = sums.where("word is not null").join(days.select("day", "next_day"), "day")
    none = F.lit(0).cast("bigint")
    own = F.struct("day", "word", F.col("total").alias("weight_sum"), none.alias("before_sum"))
    later = F.struct(F.col("next_day").alias("day"), "word", none.alias("weight_sum"), F.col("total").alias("before_sum"))
    both = words.select(F.inline(F.array(own, later))).groupBy("day", "word")
    compared = both.agg(F.sum("weight_sum").alias("weight_sum"), F.sum("before_sum").alias("before_sum"))
    of_day = Window.partitionBy("day")

    def change(now, before):
        return now / F.col("n") - before / F.col("before_n")

    return compared.join(days.where("before_n is not null"), "day").select(
        "day", "word", "weight_sum", "before_sum",
        change(F.col("weight_sum"), F.col("before_sum")).alias("contribution"),
        change(F.sum("weight_sum").over(of_day), F.sum("before_sum").over(of_day)).alias("mood_change"),
    )


def label_drift_by_day(scored: DataFrame, docs: DataFrame) -> DataFrame:
    """Labels of the stream beside stored labels, per day, as counts and shares of each side's day.

    ``scored`` has landed_ts and label; stored documents count under the day of their arrival. A share is
    0 when only the label is missing that day and null when the side has nothing at all.
    """
    none = F.lit(0).cast("bigint")
    stream = scored.groupBy(F.to_date("landed_ts").alias("day"), "label").agg(F.count("*").alias("stream_n"))
    arrived = filter_valid_arrival(docs).where("label is not null")
    stored = arrived.groupBy(F.to_date(F.timestamp_millis("arrival_ms")).alias("day"), "label").agg(F.count("*").alias("stored_n"))
    both = stream.withColumn("stored_n", none).unionByName(stored.withColumn("stream_n", none))
    sums = both.groupBy("day", "label").agg(F.sum("stream_n").alias("stream_n"), F.sum("stored_n").alias("stored_n"))
    of_day = Window.partitionBy("day")
    shares = [F.try_divide(F.col(f"{side}_n"), F.sum(f"{side}_n").over(of_day)).alias(f"{side}_share") for side in ("stream", "stored")]
    return sums.select("day", "label", "stream_n", "stored_n", *shares)


def crawl_usage_report(pages: DataFrame, lang: str = "en") -> DataFrame:
    """What the search requests of each day brought: pages, failures, posts, new posts and accepted posts.

    A post is new on the day that first fetched its id. Posts without an id are never new.
    """
    fetched = F.to_date("fetched_ts").alias("day")
    requests = pages.groupBy(fetched).agg(F.count("*").alias("n_pages"), (F.count("*") - F.count_if(F.col("http_status") == 200)).alias("n_failed"))
    posts = flatten_search_pages(pages.where(F.col("http_status") == 200))
    accepted = mentions_topic(F.col("text")) & not_retweet(F.col("is_retweet")) & (F.col("lang") == lang)
    read = posts.groupBy(F.to_date("arrival_ts").alias("day")).agg(F.count("*").alias("n_posts"), F.count_if(accepted).alias("n_accepted"))
    first = posts.where("post_id is not null").groupBy("post_id").agg(F.min("arrival_ts").alias("first_ts"))
    new = first.groupBy(F.to_date("first_ts").alias("day")).agg(F.count("*").alias("n_new"))
    counts = requests.join(read, "day", "left").join(new, "day", "left").fillna(0, ["n_posts", "n_new", "n_accepted"])
    return counts.select("day", "n_pages", "n_failed", "n_posts", "n_new", "n_accepted")
