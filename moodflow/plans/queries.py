"""Named jobs over a folder of landed tables, each ``(spark, base_dir) -> DataFrame``.

``base_dir`` holds ``stream_messages``, ``search_pages``, ``corpus_lines``,
``sentiment_docs`` and ``lexicon`` as Parquet. Jobs that write (results,
checkpoints, models) write under the session's shared checkpoint folder and
return what they wrote, read back through Spark.
"""

from __future__ import annotations

import hashlib
import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from moodflow.operators import crawl, dedupe, learned, learned_lexicon, payloads, relabel, sampling, scoring, search, timing, upsert
from moodflow.operators import filters as FL
from moodflow.plans import evaluation, topics, trends
from moodflow.plans import monitoring as M
from moodflow.plans import panels as P
from moodflow.plans import refresh as R
from moodflow.session import new_work_dir, path_exists, path_stamp, shared_root
from moodflow.sources import tables as TB
from moodflow.streaming import documents as D
from moodflow.streaming import jobs as J

LOG = logging.getLogger(__name__)

# The dashboard's saved controls.
SLIDER_LO = "2026-09-08T00:00:00"
SLIDER_HI = "2026-09-14T23:59:59.999"
RATE_START = "2026-09-15T00:00:00"
RATE_END = "2026-09-16T00:00:00"
TEXT_PREFIX = '"Just'
PINNED_SELECTION = '"It ships today."'

# Producer settings.
SEARCH_SEED = "search"
REPLAY_SEED = "replay"
SAMPLE_DRAWS = 10_000
SEARCH_LANG = "en"

# What people typed into the dashboard's search box.
SAVED_SEARCHES = ("slow battery", "#GenAI inference", "TRÈS rapide")


# Inputs -----------------------------------------------------------------


def _lexicon(spark: SparkSession, base_dir: str) -> DataFrame:
    return TB.read_table(spark, base_dir, "lexicon")


def _records(spark: SparkSession, base_dir: str) -> DataFrame:
    return TB.read_table(spark, base_dir, "stream_messages")


def _posts(spark: SparkSession, base_dir: str) -> DataFrame:
    return TB.flatten_search_pages(TB.read_table(spark, base_dir, "search_pages"))


def _docs(spark: SparkSession, base_dir: str) -> DataFrame:
    return TB.read_result_indices(TB.read_table(spark, base_dir, "sentiment_docs"))


def _corpus(spark: SparkSession, base_dir: str) -> DataFrame:
    return TB.read_text_corpus(TB.read_table(spark, base_dir, "corpus_lines"))


def _scored(spark: SparkSession, base_dir: str, mode: str = "json") -> DataFrame:
    return J.scored_messages(_records(spark, base_dir), _lexicon(spark, base_dir), mode)


# Sources ----------------------------------------------------------------


def read_message_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    return TB.message_layout(_records(spark, base_dir))


def read_text_corpus(spark: SparkSession, base_dir: str) -> DataFrame:
    return _corpus(spark, base_dir)


def flatten_search_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    return _posts(spark, base_dir)


def read_result_indices(spark: SparkSession, base_dir: str) -> DataFrame:
    return _docs(spark, base_dir)


# Producer side ----------------------------------------------------------


def filter_topics(spark: SparkSession, base_dir: str) -> DataFrame:
    return FL.filter_topics(_posts(spark, base_dir))


def drop_retweets(spark: SparkSession, base_dir: str) -> DataFrame:
    return FL.drop_retweets(_posts(spark, base_dir))


def filter_language(spark: SparkSession, base_dir: str) -> DataFrame:
    return FL.filter_language(_posts(spark, base_dir), SEARCH_LANG)


def trim_text(spark: SparkSession, base_dir: str) -> DataFrame:
    return payloads.trim_text(_posts(spark, base_dir)).select("page_id", "position", "post_id", "text")


def strip_non_ascii(spark: SparkSession, base_dir: str) -> DataFrame:
    return payloads.strip_non_ascii(_corpus(spark, base_dir)).select("line_id", "text")


def encode_payloads(spark: SparkSession, base_dir: str) -> DataFrame:
    posts = payloads.trim_text(_posts(spark, base_dir)).where(F.col("text").isNotNull())
    return payloads.encode_payloads(posts).select("page_id", "position", "data")


def assign_partition_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    posts = _posts(spark, base_dir).where(F.col("post_id").isNotNull())
    return payloads.assign_partition_keys(posts, "post_id", SEARCH_SEED)


def _accepted_posts(spark: SparkSession, base_dir: str) -> DataFrame:
    pages = TB.read_table(spark, base_dir, "search_pages").where(F.col("http_status") == 200)
    return FL.original_topic_posts(TB.flatten_search_pages(pages), SEARCH_LANG)


def accepted_count(spark: SparkSession, base_dir: str) -> DataFrame:
    return _accepted_posts(spark, base_dir).agg(F.count(F.lit(1)).alias("n"))


def ingest_search_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish accepted posts as keyed JSON messages to a stream folder; count them on the way."""
    posts = payloads.trim_text(_accepted_posts(spark, base_dir))
    messages = payloads.assign_partition_keys(payloads.encode_payloads(posts), "post_id", SEARCH_SEED)
    accepted = Observation("accepted")
    observed = messages.select("page_id", "post_id", "partition_key", "data").observe(accepted, F.count("*").alias("n"))
    target = new_work_dir(spark, "search-messages")
    observed.write.mode("append").parquet(target)
    LOG.info("%d posts accepted and published", accepted.get["n"])
    return spark.read.parquet(target)


def sample_with_replacement(spark: SparkSession, base_dir: str) -> DataFrame:
    return sampling.sample_with_replacement(_corpus(spark, base_dir), SAMPLE_DRAWS, REPLAY_SEED).select(
        "draw", "line_id", "text"
    )


def replay_corpus_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Draw as many lines as the corpus holds, keep ASCII, encode, key and publish."""
    draws = sampling.sample_with_replacement(_corpus(spark, base_dir), None, REPLAY_SEED)
    messages = payloads.assign_partition_keys(
        payloads.encode_payloads(payloads.strip_non_ascii(draws)), "draw", REPLAY_SEED
    ).select("draw", "line_id", "partition_key", "data")
    target = new_work_dir(spark, "replay-messages")
    messages.write.mode("append").parquet(target)
    return spark.read.parquet(target)


# Payload handling -------------------------------------------------------


def decode_payloads(spark: SparkSession, base_dir: str) -> DataFrame:
    return _records(spark, base_dir).select("seq_no", "shard_id", payloads.message_text(F.col("data"), "raw").alias("text"))


def unwrap_text_quotes(spark: SparkSession, base_dir: str) -> DataFrame:
    return _records(spark, base_dir).select("seq_no", "shard_id", payloads.message_text(F.col("data"), "quotes").alias("text"))


def unwrap_text_json(spark: SparkSession, base_dir: str) -> DataFrame:
    return _records(spark, base_dir).select("seq_no", "shard_id", payloads.message_text(F.col("data"), "json").alias("text"))


def quarantine_bad_payloads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the bad records with their reason to a quarantine table and return it."""
    _, bad = payloads.quarantine_bad_payloads(_records(spark, base_dir))
    target = new_work_dir(spark, "quarantine")
    bad.select("seq_no", "shard_id", "landed_ts", "reason").write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def dedupe_redelivered_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    return dedupe.dedupe_redelivered_messages(_records(spark, base_dir))


# Scoring ----------------------------------------------------------------


def split_sentences(spark: SparkSession, base_dir: str) -> DataFrame:
    return scoring.split_sentences(_posts(spark, base_dir))


def explode_sentences(spark: SparkSession, base_dir: str) -> DataFrame:
    return scoring.explode_sentences(_posts(spark, base_dir))


def tokenize_sentences(spark: SparkSession, base_dir: str) -> DataFrame:
    return scoring.tokenize_sentences(_posts(spark, base_dir))


def classify_sentences(spark: SparkSession, base_dir: str) -> DataFrame:
    return scoring.classify_sentences(_posts(spark, base_dir), _lexicon(spark, base_dir))


def weighted_score(spark: SparkSession, base_dir: str) -> DataFrame:
    return scoring.weighted_scores(_posts(spark, base_dir), _lexicon(spark, base_dir))


def label_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    return scoring.label_scores(_posts(spark, base_dir), _lexicon(spark, base_dir))


def score_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    return _scored(spark, base_dir).select("seq_no", "shard_id", "arrival_ts", "text", "score", "label")


def score_with_timing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score with the lexicon plugged in as a per-sentence Python model, timed per message."""
    messages = TB.message_layout(_records(spark, base_dir)).withColumn(
        "text", payloads.message_text(F.col("data"), "json")
    )
    key, loader = timing.lexicon_loader(_lexicon(spark, base_dir))
    return timing.score_with_timing(messages, key, loader).select(*J.SCORED_COLUMNS)


def score_reference_input(spark: SparkSession, base_dir: str) -> DataFrame:
    return _scored(spark, base_dir, "quotes").select("seq_no", "shard_id", "arrival_ts", "text", "score", "label")


def _topic_scored(spark: SparkSession, base_dir: str) -> DataFrame:
    posts = payloads.trim_text(FL.original_topic_posts(_posts(spark, base_dir), SEARCH_LANG))
    return scoring.score_text(posts, _lexicon(spark, base_dir))


def score_search_posts(spark: SparkSession, base_dir: str) -> DataFrame:
    return _topic_scored(spark, base_dir).select("page_id", "position", "post_id", "arrival_ts", "text", "score", "label")


def topic_sentiment_breakdown(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.label_counts(_topic_scored(spark, base_dir))


def score_text_corpus(spark: SparkSession, base_dir: str) -> DataFrame:
    lines = payloads.strip_non_ascii(_corpus(spark, base_dir))
    return scoring.score_text(lines, _lexicon(spark, base_dir)).select(
        "line_id", "file_name", "line_no", "text", "score", "label"
    )


def fresh_sentiment_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    scored = _scored(spark, base_dir).where(F.col("arrival_ts") >= F.lit(J.VALID_ARRIVAL).cast("timestamp"))
    return P.label_counts(scored)


def top_stream_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    texts = _records(spark, base_dir).select(payloads.message_text(F.col("data"), "json").alias("text"))
    return M.top_texts(texts, 20)


def approx_top_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    texts = _records(spark, base_dir).select(payloads.message_text(F.col("data"), "json").alias("text"))
    return M.approx_top_texts(texts, 20)


def label_agreement(spark: SparkSession, base_dir: str) -> DataFrame:
    docs = _docs(spark, base_dir).select(
        F.col("label").alias("stored_label"), F.col("text").alias("raw")
    ).withColumn("text", payloads.T.unwrap_json(F.col("raw")))
    scored = scoring.score_text(docs, _lexicon(spark, base_dir)).withColumnRenamed("label", "new_label")
    return M.label_agreement(scored)


def backfill_score_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score every landed record and (re)write the results partitioned by arrival date."""
    scored = J.stored_layout(_scored(spark, base_dir))
    target = new_work_dir(spark, "backfill")
    write_backfill(scored, target)
    return spark.read.parquet(target).select(
        "seq_no", "shard_id", "arrival_ts", "arrival_date", "text", "score", "label", "inference_ms"
    )


def write_backfill(scored: DataFrame, target: str) -> None:
    """Replace the whole table by a new run, also days that the new run no longer has."""
    writer = scored.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.partitionBy("arrival_date").parquet(target)


def export_result_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scored messages written as result documents into a ``sentiment*`` index folder."""
    scored = _scored(spark, base_dir).withColumn("data", payloads.message_text(F.col("data"), "raw"))
    out = D.to_result_documents(scored)
    root = new_work_dir(spark, "indices")
    out.write.mode("append").parquet(f"{root}/sentiments-export")
    return TB.read_index_folders(spark, root).select("data", "sentiment", "approximateArrivalTimestamp")


# Dashboard ---------------------------------------------------------------


def filter_valid_arrival(spark: SparkSession, base_dir: str) -> DataFrame:
    return FL.filter_valid_arrival(_docs(spark, base_dir))


def filter_arrival_range(spark: SparkSession, base_dir: str) -> DataFrame:
    return FL.filter_arrival_range(_docs(spark, base_dir), SLIDER_LO, SLIDER_HI)


def _selection(docs: DataFrame) -> DataFrame:
    pinned = docs.sparkSession.createDataFrame([(PINNED_SELECTION,)], "text string")
    return P.most_frequent_text(docs).unionByName(pinned)


def filter_selected_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    docs = _docs(spark, base_dir)
    return FL.filter_selected_texts(docs, _selection(docs))


def exclude_selected_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    docs = _docs(spark, base_dir)
    return FL.filter_selected_texts(docs, _selection(docs), exclude=True)


def filter_existing_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    return FL.filter_existing_texts(_docs(spark, base_dir))


def total_records(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.total_records(_docs(spark, base_dir))


def sentiment_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.sentiment_counts(_docs(spark, base_dir))


def sentiment_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.sentiment_rate(_docs(spark, base_dir), RATE_START, RATE_END)


def last_minute_sentiment_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.last_minute_sentiment_rate(_docs(spark, base_dir))


def today_sentiment_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.today_sentiment_rate(_docs(spark, base_dir))


def sentiment_treemap(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.sentiment_treemap(_docs(spark, base_dir))


def approx_sentiment_treemap(spark: SparkSession, base_dir: str) -> DataFrame:
    """The treemap with exact labels and sketched top texts per label."""
    return P.approx_sentiment_treemap(_docs(spark, base_dir))


def arrival_bounds(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.arrival_bounds(_docs(spark, base_dir))


def recent_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.recent_messages(_docs(spark, base_dir))


def text_options(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.text_options(_docs(spark, base_dir), TEXT_PREFIX, SLIDER_LO, SLIDER_HI)


def daily_sentiment_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.daily_sentiment_counts(_docs(spark, base_dir))


def minute_label_series(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.minute_label_series(_docs(spark, base_dir))


def _week(spark: SparkSession, base_dir: str) -> DataFrame:
    return FL.filter_arrival_range(_docs(spark, base_dir), SLIDER_LO, SLIDER_HI)


def controlled_sentiment_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    week = _week(spark, base_dir)
    docs = _docs(spark, base_dir)
    return P.sentiment_counts(FL.filter_selected_texts(week, _selection(docs), exclude=True))


def controlled_recent_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.recent_messages(_week(spark, base_dir))


def controlled_treemap(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.sentiment_treemap(_week(spark, base_dir))


def approx_distinct_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.approx_distinct_texts(_docs(spark, base_dir))


def approx_inference_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.approx_inference_quantiles(_docs(spark, base_dir))


# Result indices and stream health ----------------------------------------


def inference_time_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.inference_time_summary(TB.read_table(spark, base_dir, "sentiment_docs"))


def label_counts_by_index(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.label_counts_by_index(TB.read_table(spark, base_dir, "sentiment_docs"))


def dedupe_result_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the deduplicated documents as a table and return it."""
    deduped = dedupe.dedupe_result_documents(TB.read_table(spark, base_dir, "sentiment_docs"))
    target = new_work_dir(spark, "deduped-documents")
    deduped.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def top_partition_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.top_partition_keys(_records(spark, base_dir))


def shard_balance(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.shard_balance(_records(spark, base_dir))


def unique_search_posts(spark: SparkSession, base_dir: str) -> DataFrame:
    return dedupe.unique_search_posts(_posts(spark, base_dir))


def crawl_chain_positions(spark: SparkSession, base_dir: str) -> DataFrame:
    return crawl.crawl_chain_positions(TB.read_table(spark, base_dir, "search_pages"))


# Learned classifier -------------------------------------------------------


def _docs_tag(spark: SparkSession, base_dir: str) -> str:
    """Names the stored documents as they are now, for what is derived from them and reused."""
    table = TB.table_path(base_dir, "sentiment_docs")
    return hashlib.md5(f"{table} {path_stamp(spark, table)}".encode()).hexdigest()[:12]


def model_dir(spark: SparkSession, base_dir: str) -> str:
    """Where the classifier learned from ``base_dir``'s stored labels is saved; other labels, other folder."""
    return f"{shared_root(spark)}/moodflow/models/message-classifier-{_docs_tag(spark, base_dir)}"


def _labelled_docs(spark: SparkSession, base_dir: str) -> DataFrame:
    docs = _docs(spark, base_dir).where(F.col("label").isNotNull() & F.col("text").isNotNull())
    return docs.select(
        "doc_id",
        F.col("label").alias("stored_label"),
        payloads.T.unwrap_json(F.col("text")).alias("text"),
        learned.holdout_flag(F.col("doc_id")).alias("holdout"),
    )


def lexicon_evidence(spark: SparkSession, base_dir: str) -> DataFrame:
    """How positive the stored documents are that hold each word, beside its lexicon weight."""
    return evaluation.lexicon_evidence(_docs(spark, base_dir), _lexicon(spark, base_dir))


def topic_sentiment_by_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Labels of search posts per tracked topic and day, each post counted once."""
    return topics.topic_sentiment_by_day(_posts(spark, base_dir), _lexicon(spark, base_dir))


def rising_hashtags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hashtags and mentions that rise from day to day, to find terms worth tracking."""
    return trends.rising_hashtags(_posts(spark, base_dir))


def explain_mood_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The opinion words behind each day's change of mood on the message stream."""
    scored = _records(spark, base_dir).where(F.col("arrival_ts") >= F.lit(J.VALID_ARRIVAL).cast("timestamp"))
    messages = scored.select(F.to_date("arrival_ts").alias("day"), payloads.message_text(F.col("data"), "json").alias("text"))
    return trends.explain_mood_changes(messages, _lexicon(spark, base_dir))


def label_drift_by_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Labels that the stream gets today beside the stored ones, per day, to spot a drifting model or feed."""
    texts = _records(spark, base_dir).select("landed_ts", payloads.message_text(F.col("data"), "json").alias("text"))
    return trends.label_drift_by_day(scoring.score_text(texts, _lexicon(spark, base_dir)), _docs(spark, base_dir))


def crawl_usage_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each day's search requests brought."""
    return trends.crawl_usage_report(TB.read_table(spark, base_dir, "search_pages"), SEARCH_LANG)


def quarantine_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bad payloads per landing day and reason, to watch the producers."""
    _, bad = payloads.quarantine_bad_payloads(_records(spark, base_dir))
    return bad.groupBy(F.to_date("landed_ts").alias("day"), "reason").agg(F.count("*").alias("n"))


def search_stored_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored messages that fit the saved searches best. The index is saved and serves later searches."""
    index = f"{shared_root(spark)}/moodflow/search/messages-{_docs_tag(spark, base_dir)}"
    if not path_exists(spark, index):
        search.save_index(_docs(spark, base_dir), index)
    return search.search(spark, index, SAVED_SEARCHES)


def relabel_results(spark: SparkSession, base_dir: str) -> DataFrame:
    """Relabel all stored documents with the lexicon classifier into a new set of indices."""
    target = new_work_dir(spark, "relabelled")
    relabel.relabel_results(_docs(spark, base_dir), _lexicon(spark, base_dir), target)
    return TB.result_documents(relabel.read_relabelled(spark, target)).drop("inference_ms")


# Keyed results and refresh -------------------------------------------------


def upsert_scored_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge the landed records, batch by batch, into a table keyed by stream position."""
    table, checkpoint = new_work_dir(spark, "keyed-results"), new_work_dir(spark, "keyed-results-checkpoint")
    records = TB.stream_table(spark, base_dir, "stream_messages").select(*TB.MESSAGE_COLUMNS, "landed_ts")
    query = upsert.start_upsert_stream(records, _lexicon(spark, base_dir), table, checkpoint)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return upsert.read_scored_table(spark, table)


def dashboard_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """All five panels under the saved controls: the slider week and no text selected."""
    target = new_work_dir(spark, "refresh")
    return R.refresh_panels(_docs(spark, base_dir), target, SLIDER_LO, SLIDER_HI, selected=None)
