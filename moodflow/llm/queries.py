"""Jobs over a folder of tables: each applies one operator to its whole table.

Every job takes a session and the folder that holds the tables as Parquet
(``documents``, ``pages``, ``benchmark``, ``labels``).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodflow.llm import (
    byte_network,
    byte_pairs,
    decontamination,
    hilbert_shards,
    language_id,
    licenses,
    near_duplicates,
    quality_rules,
    secrets,
    source_divergence,
    url_rules,
    whitening,
)
from moodflow.session import prepare

#: Verdict, host and path prefix.
URL_RULES = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
]
N_SHARDS = 40
KEPT_SCORE = 0.3
VOCABULARY = "byte_bpe_50k.tiktoken"


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    prepare(spark)
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def _joined(values: Column) -> Column:
    return F.sha2(F.array_join(values, ","), 256)


def page_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which crawled pages the URL rules allow or block, and by which rule."""
    return url_rules.judge_urls(_table(spark, base_dir, "pages"), url_rules.rule_table(spark, URL_RULES), "page_id")


def _held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """A quality probability for every document, from a network trained on four fifths of the labels."""
    documents = _table(spark, base_dir, "documents").select("doc_id", "text")
    labels = _table(spark, base_dir, "labels").where(~_held_out()).select("doc_id", F.col("quality").alias("label"))
    sample = labels.dropna().orderBy(F.xxhash64("doc_id")).limit(byte_network.MAX_TRAINING_ROWS)
    network = byte_network.train_quality_network(documents.join(F.broadcast(sample), "doc_id"))
    scored = documents.withColumn("score", byte_network.network_score(F.col("text"), network))
    good = (F.col("score") >= KEPT_SCORE).cast("int")
    return scored.select("doc_id", _held_out().alias("held_out"), "score", good.alias("predicted"))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts and verdict of the line-first quality rules for every document."""
    report = quality_rules.quality_report(F.col("text")).alias("report")
    judged = _table(spark, base_dir, "documents").select("doc_id", report)
    return judged.select("doc_id", "report.*").drop("clean_text")


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents in 40 shards that a filter on language, source or length can skip."""
    text = F.coalesce("text", F.lit(""))
    rows = _table(spark, base_dir, "documents").select(
        "doc_id", "lang", "source",
        (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
    )
    placed = hilbert_shards.assign_shards(rows, ["lang", "source", "size"], ["doc_id", "text_crc32"], N_SHARDS)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "curve",
    )


def benchmark_contamination(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of every document is benchmark text, and of which items."""
    documents = _table(spark, base_dir, "documents").select("doc_id", "text")
    found = decontamination.find_passages(documents, _table(spark, base_dir, "benchmark"))
    return found.select(
        "doc_id", "hits.n_words", "hits.n_hit", F.size("hits.items").cast("long").alias("n_items"),
        _joined(F.col("hits.items")).alias("items_sha256"), (F.col("hits.n_hit") > 0).alias("contaminated"),
        "hits.spans",
    )


def document_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token counts of all documents, with digests of the ids and of the text decoded from them."""
    documents = _table(spark, base_dir, "documents")
    return token_digests(documents, f"{os.environ['TOKENIZER_DIR']}/{VOCABULARY}")


def token_digests(documents: DataFrame, vocabulary: str) -> DataFrame:
    """Encode texts with a vocabulary file, decode the ids, and return counts and digests by doc_id."""
    ranks = byte_pairs.share_ranks(documents.sparkSession, vocabulary)
    coded = documents.select("doc_id", byte_pairs.round_trip(F.col("text"), ranks).alias("x"))
    return coded.select("doc_id", "x.*").select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("bytes", 256).alias("decoded_sha256"),
    )


def encode_documents(documents: DataFrame, vocabulary: str) -> DataFrame:
    """Token ids of texts by doc_id, and whether they decode to the text again."""
    ranks = byte_pairs.share_ranks(documents.sparkSession, vocabulary)
    coded = documents.select("doc_id", "text", byte_pairs.round_trip(F.col("text"), ranks).alias("x"))
    same = F.col("x.bytes") == F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    return coded.select("doc_id", F.size("x.ids").cast("long").alias("n_tokens"), "x.ids", same.alias("exact"))


def document_licenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """The licenses stated in each document."""
    return licenses.find_licenses(_table(spark, base_dir, "documents"), licenses.notice_table(spark))


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets of every document: counts by kind, spans, and which of them look live.

    A source owns its documents.
    """
    documents = _table(spark, base_dir, "documents")
    found = secrets.find_secrets(documents)
    rows = documents.select("doc_id", secrets.text_key(F.col("text")).alias("key")).join(found, "key", "left")
    base = [kind for kind, *_ in secrets.ALWAYS_REPORTED]

    def listed(chosen: Column) -> Column:
        return F.array_join(F.transform(chosen, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def kinds(*names: str) -> Column:
        return F.filter("spans", lambda s: s["kind"].isin(*names))

    def text(chosen: Column) -> Column:
        return F.coalesce(listed(chosen), F.lit(""))

    counts = [F.coalesce(F.size(kinds(kind)), F.lit(0)).cast("long").alias(f"n_{kind}") for kind in base]
    return rows.select(
        "doc_id", *counts, F.sha2(text(kinds(*base)), 256).alias("base_sha256"), text(F.col("spans")).alias("spans"),
        text(F.filter("spans", lambda s: s["live"])).alias("live_spans"),
    )


def duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents, at a shingle similarity of 0.85."""
    return near_duplicates.group_near_duplicates(_table(spark, base_dir, "documents"), percent=85)


def source_differences(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far the sources of each language differ in their words, and by which words."""
    return source_divergence.source_divergence(_table(spark, base_dir, "documents"))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every document, predicted by a model of four fifths of them."""
    documents = _table(spark, base_dir, "documents").select("doc_id", "text", "lang")
    model = spark.sparkContext.broadcast(language_id.train_language_model(documents.where(~_held_out())))
    found = documents.select("doc_id", language_id.predict_language(F.col("text"), model).alias("found"))
    return found.select("doc_id", _held_out().alias("held_out"), F.col("found.lang").alias("lang_pred"), "found.score")


def whitened_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every embedding on the first 32 principal components, scaled to equal variance."""
    found = whitening.whiten_embeddings(_table(spark, base_dir, "embeddings"))
    return found.withColumn("deviation", F.col("deviation").cast("long"))
