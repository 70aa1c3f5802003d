"""Scoring of messages and posts: sentences, tokens, classes, score and label.

The whole chain is one projection over array columns (no UDF, no shuffle, no
state), so the same plan scores a batch table and a stream. The lexicon is a list
of opinion words that people maintain by hand; it does not grow with the
messages, so it is always written into the plan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodflow.functions import sentiment as S
from moodflow.sources.tables import clean_lexicon

def lexicon_map(lexicon: DataFrame) -> S.Lexicon:
    """The cleaned lexicon, mapping each token to its weight."""
    return S.word_weights({r.token: int(r.weight) for r in sorted(clean_lexicon(lexicon).collect())})


def _with_scores(frame: DataFrame, text: Column, lex: S.Lexicon) -> DataFrame:
    """Sentences, then score, then label, each in its own column.

    Each step reads the previous one as a column, so the sentence array is
    built once per row rather than once per place the score is used.
    """
    return (
        frame.withColumn("_sentences", S.classified_sentences(text, lex))
        .withColumn("score", S.score_from_sentences(F.col("_sentences")))
        .withColumn("label", S.label_for_score(F.col("score")))
        .drop("_sentences")
    )


def score_text(frame: DataFrame, lexicon: DataFrame, text: str = "text") -> DataFrame:
    """Add ``score`` (length-weighted mean class, -1.0 without sentences) and ``label``."""
    return _with_scores(frame, F.col(text), lexicon_map(lexicon))


# Per-post views of the same computation, used to inspect and test each step.


def split_sentences(posts: DataFrame) -> DataFrame:
    """Ordered sentences of each post with their lengths in code points."""
    return posts.select("page_id", "position", S.sentences_with_length(F.col("text")).alias("sentences"))


def explode_sentences(posts: DataFrame) -> DataFrame:
    """One row per sentence; a post without sentences keeps one row of nulls."""
    return posts.select(
        "page_id",
        "position",
        F.posexplode_outer(S.sentences_with_length(F.col("text"))).alias("sentence_index", "s"),
    ).select(
        "page_id",
        "position",
        F.col("sentence_index").cast("int").alias("sentence_index"),
        F.col("s.sentence").alias("sentence"),
        F.col("s.length").alias("length"),
    )


def tokenize_sentences(posts: DataFrame) -> DataFrame:
    """Lower-case tokens of every sentence, one row per sentence."""
    return posts.select(
        "page_id", "position", F.posexplode(S.sentence_texts(F.col("text"))).alias("sentence_index", "sentence")
    ).select(
        "page_id",
        "position",
        F.col("sentence_index").cast("int").alias("sentence_index"),
        S.sentence_tokens(F.col("sentence")).alias("tokens"),
    )


def classify_sentences(posts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Lexicon class 0..4 of every sentence, one row per sentence."""
    lex = lexicon_map(lexicon)
    return posts.select(
        "page_id", "position", F.posexplode(S.sentence_texts(F.col("text"))).alias("sentence_index", "sentence")
    ).select(
        "page_id",
        "position",
        F.col("sentence_index").cast("int").alias("sentence_index"),
        S.classify_sentence(F.col("sentence"), lex).alias("class"),
    )


def weighted_scores(posts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Score, sentence count and longest sentence length of each post."""
    lex = lexicon_map(lexicon)
    staged = posts.select("page_id", "position", S.classified_sentences(F.col("text"), lex).alias("_sentences"))
    sentences = F.col("_sentences")
    return staged.select(
        "page_id",
        "position",
        S.score_from_sentences(sentences).alias("score"),
        F.size(sentences).cast("int").alias("sentence_count"),
        F.array_max(F.transform(sentences, lambda s: s["length"])).alias("longest"),
    )


def label_scores(posts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Score and label of each post."""
    return score_text(posts, lexicon).select("page_id", "position", "score", "label")
