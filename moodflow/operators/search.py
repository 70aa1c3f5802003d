"""Full-text search over stored messages, most relevant first (BM25).

The index is a table of postings: one row for each term and document, sorted by
term, so that a search reads only the files and row groups of the typed words.
Postings of a frequent word are spread over several files.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodflow.functions import sentiment as S
from moodflow.functions.text import unwrap_json
from moodflow.sources.versions import write_whole

# How fast repeated terms stop to add, and how much a document's length counts.
SATURATION, LENGTH_WEIGHT = 1.2, 0.75


def _tokens(sentences: str):
    return F.flatten(F.transform(sentences, S.sentence_tokens))


def save_index(docs: DataFrame, folder: str) -> None:
    """Index documents (doc_id, which is unique, and stored text) as ``folder``; those without text are left out."""
    spark = docs.sparkSession
    with_text = docs.where("text is not null")
    split = with_text.select("doc_id", S.sentence_texts(unwrap_json(F.col("text"))).alias("sentences"))
    tokens = split.select("doc_id", _tokens("sentences").alias("tokens"))
    terms = tokens.select("doc_id", F.size("tokens").alias("length"), F.explode("tokens").alias("term"))
    postings = terms.groupBy("term", "doc_id", "length").agg(F.count("*").alias("n"))

    def write(hidden: str) -> None:
        postings.repartitionByRange("term", "doc_id").sortWithinPartitions("term", "doc_id").write.parquet(f"{hidden}/postings")
        size = spark.read.parquet(f"{hidden}/postings").agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n_tokens"))
        size.crossJoin(with_text.agg(F.count("*").alias("n_docs"))).write.parquet(f"{hidden}/size")

    write_whole(spark, folder, write)


def search(spark: SparkSession, folder: str, queries: Sequence[str], size: int = 20) -> DataFrame:
    """The best documents for each query as typed: query, rank, doc_id, score (six decimals).

    A document matches with one of the query's words. Equal scores are ranked by doc_id.
    """
    typed = spark.createDataFrame([(query,) for query in dict.fromkeys(queries)], "query string")
    split = typed.select("query", S.sentence_texts(F.col("query")).alias("sentences"))
    terms = split.select("query", F.explode(F.array_distinct(_tokens("sentences"))).alias("term"))
    wanted = [row.term for row in terms.select("term").distinct().collect()]
    n_docs, n_tokens = spark.read.parquet(f"{folder}/size").select("n_docs", "n_tokens").first()

    postings = spark.read.parquet(f"{folder}/postings").where(F.col("term").isin(wanted))
    held = postings.groupBy("term").agg(F.count("*").alias("held"))
    rarity = F.log(1 + (n_docs - F.col("held") + 0.5) / (F.col("held") + 0.5))
    # As many rows as typed words.
    asked = F.broadcast(terms.join(held, "term").withColumn("rarity", rarity))
    length = 1 - LENGTH_WEIGHT + LENGTH_WEIGHT * F.col("length") / (n_tokens / max(n_docs, 1) or 1.0)
    part = F.col("rarity") * F.col("n") / (F.col("n") + SATURATION * length)
    scores = postings.join(asked, "term").groupBy("query", "doc_id").agg(F.round(F.sum(part), 6).alias("score"))
    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc_id"))
    return scores.withColumn("rank", place).where(F.col("rank") <= size).select("query", "rank", "doc_id", "score")
