"""A lexicon learned from stored labels, to be used wherever the hand-kept one is.

A message's score is nearly linear in the weights of its words, so a linear
regression of the stored classes on the words gives the weights. Words that only
accompany opinion words get none. Whole weights are all a lexicon can hold, so
coefficients are scaled and rounded in several ways, and the lexicon that gives
the stored label most often is taken. The hand-kept lexicon competes too, and wins
where documents are too few to learn from.
"""

from __future__ import annotations

from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodflow.functions import sentiment as S
from moodflow.operators.scoring import score_text
from moodflow.sources.tables import clean_lexicon

#: Only the words of most documents, and of so many at least, can get a weight. The first bounds the
#: regression and the lexicon, which is part of every scoring plan.
MAX_WORDS = 2000
MIN_DOCS = 10
#: A coefficient is noise below so many times 1 / sqrt(documents with the word).
MIN_EVIDENCE = 3.0
#: What coefficients are multiplied with before they are rounded. A word moves the class of a message by
#: less than its weight, as other sentences count too and scores are floored.
SCALES = (1.0, 1.5, 2.0, 2.5, 3.0)
MAX_WEIGHT = 2


def _regression_weights(documents: DataFrame, words: list[str]) -> list[float]:
    """How much each word moves the class of a document that holds it."""
    classes = F.array(*map(F.lit, S.LABELS[1:]))
    judged = documents.withColumn("class", (F.array_position(classes, F.col("stored_label")) - 1).cast("double")).where("class >= 0")
    if not words or judged.isEmpty():
        return [0.0] * len(words)
    counts = CountVectorizerModel.from_vocabulary(words, inputCol="words", outputCol="features")
    regression = LinearRegression(labelCol="class", solver="normal", regParam=0.01, standardization=False)
    return regression.fit(counts.transform(judged)).coefficients.tolist()


def _rounded(value: float) -> int:
    return max(-MAX_WEIGHT, min(MAX_WEIGHT, round(round(value, 6))))


def learn_lexicon(documents: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Learn word weights from documents with `text` and `stored_label`: columns token, weight and n_docs.

    Weights are -2, -1, 1 or 2, and n_docs counts the documents that hold the token. On these documents the
    result gives the stored label at least as often as `lexicon`, whose larger weights count as 2. Without
    documents the result is `lexicon`. Null texts hold no word.
    """
    spark = documents.sparkSession
    tokens = F.array_distinct(F.flatten(F.transform(S.sentence_texts(F.col("text")), S.sentence_tokens)))
    documents = documents.select("text", "stored_label", tokens.alias("words")).checkpoint()
    counts = documents.select(F.explode("words").alias("token")).groupBy("token").agg(F.count("*").alias("n_docs"))
    known = counts.where(F.col("n_docs") >= MIN_DOCS).orderBy(F.desc("n_docs"), "token").limit(MAX_WORDS)
    words = {row.token: row.n_docs for row in known.collect()}
    weights = dict(zip(words, _regression_weights(documents, list(words)), strict=True))
    weights = {word: weight for word, weight in weights.items() if abs(weight) * words[word] ** 0.5 >= MIN_EVIDENCE}

    def table(entries: list[tuple[str, int]]) -> DataFrame:
        return spark.createDataFrame([entry for entry in entries if entry[1]], "token string, weight int")

    kept = [(row.token, _rounded(row.weight)) for row in clean_lexicon(lexicon).collect()]
    choices = [*[table([(word, _rounded(scale * x)) for word, x in weights.items()]) for scale in SCALES], table(kept)]
    given = documents
    for number, choice in enumerate(choices):
        given = score_text(given, choice).withColumnRenamed("label", f"label_{number}").drop("score")
    right = given.agg(*[F.count_if(F.col(f"label_{n}") == F.col("stored_label")) for n in range(len(choices))]).first()
    best = max(range(len(choices)), key=lambda n: right[n]) if any(right) else -1
    return choices[best].join(counts, "token", "left").select("token", "weight", F.coalesce("n_docs", F.lit(0)).alias("n_docs"))
