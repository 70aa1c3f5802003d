"""How well words and classifiers agree with the labels of stored documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodflow.functions import sentiment as S
from moodflow.functions.text import trim_unicode, unwrap_json


def lexicon_evidence(docs: DataFrame, lexicon: DataFrame) -> DataFrame:
    """For every word how positive the documents are that hold it, beside its lexicon weight.

    Labels from very negative to very positive stand for classes 0 to 4. Each document counts once for each of its words.
    Words that only the lexicon or only documents have are listed too: dead and missing entries.
    """
    classes = list(S.LABELS[1:])
    judged = docs.where(F.col("text").isNotNull() & F.col("label").isin(classes)).select(
        S.sentence_texts(unwrap_json(F.col("text"))).alias("sentences"),
        (F.array_position(F.array(*map(F.lit, classes)), F.col("label")) - 1).alias("class"),
    )
    words = judged.select("class", F.explode(F.array_distinct(F.flatten(F.transform("sentences", S.sentence_tokens)))).alias("token"))
    found = words.groupBy("token").agg(F.count("*").alias("n_docs"), F.avg("class").alias("mean_class"))
    entry = S.lower_letters(trim_unicode(F.col("token"))).alias("token")
    weights = lexicon.select(entry, "weight").groupBy("token").agg(F.max("weight").alias("weight"))
    overall = judged.agg(F.avg("class")).first()[0]
    return found.join(weights, "token", "full").select(
        "token", F.coalesce("n_docs", F.lit(0)).alias("n_docs"), "mean_class",
        F.lit(overall).cast("double").alias("all_mean_class"), F.col("weight").cast("int").alias("weight"),
    )


def compare_labels(documents: DataFrame, classifiers: tuple[str, ...], truth: str = "stored_label") -> DataFrame:
    """Per label how often it is stored, and how often each classifier gives it, rightly or not, with F1.

    ``documents`` has a column of stored labels and one ``<name>_label`` for each classifier.
    """
    votes = documents.groupBy(truth, *[f"{name}_label" for name in classifiers]).agg(F.count("*").alias("n"))
    none = F.lit(0).cast("bigint")

    def row(label: Column, counted: tuple[str, ...]) -> Column:
        names = ["n_stored", *[f"{name}_{kind}" for name in classifiers for kind in ("predicted", "correct")]]
        return F.struct(label.alias("label"), *[(F.col("n") if name in counted else none).alias(name) for name in names])

    rows = [row(F.col(truth), ("n_stored",))]
    for name in classifiers:
        label = F.col(f"{name}_label")
        right = F.when(label == F.col(truth), row(label, (f"{name}_correct",)))
        rows += [row(label, (f"{name}_predicted",)), right]
    counts = votes.select(F.inline(F.array_compact(F.array(*rows))))
    empty = documents.sparkSession.createDataFrame([(label, 0) for label in S.LABELS], "label string, n long")
    counts = counts.unionByName(empty.select(F.inline(F.array(row(F.col("label"), ())))))
    sums = counts.groupBy("label").agg(*[F.sum(name).alias(name) for name in counts.columns if name != "label"])
    columns = []
    for name in classifiers:
        predicted, correct = F.col(f"{name}_predicted"), F.col(f"{name}_correct")
        columns += [predicted, correct, F.try_divide(2.0 * correct, F.col("n_stored") + predicted).alias(f"{name}_f1")]
    return sums.select("label", "n_stored", *columns)
