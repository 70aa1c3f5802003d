"""A message classifier learned from the labels earlier scoring runs stored.

The pipeline is MLlib end to end: a regex tokenizer with the lexicon's token
pattern, hashed term frequencies (no vocabulary to collect), IDF weights and
a multinomial logistic regression. Fitting is distributed (tree aggregation
of gradients), the fitted model is saved as a folder, and applying it is a
projection, so the same model labels a batch table and a stream.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IDF, IndexToString, RegexTokenizer, StringIndexer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodflow.functions import sentiment as S

# Hashed feature space; wide enough that collisions rarely merge opinion words.
NUM_FEATURES = 1 << 16


def holdout_flag(doc_id: Column) -> Column:
    """True for documents kept out of fitting: md5 of the id starts with hex digit 0."""
    return F.substring(F.md5(doc_id.cast("string")), 1, 1) == F.lit("0")


def build_pipeline(max_iter: int = 30, reg_param: float = 0.02) -> Pipeline:
    return Pipeline(
        stages=[
            StringIndexer(inputCol="stored_label", outputCol="label_index", stringOrderType="frequencyDesc"),
            RegexTokenizer(
                inputCol="text", outputCol="tokens", pattern=S.TOKEN_PATTERN, gaps=False, toLowercase=True
            ),
            HashingTF(inputCol="tokens", outputCol="tf", numFeatures=NUM_FEATURES),
            IDF(inputCol="tf", outputCol="features", minDocFreq=2),
            LogisticRegression(
                featuresCol="features",
                labelCol="label_index",
                predictionCol="prediction",
                family="multinomial",
                maxIter=max_iter,
                regParam=reg_param,
                elasticNetParam=0.0,
            ),
        ]
    )


def fit_classifier(training: DataFrame) -> PipelineModel:
    """Fit on rows with ``text`` and ``stored_label`` (both non-null)."""
    return build_pipeline().fit(training.select("text", "stored_label"))


def predict_labels(model: PipelineModel | None, frame: DataFrame, text: str = "text") -> DataFrame:
    """Add ``predicted_label``; null or empty text, and any text without a model, is ``NOT_UNDERSTOOD``."""
    if model is None:
        return frame.withColumn("predicted_label", F.lit(S.NOT_UNDERSTOOD))
    indexer = model.stages[0]
    inference = PipelineModel(stages=model.stages[1:])
    original = frame.columns
    prepared = frame.withColumn("_text", F.coalesce(F.col(text), F.lit("")))
    renamed = prepared.withColumnRenamed(text, "_orig_text") if text == "text" else prepared
    scored = inference.transform(renamed.withColumn("text", F.col("_text")))
    named = IndexToString(inputCol="prediction", outputCol="_predicted", labels=indexer.labels).transform(scored)
    label = F.when(F.length(F.col("_text")) == 0, F.lit(S.NOT_UNDERSTOOD)).otherwise(F.col("_predicted"))
    out = named.withColumn("predicted_label", label)
    if text == "text":
        out = out.drop("text").withColumnRenamed("_orig_text", "text")
    return out.select(*original, "predicted_label")


def save_model(model: PipelineModel, path: str) -> None:
    model.write().overwrite().save(path)


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)
