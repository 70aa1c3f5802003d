"""Clean a text corpus for training and turn it into tokens.

Run with ``run(spark, folder)``, where the folder holds ``documents`` and
``benchmark`` as Parquet. Each stage reads all that the one before kept, and its
result is written to the shared checkpoint folder and read back.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodflow.llm import queries
from moodflow.llm.decontamination import remove_passages
from moodflow.llm.near_duplicates import drop_near_duplicates
from moodflow.llm.quality_rules import quality_report
from moodflow.llm.secrets import redact_secrets
from moodflow.session import new_work_dir, prepare


def _with_size(documents: DataFrame) -> DataFrame:
    """Keep n_chars true after a change of text."""
    return documents.withColumn("n_chars", F.length("text").cast(documents.schema["n_chars"].dataType))


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject, and from the others the lines that fail."""
    # As rows of a generator, reports are made once; a plain column would be made again for the filter.
    judged = docs.withColumn("__report", F.explode(F.array(quality_report(F.col("text")))))
    kept = judged.where("__report.kept").withColumn("text", F.col("__report.clean_text"))
    return _with_size(kept.drop("__report"))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def remove_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut benchmark passages out of the texts."""
    return _with_size(remove_passages(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace live-looking secrets in the texts."""
    return _with_size(redact_secrets(docs))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, with a check that they decode to its text."""
    return queries.encode_documents(docs, f"{os.environ['TOKENIZER_DIR']}/{queries.VOCABULARY}")


STAGES = [
    ("quality rules", keep_good_documents),
    ("near duplicates", drop_copies),
    ("benchmark decontamination", remove_benchmarks),
    ("secret scan", mask_secrets),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table `documents`."""
    prepare(spark)
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    target = new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{target}/{number}")
        docs = spark.read.parquet(f"{target}/{number}")
    return docs
