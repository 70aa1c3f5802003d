"""Giving stored result documents the labels of the current classifier."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodflow.functions.text import unwrap_json
from moodflow.operators.scoring import score_text
from moodflow.sources.versions import write_whole


def relabel_results(docs: DataFrame, lexicon: DataFrame, target: str) -> None:
    """Write the documents of all indices, relabelled, to the new location ``target``.

    ``docs`` has the columns of `result_documents`. Every index keeps its name, and readers see all
    indices at once or none. Stored labels have no influence and inference times are dropped, as they belong
    to the earlier model.
    """
    scored = score_text(docs.withColumn("decoded", unwrap_json(F.col("text"))), lexicon, text="decoded")
    documents = scored.select(
        "doc_id", "index_name", F.col("text").alias("data"),
        F.struct(F.col("label").alias("_1"), F.lit(None).cast("bigint").alias("_2")).alias("sentiment"),
        F.col("arrival_ms").alias("approximateArrivalTimestamp"),
    )
    write_whole(docs.sparkSession, target, lambda folder: documents.write.partitionBy("index_name").parquet(folder))


def read_relabelled(spark: SparkSession, target: str) -> DataFrame:
    """All relabelled indices as one table, in the stored layout."""
    schema = "doc_id string, data string, sentiment struct<_1:string,_2:bigint>, approximateArrivalTimestamp bigint, index_name string"
    return spark.read.schema(schema).parquet(target)
