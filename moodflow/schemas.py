"""Declared schemas of the service's inputs and outputs.

Every reader passes one of these to Spark, so no job samples files to infer a
schema and a streaming read of a landing folder needs no extra setup.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Records of the keyed message stream as they land.
STREAM_MESSAGES = StructType(
    [
        StructField("seq_no", LongType()),
        StructField("shard_id", StringType()),
        StructField("partition_key", StringType()),
        StructField("data", BinaryType()),
        StructField("arrival_ts", TimestampType()),
        StructField("landed_ts", TimestampType()),
    ]
)

# One post inside a search response page.
SEARCH_POST = StructType(
    [
        StructField("id", StringType()),
        StructField("text", StringType()),
        StructField("lang", StringType()),
        StructField("is_retweet", BooleanType()),
        StructField("created_at", TimestampType()),
    ]
)

# Landed search responses, one row per page.
SEARCH_PAGES = StructType(
    [
        StructField("page_id", LongType()),
        StructField("fetched_ts", TimestampType()),
        StructField("http_status", IntegerType()),
        StructField("request_token", StringType()),
        StructField("data", ArrayType(SEARCH_POST)),
        StructField(
            "meta",
            StructType(
                [
                    StructField("next_token", StringType()),
                    StructField("result_count", IntegerType()),
                ]
            ),
        ),
    ]
)

# Physical lines of replay text files.
CORPUS_LINES = StructType(
    [
        StructField("line_id", LongType()),
        StructField("file_name", StringType()),
        StructField("line_no", IntegerType()),
        StructField("line", StringType()),
    ]
)

# The label and inference-time struct of a result document.
SENTIMENT_STRUCT = StructType(
    [StructField("_1", StringType()), StructField("_2", LongType())]
)

# Result documents as the dashboard reads them.
RESULT_DOCUMENT = StructType(
    [
        StructField("data", StringType()),
        StructField("sentiment", SENTIMENT_STRUCT),
        StructField("approximateArrivalTimestamp", LongType()),
    ]
)

# Stored result documents with their index and document id.
SENTIMENT_DOCS = StructType(
    [
        StructField("doc_id", StringType()),
        StructField("index_name", StringType()),
        *RESULT_DOCUMENT.fields,
    ]
)

# Hand-maintained opinion words and their weights.
LEXICON = StructType(
    [StructField("token", StringType()), StructField("weight", IntegerType())]
)

TABLE_SCHEMAS = {
    "stream_messages": STREAM_MESSAGES,
    "search_pages": SEARCH_PAGES,
    "corpus_lines": CORPUS_LINES,
    "sentiment_docs": SENTIMENT_DOCS,
    "lexicon": LEXICON,
}
