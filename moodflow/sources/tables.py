"""Readers for the service's landed inputs and result indices.

Every reader passes a declared schema, so nothing is inferred by sampling
files, and the same function serves a batch read and a streaming read of a
landing folder. Column pruning and filters reach the Parquet scan because the
readers only project and rename.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodflow.functions.sentiment import TOKEN_PATTERN, lower_letters
from moodflow.functions.text import trim_unicode
from moodflow.schemas import (
    CORPUS_LINES,
    SEARCH_PAGES,
    SENTIMENT_DOCS,
    STREAM_MESSAGES,
    TABLE_SCHEMAS,
)
from moodflow.session import prepare

# Result indices in the dashboard's data view: names starting with this.
RESULT_VIEW_PREFIX = "sentiment"

MESSAGE_COLUMNS = ("seq_no", "shard_id", "partition_key", "data", "arrival_ts")

POST_COLUMNS = ("page_id", "position", "post_id", "text", "lang", "is_retweet", "created_at", "arrival_ts")


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Batch read of one landed table with its declared schema."""
    prepare(spark)
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(base_dir, name))


def stream_table(
    spark: SparkSession,
    base_dir: str,
    name: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Streaming read of a landed table, stored as one file or as a folder of part files.

    The file source lists the table on each trigger and reads every new file
    once; its offsets live in the query's checkpoint, so a restart continues
    where the last committed batch stopped.
    """
    prepare(spark)
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    # A pattern, because a stream takes a path without one for a folder.
    return reader.parquet(f"{base_dir.rstrip('/')}/{name}.parque[t]")


def read_stream_files(
    spark: SparkSession, path: str, streaming: bool = False, fmt: str = "parquet", options: dict | None = None
) -> DataFrame:
    """Records of the message stream landed under ``path`` (a folder), declared schema."""
    reader = spark.readStream if streaming else spark.read
    return reader.format(fmt).schema(STREAM_MESSAGES).options(**(options or {})).load(path)


def message_layout(records: DataFrame) -> DataFrame:
    """The message layout all scoring jobs read: nothing parsed or altered."""
    return records.select(*MESSAGE_COLUMNS)


def read_text_corpus(lines: DataFrame) -> DataFrame:
    """One message per physical line, one trailing carriage return removed.

    Lines are never parsed as CSV, so headers, quotes, ids and blank lines
    stay part of the corpus.
    """
    return lines.select(
        "line_id",
        "file_name",
        "line_no",
        F.regexp_replace("line", r"\r\z", "").alias("text"),
    )


# Above this many file splits the split offsets are joined, not broadcast.
MAX_BROADCAST_SPLITS = 100_000


def read_text_files(spark: SparkSession, path: str) -> DataFrame:
    """Replay text files as corpus lines: one row per physical line, no parsing.

    ``line_no`` is the 1-based place of the line in its file. A large file is
    read as several splits in parallel; each split numbers its own lines, and
    a table with one row per split (its line count) gives every split its
    offset within the file, so no task ever holds a whole file.
    """
    from pyspark.sql import Window

    raw = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("line_id"),
        F.col("value").alias("line"),
    )
    splits = raw.groupBy("_path", "_block").agg(
        F.min("line_id").alias("_first"), F.count(F.lit(1)).alias("_n")
    )
    earlier = Window.partitionBy("_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select(
        "_path", "_block", "_first", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset")
    )
    if splits.limit(MAX_BROADCAST_SPLITS + 1).count() <= MAX_BROADCAST_SPLITS:
        offsets = F.broadcast(offsets)
    numbered = raw.join(offsets, ["_path", "_block"]).withColumn(
        "line_no", (F.col("_offset") + F.col("line_id") - F.col("_first") + 1).cast("int")
    )
    return numbered.select(*[f.name for f in CORPUS_LINES.fields])


def flatten_search_pages(pages: DataFrame) -> DataFrame:
    """One row per post of each landed search page, its place kept as ``position``.

    ``posexplode`` of a null or empty ``data`` list gives no rows, so failed
    fetches and empty pages never fail the job.
    """
    return pages.select(
        "page_id",
        F.col("fetched_ts").alias("arrival_ts"),
        F.posexplode("data").alias("position", "post"),
    ).select(
        "page_id",
        F.col("position").cast("int").alias("position"),
        F.col("post.id").alias("post_id"),
        F.col("post.text").alias("text"),
        F.col("post.lang").alias("lang"),
        F.col("post.is_retweet").alias("is_retweet"),
        F.col("post.created_at").alias("created_at"),
        "arrival_ts",
    )


def read_search_pages_json(spark: SparkSession, path: str, streaming: bool = False) -> DataFrame:
    """Landed search responses stored as JSON lines, with the declared page schema."""
    reader = spark.readStream if streaming else spark.read
    return reader.schema(SEARCH_PAGES).json(path)


def result_documents(docs: DataFrame) -> DataFrame:
    """Stored documents in the flat layout the panels use."""
    return docs.select(
        "doc_id",
        "index_name",
        F.col("data").alias("text"),
        F.col("sentiment._1").alias("label"),
        F.col("sentiment._2").alias("inference_ms"),
        F.col("approximateArrivalTimestamp").alias("arrival_ms"),
    )


def read_result_indices(docs: DataFrame, prefix: str = RESULT_VIEW_PREFIX) -> DataFrame:
    """Documents of every index whose name starts with ``prefix`` (case-sensitive)."""
    return result_documents(docs.where(F.col("index_name").startswith(prefix)))


def read_index_folders(spark: SparkSession, root: str, prefix: str = RESULT_VIEW_PREFIX) -> DataFrame:
    """Result indices written as folders ``root/<index_name>``, unioned by name.

    Each folder is read through its own path (never a glob), so a file sink's
    commit log decides which files count. Missing columns become null.
    """
    jvm_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root)
    fs = jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = sorted(
        status.getPath().getName()
        for status in fs.listStatus(jvm_path)
        if status.isDirectory() and status.getPath().getName().startswith(prefix)
    )
    frames = [
        spark.read.parquet(f"{root}/{name}").withColumn("index_name", F.lit(name))
        for name in names
    ]
    if not frames:
        return spark.createDataFrame([], SENTIMENT_DOCS)
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame, allowMissingColumns=True)
    return out


def clean_lexicon(lexicon: DataFrame) -> DataFrame:
    """Lexicon entries as tokens can meet them: trimmed, lower-cased, one weight each.

    Entries that no token can match (emoji, phrases with a space) are dropped;
    an entry listed twice with different weights keeps the largest.
    """
    token = lower_letters(trim_unicode(F.col("token")))
    return (
        lexicon.select(token.alias("token"), F.col("weight").cast("int").alias("weight"))
        .where(F.col("token").rlike(r"\A" + TOKEN_PATTERN + r"\z"))
        .groupBy("token")
        .agg(F.max("weight").alias("weight"))
    )


def arrival_ms(ts: Column) -> Column:
    """Epoch milliseconds of a timestamp, floored; null stays null."""
    return F.unix_millis(ts)
