"""Message payloads: producing them from posts and corpus lines, reading them back.

Producers put a JSON string literal in ASCII bytes on the stream, keyed by a
five-letter partition key. The scoring job reads the bytes as UTF-8 and
recovers the text. All steps are column expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodflow.functions import keys as K
from moodflow.functions import text as T

# The reasons a payload is set aside, in the order they are tested.
BAD_PAYLOAD_REASONS = ("null", "empty", "invalid_utf8", "not_json_string")


def decode_payloads(messages: DataFrame) -> DataFrame:
    """``text``: the payload read as UTF-8, bad bytes replaced, quotes and escapes kept."""
    return messages.withColumn("text", T.decode_utf8(F.col("data")))


def message_text(data, mode: str = "json"):
    """Text of a payload column: decoded JSON literal (``json``) or quotes stripped (``quotes``)."""
    decoded = T.decode_utf8(data)
    if mode == "json":
        return T.unwrap_json(decoded)
    if mode == "quotes":
        return T.unwrap_quotes(decoded)
    if mode == "raw":
        return decoded
    raise ValueError("mode must be 'json', 'quotes' or 'raw'")


def payload_problem(data):
    """The first reason a payload is not a well-formed message, or null when it is."""
    as_string = data.cast("string")
    return (
        F.when(data.isNull(), F.lit("null"))
        .when(F.octet_length(data) == 0, F.lit("empty"))
        .when(~F.is_valid_utf8(as_string), F.lit("invalid_utf8"))
        .when(~as_string.rlike(T.JSON_STRING_PATTERN), F.lit("not_json_string"))
    )


def quarantine_bad_payloads(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split records into (good, bad); bad rows carry ``reason``."""
    tagged = records.withColumn("reason", payload_problem(F.col("data")))
    good = tagged.where(F.col("reason").isNull()).drop("reason")
    bad = tagged.where(F.col("reason").isNotNull())
    return good, bad


def trim_text(posts: DataFrame) -> DataFrame:
    """Unicode white space removed from both ends of ``text``."""
    return posts.withColumn("text", T.trim_unicode(F.col("text")))


def strip_non_ascii(lines: DataFrame) -> DataFrame:
    """Every character above U+007F deleted from ``text``."""
    return lines.withColumn("text", T.strip_non_ascii(F.col("text")))


def encode_payloads(frame: DataFrame) -> DataFrame:
    """``data``: the text as a JSON string literal in ASCII bytes."""
    return frame.withColumn("data", T.encode_json_string(F.col("text")))


def assign_partition_keys(frame: DataFrame, id_col: str, seed: str, shards: int = 2) -> DataFrame:
    """A five-letter key from the id and seed, and the shard that key maps to."""
    key = K.partition_key(seed, F.col(id_col))
    return frame.withColumn("partition_key", key).withColumn("shard", K.shard_of_key(F.col("partition_key"), shards))
