"""String steps of the producers and the scoring job, on hand-derived cases and properties."""

import json

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from moodflow.functions import text as T
from moodflow.operators import filters, payloads


def one(spark, value, expr, kind="string"):
    return spark.createDataFrame([(value,)], f"v {kind}").select(expr(F.col("v")).alias("o")).first().o


def test_trim_and_ascii(spark):
    assert one(spark, "\t a b\xa0\n", T.trim_unicode) == "a b"
    assert one(spark, "　x ", T.trim_unicode) == "x"
    assert one(spark, "café 😀!", T.strip_non_ascii) == "caf !"


def test_encode_payload(spark):
    assert bytes(one(spark, 'a "q"\n', T.encode_json_string)) == b'"a \\"q\\"\\n"'
    assert one(spark, None, T.encode_json_string) is None


def test_decode_and_unwrap(spark):
    assert one(spark, bytearray(b"a\xffb"), T.decode_utf8, "binary") == "a�b"
    assert one(spark, '""a""', T.unwrap_quotes) == '"a"'
    assert one(spark, '"a', T.unwrap_quotes) == "a"
    assert one(spark, '"', T.unwrap_quotes) == ""
    assert one(spark, '"a\\nb"', T.unwrap_quotes) == "a\\nb"
    assert one(spark, '"a\\nb"', T.unwrap_json) == "a\nb"
    assert one(spark, "plain text", T.unwrap_json) == "plain text"
    assert one(spark, '"a","b"', T.unwrap_json) == 'a","b'
    # A bad escape is not a JSON literal: quotes are stripped, nothing decoded.
    assert one(spark, '"bad \\x escape"', T.unwrap_json) == "bad \\x escape"


@settings(max_examples=30, deadline=None)
@given(st.lists(st.text(max_size=40), min_size=1, max_size=10))
def test_decoding_undoes_encoding(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    out = df.select(payloads.message_text(T.encode_json_string(F.col("text")), "json").alias("o")).collect()
    assert [r.o for r in out] == texts
    # The payload is the JSON literal Python writes, up to the case of hex digits.
    raw = df.select(T.encode_json_string(F.col("text")).alias("b")).collect()
    assert [json.loads(bytes(r.b).decode("ascii")) for r in raw] == texts


def test_topic_filter_whole_tokens(spark):
    rows = [("new #arm chip",), ("#Army news",), ("me@arm.example",), ("@ARM rocks",), ("x #GenAI.",), (None,)]
    df = spark.createDataFrame(rows, "text string")
    kept = [r.text for r in filters.filter_topics(df).collect()]
    assert kept == ["new #arm chip", "@ARM rocks", "x #GenAI."]


def test_retweet_and_language(spark):
    df = spark.createDataFrame(
        [(1, True, "en"), (2, False, "en"), (3, None, "en"), (4, None, None), (5, False, "fr")],
        "id int, is_retweet boolean, lang string",
    )
    assert [r.id for r in filters.drop_retweets(df).collect()] == [2, 3, 4, 5]
    assert [r.id for r in filters.filter_language(df, "en").collect()] == [1, 2, 3]


def test_quarantine_reasons(spark):
    rows = [(None,), (bytearray(b""),), (bytearray(b'"ok"'),), (bytearray(b"\xff\xfe"),), (bytearray(b"raw"),), (bytearray(b'"a","b"'),)]
    df = spark.createDataFrame(rows, "data binary")
    good, bad = payloads.quarantine_bad_payloads(df)
    assert good.count() == 1
    assert [r.reason for r in bad.collect()] == ["null", "empty", "invalid_utf8", "not_json_string", "not_json_string"]
