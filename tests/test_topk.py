"""Top-k with an Other bucket, against hand-derived cases and a brute-force ranking."""

from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from moodflow.functions.topk import top_with_other
from moodflow.plans import panels


def counts(spark, keys):
    df = spark.createDataFrame([(k,) for k in keys], "k string")
    return df.groupBy("k").agg(F.count(F.lit(1)).alias("n"))


def rows(frame):
    return sorted(((r.k, r.is_other, r.n) for r in frame.collect()), key=str)


def test_hand_cases(spark):
    got = rows(top_with_other(counts(spark, ["a", "a", "a", "b", "b", "c", "c", "d", None]), "k", "n", 2))
    assert sorted(got, key=str) == sorted([("a", False, 3), ("b", False, 2), (None, True, 3)], key=str)
    assert rows(top_with_other(counts(spark, ["a", "b"]), "k", "n", 2)) == [("a", False, 1), ("b", False, 1)]
    got = rows(top_with_other(counts(spark, ["Other", "Other", "a", "b"]), "k", "n", 2))
    assert sorted(got, key=str) == sorted([("Other", False, 2), ("a", False, 1), (None, True, 1)], key=str)


def test_empty_input(spark):
    empty = spark.createDataFrame([], "k string")
    assert top_with_other(empty.groupBy("k").agg(F.count(F.lit(1)).alias("n")), "k", "n", 2).count() == 0
    docs = spark.createDataFrame([], "text string, label string, arrival_ms bigint")
    assert panels.total_records(docs).first().n is None


def brute(keys, size):
    c = Counter(k for k in keys if k is not None)
    ranked = sorted(c.items(), key=lambda kv: (-kv[1], kv[0]))
    out = [(k, False, n) for k, n in ranked[:size]]
    if len(ranked) > size:
        out.append((None, True, sum(n for _, n in ranked[size:])))
    return sorted(out, key=str)


@settings(max_examples=20, deadline=None)
@given(st.lists(st.one_of(st.none(), st.sampled_from("abcdefgh")), max_size=60), st.integers(1, 4))
def test_matches_brute_force(spark, keys, size):
    assert sorted(rows(top_with_other(counts(spark, keys), "k", "n", size)), key=str) == brute(keys, size)


def test_nested_treemap_sums_to_total(spark):
    docs = spark.createDataFrame(
        [(f"t{i % 7}", ["POSITIVE", "NEGATIVE", "NEUTRAL", "VERY_POSITIVE", "VERY_NEGATIVE", "NOT_UNDERSTOOD", None][i % 7 if i % 3 else 0], i)
         for i in range(200)] + [("t1", "POSITIVE", None)],
        "text string, label string, arrival_ms bigint",
    )
    tree = panels.sentiment_treemap(docs).collect()
    # The metric counts non-null arrival times of rows with a label.
    assert sum(r.n for r in tree) == docs.where("label is not null and arrival_ms is not null").count()
    assert abs(sum(r.share for r in tree) - 1.0) < 1e-9
