"""Physical plans: scoring stays a narrow JVM projection, filters reach the scan."""

import pytest
from pyspark.sql import functions as F

from moodflow.operators import learned, scoring
from moodflow.operators.filters import filter_arrival_range
from moodflow.plans import panels
from moodflow.sources import tables
from moodflow.streaming import panels as live


def plan(frame):
    mode = frame.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return frame._jdf.queryExecution().explainString(mode)


def test_scoring_has_no_shuffle_or_python(spark, sf001):
    lexicon = tables.read_table(spark, sf001, "lexicon")
    posts = tables.flatten_search_pages(tables.read_table(spark, sf001, "search_pages"))
    # An input already spread over every core gets no extra shuffle from scoring.
    spread = posts.repartition(spark.sparkContext.defaultParallelism)
    before, after = plan(spread), plan(scoring.score_text(spread, lexicon))
    assert after.count("Exchange") == before.count("Exchange")
    assert "EvalPython" not in after


def test_lexicon_words_are_looked_up_in_hashed_sets(spark):
    lexicon = spark.createDataFrame([(f"word{i}", i % 2) for i in range(50)], "token string, weight int")
    scored = plan(scoring.score_text(spark.createDataFrame([("word1 word2",)], "text string"), lexicon))
    assert "INSET" in scored and "try_element_at" not in scored and "map(" not in scored


def test_arrival_range_reaches_the_scan(spark, sf001):
    docs = tables.read_result_indices(tables.read_table(spark, sf001, "sentiment_docs"))
    text = plan(filter_arrival_range(docs, "2026-09-08T00:00:00", "2026-09-14T23:59:59.999"))
    assert "GreaterThanOrEqual(approximateArrivalTimestamp" in text
    assert "LessThanOrEqual(approximateArrivalTimestamp" in text
    assert "StringStartsWith(index_name,sentiment)" in text


def test_top_k_limits_rows_before_the_shuffle(spark, sf001):
    docs = tables.read_result_indices(tables.read_table(spark, sf001, "sentiment_docs"))
    assert "WindowGroupLimit" in plan(panels.recent_messages(docs))


@pytest.mark.parametrize(
    ("find", "row", "schema"),
    [
        (live.latest_changes, ("a", [("POSITIVE", 1)]), "text string, labels array<struct<label string, arrival_ms long>>"),
        (live.largest_changes, ("POSITIVE", 0, "a", 1), "label string, level int, text string, n long"),
    ],
)
def test_live_panels_limit_changed_texts_before_the_shuffle(spark, find, row, schema):
    steps = plan(find(spark.createDataFrame([row], schema))).split("\n\n")[0]
    # A plan lists its last step first.
    assert steps.count("Exchange") == 1 and "WindowGroupLimit" in steps.partition("Exchange")[2]


def test_holdout_never_used_for_fitting(spark, sf001):
    docs = tables.read_result_indices(tables.read_table(spark, sf001, "sentiment_docs"))
    flagged = docs.select("doc_id", learned.holdout_flag(F.col("doc_id")).alias("h")).collect()
    import hashlib

    for row in flagged:
        assert row.h == hashlib.md5(row.doc_id.encode()).hexdigest().startswith("0")


def test_learned_labels_are_valid_and_stable(spark):
    rows = [("good great love", "POSITIVE"), ("bad awful hate", "NEGATIVE"), ("plain words here", "NEUTRAL")] * 10
    train = spark.createDataFrame(rows, "text string, stored_label string")
    model = learned.fit_classifier(train)
    probe = spark.createDataFrame([("good love",), ("",), (None,), ("good love",)], "text string")
    out = [r.predicted_label for r in learned.predict_labels(model, probe).collect()]
    assert out[1] == out[2] == "NOT_UNDERSTOOD"
    assert out[0] == out[3] == "POSITIVE"
