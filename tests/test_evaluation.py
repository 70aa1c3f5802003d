"""Word evidence, classifier comparison, topics by day and relabelling on small, made-up documents."""

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from moodflow.operators import learned, relabel
from moodflow.operators.filters import filter_existing_texts
from moodflow.plans.evaluation import compare_labels, lexicon_evidence
from moodflow.plans.panels import total_records
from moodflow.plans.topics import topic_sentiment_by_day
from moodflow.sources.tables import result_documents
from moodflow.streaming.documents import to_result_documents

CLASSES = ["VERY_NEGATIVE", "NEGATIVE", "NEUTRAL", "POSITIVE", "VERY_POSITIVE"]
DOCS = [
    ("a", "sentiments", '"Good day. GOOD night!"', "POSITIVE", 5, 1000),
    ("b", "sentiments", "good but bad", "NEGATIVE", None, 0),
    ("c", "sentiments-v1", "good but bad", "NEGATIVE", None, None),
    ("d", "sentiments-v1", "bad", "NOT_UNDERSTOOD", 1, 7),
    ("e", "sentiments-v1", "bad", None, 1, 7),
    ("f", "sentiments-v1", None, "POSITIVE", 1, 7),
    ("g", "sentiments-v1", "", "VERY_POSITIVE", 1, 7),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(DOCS, "doc_id string, index_name string, text string, label string, inference_ms long, arrival_ms long")


@pytest.fixture(scope="module")
def lexicon(spark):
    return spark.createDataFrame([(" Good", 1), ("good", 2), ("bad", -1), ("awful", -2), ("no match", 1)], "token string, weight int")


def test_evidence_equals_a_plain_count(docs, lexicon):
    weights = {"good": 2, "bad": -1, "awful": -2, "no match": 1}
    judged = [(set(re.findall(r"\w+", text.lower())), CLASSES.index(label)) for _, _, text, label, _, _ in DOCS if text is not None and label in CLASSES]
    expected = {}
    for token in set(weights).union(*[words for words, _ in judged]):
        held = [number for words, number in judged if token in words]
        mean = sum(held) / len(held) if held else None
        expected[token] = (len(held), mean, sum(number for _, number in judged) / len(judged), weights.get(token))
    found = lexicon_evidence(docs, lexicon).collect()
    assert {r.token: (r.n_docs, r.mean_class, r.all_mean_class, r.weight) for r in found} == expected and len(found) == len(expected)
    assert {(r.token, r.n_docs, r.all_mean_class) for r in lexicon_evidence(docs.limit(0), lexicon).collect()} == {(t, 0, None) for t in weights}


def test_comparison_counts_every_label(spark):
    rows = [("POSITIVE", "POSITIVE", "NEUTRAL"), ("POSITIVE", "NEGATIVE", "NEUTRAL"), ("odd", "POSITIVE", "odd")]
    found = compare_labels(spark.createDataFrame(rows, "stored_label string, one_label string, two_label string"), ("one", "two"))
    result = {r.label: tuple(r)[1:] for r in found.collect()}
    assert len(result) == 7
    assert result["POSITIVE"] == (2, 2, 1, 0.5, 0, 0, 0.0)
    assert result["NEGATIVE"] == (0, 1, 0, 0.0, 0, 0, None)
    assert result["odd"] == (1, 0, 0, 0.0, 1, 1, 1.0)
    assert result["VERY_POSITIVE"] == (0, 0, 0, None, 0, 0, None)


def test_a_post_counts_once_under_each_of_its_topics(spark, lexicon):
    day = dt.datetime(2026, 9, 1, 23, 59)
    texts = {"p": "new #ARM #arm #GenAI", "q": " good @Arm　", "r": "#Army", "s": "#arm"}
    rows = [(n, 0, i, text, "en", None, None if i == "s" else day, day) for n in (1, 2) for i, text in texts.items()]
    schema = "page_id long, position int, post_id string, text string, lang string, is_retweet boolean, created_at timestamp, arrival_ts timestamp"
    found = topic_sentiment_by_day(spark.createDataFrame(rows, schema), lexicon).collect()
    assert {tuple(r) for r in found} == {
        ("#arm", day.date(), "NEUTRAL", 1, 1.0), ("#genai", day.date(), "NEUTRAL", 1, 1.0),
        ("@arm", day.date(), "VERY_POSITIVE", 1, 1.0), ("#arm", None, "NEUTRAL", 1, 1.0),
    }


def _relabelled(spark, target):
    return result_documents(relabel.read_relabelled(spark, target))


def test_relabelling_keeps_documents_and_shows_whole_results(spark, docs, lexicon, tmp_path):
    once, twice = f"{tmp_path}/once", f"{tmp_path}/twice"
    relabel.relabel_results(docs, lexicon, once)
    relabel.relabel_results(_relabelled(spark, once), lexicon, twice)
    rows = {r.doc_id: r for r in _relabelled(spark, once).collect()}
    assert rows == {r.doc_id: r for r in _relabelled(spark, twice).collect()}
    assert {(r.doc_id, r.index_name, r.text, r.arrival_ms) for r in rows.values()} == {(i, index, text, at) for i, index, text, _, _, at in DOCS}
    assert [rows[i].label for i in "abdefg"] == ["VERY_POSITIVE", "POSITIVE", "NEGATIVE", "NEGATIVE", "NOT_UNDERSTOOD", "NOT_UNDERSTOOD"]
    assert total_records(_relabelled(spark, once)).first().n == len(DOCS)

    broken = docs.withColumn("text", F.when(F.col("doc_id") == "c", F.raise_error(F.lit("lost"))).otherwise(F.col("text")))
    with pytest.raises(Exception, match="lost"):
        relabel.relabel_results(broken, lexicon, f"{tmp_path}/third")
    assert not (tmp_path / "third").exists() and _relabelled(spark, once).count() == len(DOCS)


def test_existing_texts(docs):
    assert {r.doc_id for r in filter_existing_texts(docs).collect()} == set("abcdeg")
    assert {r.doc_id for r in filter_existing_texts(docs, exclude=True).collect()} == {"f"}


def test_result_documents_have_the_stored_layout(spark):
    rows = [('"x"', "POSITIVE", 3, dt.datetime(1970, 1, 1, 0, 0, 1, 1999)), (None, "NOT_UNDERSTOOD", None, None)]
    found = to_result_documents(spark.createDataFrame(rows, "data string, label string, inference_ms long, arrival_ts timestamp"))
    assert found.columns == ["data", "sentiment", "approximateArrivalTimestamp"]
    assert [tuple(r) for r in found.collect()] == [('"x"', ("POSITIVE", 3), 1001), (None, ("NOT_UNDERSTOOD", None), None)]


def test_without_a_model_nothing_is_understood(docs):
    assert {r.predicted_label for r in learned.predict_labels(None, docs).collect()} == {"NOT_UNDERSTOOD"}
