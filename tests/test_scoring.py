"""Scoring: sentences, tokens, classes, weighted score and labels on hand-derived cases."""

import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from moodflow.functions import sentiment as S
from moodflow.operators import scoring, timing
from moodflow.sources.tables import clean_lexicon

LEXICON_ROWS = [
    ("love", 2), ("great", 2), ("best", 2), ("good", 1),
    ("bad", -1), ("stupid", -1), ("hate", -2), ("awful", -2), ("idiot", -2),
]


@pytest.fixture(scope="module")
def lexicon(spark):
    return spark.createDataFrame(LEXICON_ROWS, "token string, weight int")


SCORE_CASES = [
    ([], -1.0, "NOT_UNDERSTOOD"),
    ([(0, 20)], 0.0, "NOT_UNDERSTOOD"),
    ([(0, 30), (1, 10)], 0.25, "VERY_NEGATIVE"),
    ([(1, 15)], 1.0, "NEGATIVE"),
    ([(4, 10), (1, 90)], 1.3, "NEGATIVE"),
    ([(2, 99), (1, 1)], 1.99, "NEGATIVE"),
    ([(0, 10), (4, 10)], 2.0, "NEUTRAL"),
    ([(3, 12)], 3.0, "POSITIVE"),
    ([(4, 99), (3, 1)], 3.99, "POSITIVE"),
    ([(4, 5), (4, 7)], 4.0, "VERY_POSITIVE"),
]


def test_weighted_score_and_label(spark):
    rows = [([c for c, _ in s], [n for _, n in s]) for s, _, _ in SCORE_CASES]
    df = spark.createDataFrame(rows, "classes array<int>, lengths array<int>")
    out = df.select(S.weighted_score(F.col("classes"), F.col("lengths")).alias("score"))
    out = out.withColumn("label", S.label_for_score(F.col("score"))).collect()
    for (_, score, label), row in zip(SCORE_CASES, out):
        assert math.isclose(row.score, score, abs_tol=1e-12)
        assert row.label == label


def test_labels_outside_range_are_not_understood(spark):
    df = spark.createDataFrame([(5.0,), (6.0,), (float("nan"),), (None,)], "score double")
    labels = [r.label for r in df.select(S.label_for_score(F.col("score")).alias("label")).collect()]
    assert labels == ["NOT_UNDERSTOOD"] * 4


def test_sentences_and_tokens(spark):
    df = spark.createDataFrame(
        [("I love it! A good day.",), ("  ",), (None,), ("Dr. Lee paid 3.50 today...",), ("...",)], "text string"
    )
    got = [r.s for r in df.select(S.sentence_texts(F.col("text")).alias("s")).collect()]
    assert got[0] == ["I love it!", "A good day."]
    assert got[1] == [] and got[2] == []
    assert got[3] == ["Dr.", "Lee paid 3.", "50 today..."]
    assert got[4] == []
    toks = spark.createDataFrame([("#Arm isn't BAD!",)], "s string").select(S.sentence_tokens(F.col("s")).alias("t"))
    assert toks.first().t == ["#arm", "isn't", "bad"]


def test_classes_with_negation_and_clamp(spark, lexicon):
    texts = ["It is not good.", "I love this great chip!", "Awful, I hate it.", "no bad news", "plain words"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "position int, text string").withColumn(
        "page_id", F.lit(1).cast("bigint")
    )
    classes = {r.position: r["class"] for r in scoring.classify_sentences(df, lexicon).collect()}
    assert classes == {0: 1, 1: 4, 2: 0, 3: 3, 4: 2}


def test_score_text_end_to_end(spark, lexicon):
    df = spark.createDataFrame(
        [("I love it! A good day.",), ("",), (None,), ("Awful, I hate it. A bad day.",)], "text string"
    )
    out = scoring.score_text(df, lexicon).collect()
    # "I love it!" (len 10, class 4) and "A good day." (len 11, class 3): (40 + 33) / 21.
    assert math.isclose(out[0].score, 73 / 21) and out[0].label == "POSITIVE"
    assert out[1].score == -1.0 and out[1].label == "NOT_UNDERSTOOD"
    assert out[2].score == -1.0 and out[2].label == "NOT_UNDERSTOOD"
    # "Awful, I hate it." (17, class 0) and "A bad day." (10, class 1): 10 / 27.
    assert math.isclose(out[3].score, 10 / 27) and out[3].label == "VERY_NEGATIVE"


def test_tokens_are_lowered_letter_by_letter(spark):
    frame = spark.createDataFrame([("\u0130Z \u039f\u03a3 OK",)], "t string")
    assert frame.select(S.sentence_tokens(F.col("t"))).first()[0] == ["iz", "\u03bf\u03c3", "ok"]


def test_lexicon_entries_are_trimmed_of_any_white_space(spark):
    entries = spark.createDataFrame([("\t Good\u00a0", 1), ("bad\n", -1)], "token string, weight int")
    assert sorted(tuple(r) for r in clean_lexicon(entries).collect()) == [("bad", -1), ("good", 1)]


words = st.sampled_from(["not", "no", "never", "love", "good", "bad", "hate", "chip", "awful", "great", "x"])


@settings(max_examples=25, deadline=None)
@given(st.lists(st.lists(words, max_size=8), min_size=1, max_size=6))
def test_python_model_matches_spark_classes(spark, token_lists):
    weights = {t: w for t, w in LEXICON_ROWS}
    model = timing.LexiconSentenceModel(weights)
    lex = F.create_map(*[x for t, w in sorted(LEXICON_ROWS) for x in (F.lit(t), F.lit(w))])
    df = spark.createDataFrame([(t,) for t in token_lists], "tokens array<string>")
    got = [r.c for r in df.select(S.token_class(F.col("tokens"), lex).alias("c")).collect()]
    assert got == [model.predict(t) for t in token_lists]


@pytest.mark.parametrize("n_words", [0, 1, 60])
def test_word_sets_weigh_as_a_map_does(spark, n_words):
    weights = {f"w{i}": i % 7 - 3 for i in range(n_words)}
    entries = [F.lit(x) for pair in weights.items() for x in pair]
    mapped = F.create_map(*entries).cast("map<string,int>")
    rows = [(["w0", "not", "w1"],), (["never", "w59", "w7", "w0"],), (["W1", "other", ""],), (["no", None, "w5"],), ([],), (None,)]
    df = spark.createDataFrame(rows, "tokens array<string>")
    for measure in (S.token_class, S.opinion_words):
        found = df.select(measure(F.col("tokens"), S.word_weights(weights)), measure(F.col("tokens"), mapped)).collect()
        assert [r[0] for r in found] == [r[1] for r in found]


def test_timed_scoring_equals_plain_scoring(spark, lexicon):
    texts = ["I love it! A good day.", "It is not good.", "", None, "Awful, I hate it. A bad day.", "..."]
    df = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    plain = {r.id: (r.score, r.label) for r in scoring.score_text(df, lexicon).collect()}
    key, loader = timing.lexicon_loader(lexicon)
    timed = timing.score_with_timing(df, key, loader).collect()
    assert {r.id: (r.score, r.label) for r in timed} == plain
    assert all(r.inference_ms is not None and r.inference_ms >= 0 for r in timed)
