"""Learning word weights from made-up labelled messages."""

import random

import pytest
from pyspark.sql import functions as F

from moodflow.operators.learned_lexicon import learn_lexicon
from moodflow.operators.scoring import score_text

TRUE = {"gut": 1, "super": 2, "mies": -1}
FILLERS = ["board", "chip", "today", "with", "our", "cloud", "kernel"]


@pytest.fixture(scope="module")
def kept(spark):
    return spark.createDataFrame([("awful", -2), ("gut", 1), ("no match", 2)], "token string, weight int")


def test_weights_behind_the_labels_are_found(spark, kept):
    draw = random.Random(3)
    texts = [" ".join([*draw.choices(FILLERS, k=4), draw.choice([*TRUE, "chip"])]).capitalize() + "!" for _ in range(1500)]
    truth = spark.createDataFrame(list(TRUE.items()), "token string, weight int")
    documents = score_text(spark.createDataFrame([(t,) for t in texts], "text string"), truth).withColumnRenamed("label", "stored_label")
    odd = spark.createDataFrame([(None, "POSITIVE"), ("", "NOT_UNDERSTOOD"), ("gut", "no such label")], "text string, stored_label string")
    found = learn_lexicon(documents.select("text", "stored_label").unionByName(odd), kept).collect()
    assert {r.token: r.weight for r in found} == TRUE
    held = {word: sum(word in text.lower() for text in texts) for word in TRUE}
    assert {r.token: r.n_docs for r in found} == held | {"gut": held["gut"] + 1}


def test_few_documents_leave_the_kept_lexicon(spark, kept):
    one = spark.createDataFrame([("Gut, gut.", "POSITIVE")], "text string, stored_label string")
    for documents, n in ((one, 1), (one.where(F.lit(False)), 0)):
        assert {tuple(r) for r in learn_lexicon(documents, kept).collect()} == {("awful", -2, 0), ("gut", 1, n)}
