"""Languages are told apart by known words, then by ever shorter runs of characters."""

import itertools
import tracemalloc

import numpy as np
import pytest

from moodflow.llm import language_id as L
from moodflow.llm import words as W

COUNTS = [("en", "the", 50), ("en", "house", 5), ("en", "thing", 4), ("de", "der", 40), ("de", "haus", 5), ("de", "straße", 3), ("de", "the", 1)]


def _runs_of(word, length):
    """Runs of characters with marks where they touch the start or end of the word."""
    last = len(word) - length
    return [("^" * (i == 0) + word[i : i + length] + "$" * (i == last)) for i in range(last + 1)]


def plain_scores(counts, languages, word):
    """The score of one word in each language, from dictionaries."""

    def log_share(table, key):
        return np.array([np.log((table[lang].get(key, 0) + 0.5) / sum(n + 0.5 for n in table[lang].values())) for lang in languages])

    def tables(runs):
        table = {lang: {run: 0.0 for _, other, _ in counts for run in runs(other)} for lang in languages}
        for lang, other, n in counts:
            for run in runs(other):
                table[lang][run] += runs.weight(n)
        return table

    def whole(other):
        return [other]

    whole.weight = float
    table = tables(whole)
    if word in table[languages[0]]:
        return log_share(table, word)
    for length in range(5, 0, -1):

        def cut(other, length=length):
            return _runs_of(other, length)

        cut.weight = np.log1p
        table = tables(cut)
        if found := [run for run in cut(word) if run in table[languages[0]]]:
            return np.mean([log_share(table, run) for run in found], axis=0)
    return np.zeros(len(languages))


def test_word_scores_equal_a_plain_version():
    model = L.build_model(COUNTS)
    assert model.languages == ["en", "de"]
    text = "the thehouse strass straßen q ß haus thingy zz éé"
    data = np.frombuffer(text.encode(), np.uint8)
    words = W.find_words(data, np.array([0, len(data)]), W.LETTERS)
    found = L._word_scores(model, data, words)
    assert np.allclose(found, [plain_scores(COUNTS, model.languages, word) for word in text.split()], atol=1e-5)


def test_building_a_model_takes_little_memory():
    # Made-up words of 25 letters.
    made_up = itertools.islice(itertools.product("abcdefghij", repeat=5), 80_000)
    counts = [(lang, "longwords" * 2 + "ab" + "".join(letters), 1) for letters, lang in zip(made_up, itertools.cycle(["en", "de"]))]
    tracemalloc.start()
    model = L.build_model(counts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(model.words.keys) == len(counts)
    assert peak < 80e6


def test_model_of_labelled_rows_and_odd_texts(spark):
    schema = "score string, lang string, text string"
    labelled = [("x", "en", "The house, the thing; the end"), ("x", "de", "Der Hund und das Haus"), ("x", None, "rien"), ("x", "fr", None)]
    model = spark.sparkContext.broadcast(L.train_language_model(spark.createDataFrame(labelled * 2, schema)))
    assert set(model.value.languages) == {"en", "de"}
    texts = ["THE HOUSE", "das Haus", "Hunde", None, "", "123 !? \U0001f600", "日本", "the " * 200_000]
    rows = spark.createDataFrame([("x", None, text) for text in texts], schema)
    found = [r.found for r in rows.select(L.predict_language(rows.text, model).alias("found")).collect()]
    assert [r.lang for r in found] == ["en", "de", "de", "und", "und", "und", found[6].lang, "en"]
    assert found[6].lang in ("en", "de") and all(0 <= r.score <= 1 for r in found)


def test_no_labelled_rows(spark):
    empty = spark.createDataFrame([], "lang string, text string")
    model = spark.sparkContext.broadcast(L.train_language_model(empty))
    rows = spark.createDataFrame([("some text",)], "text string")
    assert rows.select(L.predict_language(rows.text, model).alias("found")).first().found.lang == "und"
    assert empty.select(L.predict_language(empty.text, model)).collect() == []


@pytest.mark.parametrize("words", [L.MODEL_WORDS, 400])
def test_accuracy_on_held_out_documents(spark, sf001, words):
    documents = spark.read.parquet(f"{sf001}/documents.parquet")
    model = L.train_language_model(documents.where("doc_id % 5 <> 0"), model_words=words)
    shared = spark.sparkContext.broadcast(model)
    rest = documents.where("doc_id % 5 = 0 and lang is not null and text rlike '[a-z]'")
    found = rest.select("lang", L.predict_language(rest.text, shared).alias("found")).collect()
    assert np.mean([row.lang == row.found.lang for row in found]) > 0.97
