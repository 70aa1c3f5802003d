"""Benchmark passages found by the index against a plain search."""

import random
import re

import numpy as np
import pytest

from moodflow.llm import decontamination
from moodflow.llm.decontamination import find_passages, remove_passages
from moodflow.llm.fm_index import FMIndex

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
DOCUMENTS = "doc_id long, text string, hits string"
ITEMS = "item_id long, text string"


def _words(text: str | None) -> list[str]:
    return WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def _expected(text: str | None, items: list[tuple[int, str | None]], width: int = 10) -> tuple:
    words, hit, found = _words(text), set(), set()
    for item, of_item in items:
        wanted = _words(of_item)
        for i in range(max(1, len(wanted) - width + 1) if wanted else 0):
            phrase = wanted[i : i + width]
            for at in range(len(words) - len(phrase) + 1):
                if words[at : at + len(phrase)] == phrase:
                    hit.update(range(at, at + len(phrase)))
                    found.add(str(item))
    return len(words), len(hit), sorted(found)


def _made_up() -> tuple[list, list]:
    """Texts of few distinct words, so that phrases recur, overlap and stop short."""
    draw = random.Random(5)
    say = lambda n, letters="abc": " ".join(draw.choices(letters, k=n))
    items = [(i, say(n)) for i, n in enumerate((3, 10, 11, 25, 40))] + [(90, None), (91, ""), (92, "Ünï Çode 5x"), (2, say(12))]
    texts = [None, "", "...", "ünï çode 5x", "ÜNÏ çode 5X", say(5), say(400), say(3000), say(500, "abcdef")]
    texts += [f"{say(20, 'xyz')}, {text}! {say(20, 'xyz')}" for _, text in items[:5]]
    texts += [texts[6], "a-b-c " * 30, "é" * 50_000]
    return list(enumerate(texts)), items


@pytest.mark.parametrize("block_words", [decontamination.BLOCK_WORDS, 10])
def test_hits_equal_those_of_a_plain_search(spark, monkeypatch, block_words):
    monkeypatch.setattr(decontamination, "BLOCK_WORDS", block_words)
    texts, items = _made_up()
    documents = spark.createDataFrame([(i, text, "clash") for i, text in texts], DOCUMENTS)
    found = find_passages(documents, spark.createDataFrame(items, ITEMS)).select("doc_id", "hits.*").collect()
    assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in found} == {i: _expected(t, items) for i, t in texts}


def test_passages_are_cut_out(spark):
    passage = "one two three four five six seven eight nine ten eleven"
    texts = [f"Été: {passage}. Rest", passage.upper(), "clean text", None, passage[:30]]
    documents = spark.createDataFrame([(i, text, "x") for i, text in enumerate(texts)], DOCUMENTS)
    left = remove_passages(documents, spark.createDataFrame([(1, passage)], ITEMS))
    assert left.columns == documents.columns
    assert {r.doc_id: r.text for r in left.collect()} == {0: "Été: . Rest", 2: "clean text", 3: None, 4: passage[:30]}


def test_texts_are_searched_once_to_cut_passages_out(spark):
    documents = spark.range(9).selectExpr("id AS doc_id", "concat('text ', id) AS text")
    left = remove_passages(documents, spark.createDataFrame([(1, "text 1")], ITEMS))
    assert left._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1


def test_no_rows_and_no_items(spark):
    documents, items = spark.createDataFrame([(1, "a b", "x")], DOCUMENTS), spark.createDataFrame([], ITEMS)
    assert [r.n_hit for r in find_passages(documents, items).select("hits.*").collect()] == [0]
    assert find_passages(documents.limit(0), items).count() == 0


def test_index_locates_every_occurrence():
    draw = np.random.default_rng(1)
    symbols = draw.integers(0, 4, 3000)
    symbols[-1] = 0
    index = FMIndex(symbols, 4)
    for phrase in ([1], [2, 3], [1, 1, 2], [3, 3, 3, 3, 3]):
        low, high = index.search(np.array([phrase]))
        where = np.flatnonzero((np.lib.stride_tricks.sliding_window_view(symbols, len(phrase)) == phrase).all(axis=1))
        assert sorted(index.locate(np.arange(low[0], high[0]))) == where.tolist()
