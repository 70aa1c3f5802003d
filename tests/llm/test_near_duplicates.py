"""Near-duplicate groups against all pairs of small, made-up texts."""

import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from moodflow.llm import hyperminhash as H
from moodflow.llm import near_duplicates
from moodflow.llm.components import connected_components
from moodflow.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from moodflow.llm.words import mix

SCHEMA = "doc_id long, text string, component_id string"


def _texts() -> list[tuple[int, str | None]]:
    """Chains of edited copies, exact copies, short texts and odd rows, all made up."""
    draw = random.Random(3)
    vocabulary = [f"word{i}" for i in range(4000)]
    texts: list[str | None] = [None, "", " \n\t ", "one", "ONE", "one two three four", "a b c d e", "A b c d E"]
    for size in (12, 60, 300):
        words = draw.choices(vocabulary, k=size)
        for _ in range(12):
            texts.append(" ".join(words))
            for _ in range(max(1, size // 120)):
                words[draw.randrange(size)] = draw.choice(vocabulary)
    texts += [texts[20], texts[20].upper(), " ".join(draw.choices(vocabulary, k=30_000))]
    ids = draw.sample(range(1000), len(texts))
    return list(zip(ids, texts, strict=True))


def _shingles(text: str | None) -> set:
    words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def _expected(rows: list[tuple[int, str | None]], percent: int) -> dict[int, tuple[int, int, bool]]:
    sets = {i: _shingles(text) for i, text in rows}
    group = {i: i for i in sets}
    for a, b in itertools.combinations(sets, 2):
        if 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) > 0 and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i], group[i] == i) for i in sets}


@pytest.mark.parametrize("percent", [80, 85])
def test_groups_equal_those_of_all_pairs(spark, percent):
    rows = _texts()
    frame = spark.createDataFrame([(i, text, "clash") for i, text in rows], SCHEMA)
    found = group_near_duplicates(frame, percent=percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == _expected(rows, percent)
    assert len(found) == len(rows)


def test_groups_do_not_depend_on_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_TEXTS", 4)
    rows = _texts()
    found = group_near_duplicates(spark.createDataFrame([(i, text, "clash") for i, text in rows], SCHEMA)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == _expected(rows, 80)


def test_copies_are_compared_with_their_hub_only(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_TEXTS", 10)
    words = [f"word{i}" for i in range(300)]
    rows = [(i, " ".join([*words, f"end{i}"]), None) for i in range(100)]
    members = spark.createDataFrame(rows, SCHEMA).select("doc_id", F.arrow_udf(near_duplicates._members, near_duplicates.MEMBER)("text").alias("x"))
    clusters = spark.createDataFrame([(0, i) for i in range(100)], "hub long, id long")
    links = near_duplicates._link_clusters(clusters, members.select(F.col("doc_id").alias("id"), "x.*"), 80).collect()
    assert sorted((r.a, r.b) for r in links) == [(0, i) for i in range(1, 100)]


def test_one_document_of_each_group_stays(spark):
    copy = "the same text of more than five words"
    rows = [(5, copy, "x"), (3, copy, "y"), (3, copy, "y"), (None, copy, "z"), (9, None, None), (8, "other", None)]
    kept = drop_near_duplicates(spark.createDataFrame(rows, SCHEMA))
    assert kept.columns == ["doc_id", "text", "component_id"]
    assert sorted(str(r.doc_id) for r in kept.collect()) == ["3", "8", "9", "None"]


def test_no_rows(spark):
    assert group_near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_components_of_long_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(0, 40)] + [(100, i) for i in range(101, 130)] + [(100, 101), (7, 7), (60, 50)]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    expected = {i: 0 for i in range(1, 41)} | {i: 100 for i in range(101, 130)} | {60: 50}
    assert {r.node: r.component for r in found if r.node != r.component} == expected


@pytest.mark.parametrize("size", [30, 400, 5000])
def test_estimates_are_close_to_the_similarity(size):
    hashes = mix(np.arange(1, 2 * size, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    shared = int(size * 0.9)
    a, b = np.sort(hashes[:size]), np.sort(hashes[size - shared : 2 * size - shared])
    true = shared / (2 * size - shared)
    n = np.array([size])
    guess = H.similarity(H.sketch(a)[None], H.sketch(b)[None], n, n)
    assert abs(guess[0] - true) <= H.margin(true, n)[0]
