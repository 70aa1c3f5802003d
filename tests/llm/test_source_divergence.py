"""The comparison of sources equals a plain computation over the same rows."""

import re
from collections import Counter, defaultdict

import pytest

from moodflow.llm import source_divergence as D

SCHEMA = "note string, lang string, source string, text string"
TERM = re.compile("[^\\x00-\\x40\\x5B-\\x60\\x7B-\\x7F]+")


def _lower(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text)


def plain_divergence(rows, min_documents=3, top_terms=200):
    """The same result by dictionaries: {(lang, source, part, item): (value, rank)}."""
    counts, holders = defaultdict(Counter), defaultdict(Counter)
    for _, lang, source, text in rows:
        terms = TERM.findall(_lower(text or ""))
        counts[lang or "", source or ""].update(terms)
        holders[lang or ""].update(set(terms))
    found = {}
    for lang in {lang for lang, _ in counts}:
        kept = [t for t, n in holders[lang].items() if n >= min_documents]
        groups = {source: n for (own, source), n in counts.items() if own == lang}

        def shares(n, kept=kept):
            total = sum(n[t] for t in kept) + len(kept)
            return {t: 1 + 10**9 * (n[t] + 1) // total for t in kept}

        usual = shares(sum(groups.values(), Counter()))
        share = {source: shares(n) for source, n in groups.items()}
        for source, p in share.items():
            pairs = [(-sum((p[t] - q[t]) ** 2 // q[t] for t in kept), other.encode()) for other, q in share.items() if other != source]
            terms = [(-((p[t] - usual[t]) ** 2 // usual[t]), t.encode()) for t in kept if groups[source][t] and p[t] > usual[t]]
            for part, ranked in (("pair", sorted(pairs)), ("term", sorted(terms)[:top_terms])):
                for rank, (value, item) in enumerate(ranked, 1):
                    found[lang, source, part, item.decode()] = (-value, rank)
    return found


def compared(frame):
    rows = frame.collect()
    found = {(r.lang, r.source, r.part, r.item): (r.value, r.rank) for r in rows}
    assert len(found) == len(rows)
    return found


ROWS = [
    ("x", "en", "a", "The cat sat on the mat. THE Cat, the cat!"),
    ("x", "en", "a", "the cat-cat the"),
    ("x", "en", "b", "the\tdog\nsat the"),
    ("x", "en", "b", "Cat; dog"),
    ("x", "en", "c", "dog? Ünder ÜNDER \U0001f600 the"),
    ("x", "en", "c", None),
    ("x", "en", "no words", "1234 -- 56"),
    ("x", "en", None, "the dog,cat"),
    ("x", "de", "a", "der Hund"),
    ("x", "de", "b", "die Katze"),
    ("x", None, "a", "one one one"),
    ("x", None, "a", "one"),
    ("x", None, "b", "two one"),
    ("x", "fr", "alone", ""),
]


@pytest.mark.parametrize("min_documents", [1, 2, 3])
def test_equals_a_plain_computation(spark, min_documents):
    # Repeated rows count as documents of their own.
    rows = ROWS + ROWS[2:4] + [("x", "en", "a", "word" + "-long" * 30000)]
    found = compared(D.source_divergence(spark.createDataFrame(rows, SCHEMA), min_documents=min_documents))
    assert found == plain_divergence(rows, min_documents)
    assert found["en", "a", "pair", "b"][0] > 0


def test_sources_and_terms_in_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(D, "BLOCK_TERMS", 3)
    monkeypatch.setattr(D, "BLOCK_SOURCES", 2)
    rows = ROWS * 3
    assert compared(D.source_divergence(spark.createDataFrame(rows, SCHEMA), top_terms=2)) == plain_divergence(rows, top_terms=2)


def test_terms_spread_over_rare_chunks(spark):
    # Each chunk is in one or two documents, the term in three of them.
    rows = [("x", "en", "a", text) for text in ("word. both!", "word, both!", "word; both?", "two( two)", "two[")]
    kept = {key[3] for key in plain_divergence(rows, 3) if key[2] == "term"}
    assert compared(D.source_divergence(spark.createDataFrame(rows, SCHEMA))) == plain_divergence(rows)
    terms = D.kept_terms(D.count_terms(spark.createDataFrame(rows, SCHEMA)))
    assert {row.term for row in terms.collect()} == {"word", "both"} and kept <= {"word", "both"}


def test_empty_table(spark):
    assert D.source_divergence(spark.createDataFrame([], SCHEMA)).collect() == []


def test_whole_table(spark, sf0001):
    documents = spark.read.parquet(f"{sf0001}/documents.parquet")
    rows = documents.select("doc_id", "lang", "source", "text").collect()
    assert compared(D.source_divergence(documents)) == plain_divergence(rows)
