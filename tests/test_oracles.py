"""Jobs compared with their reference SQL run by DuckDB over the same tables (sf0.01)."""

import datetime as dt
import math

import duckdb
import pytest

from moodflow.plans import queries as Q
from moodflow.plans.reference_sql import reference_sql

TABLES = ("stream_messages", "search_pages", "corpus_lines", "sentiment_docs", "lexicon")
SQL = reference_sql()


def norm(value):
    if isinstance(value, float):
        return round(value, 9) if not math.isnan(value) else "nan"
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    if isinstance(value, dict):
        return tuple(norm(v) for v in value.values())
    if hasattr(value, "asDict"):
        return tuple(norm(v) for v in value)
    return value


@pytest.fixture(scope="module")
def duck(sf001):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{sf001}/{name}.parquet')")
    return con


@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql(spark, duck, sf001, name):
    expected = sorted((tuple(norm(v) for v in row) for row in duck.execute(SQL[name]).fetchall()), key=repr)
    frame = getattr(Q, name)(spark, sf001)
    got = sorted((tuple(norm(v) for v in row) for row in frame.collect()), key=repr)
    assert len(got) == len(expected)
    assert got == expected


def test_approx_treemap_within_bounds(spark, sf001):
    from collections import Counter, defaultdict

    exact = Q.sentiment_treemap(spark, sf001).collect()
    approx = Q.approx_sentiment_treemap(spark, sf001).collect()
    winners = {r.label for r in exact if not r.label_other}
    docs = Q._docs(spark, sf001).where("label is not null and arrival_ms is not null and text is not null").collect()
    true = defaultdict(Counter)
    for d in docs:
        true[d.label if d.label in winners else None][d.text] += 1
    # Outer level exact: same buckets with the same totals.
    def totals(rows):
        out = Counter()
        for r in rows:
            out[r.label] += r.n
        return out
    assert totals(approx) == totals(exact)
    for bucket, counts in true.items():
        total = sum(counts.values())
        ranked = sorted(counts.values(), reverse=True)
        fourth = ranked[3] if len(ranked) > 3 else 0
        shown = {r.text: r.n for r in approx if r.label == bucket and not r.text_other}
        for text, n in counts.items():
            if n > fourth + 0.01 * total:
                assert text in shown
        for text, n in shown.items():
            assert abs(n - counts[text]) <= 0.01 * total
    assert abs(sum(r.share for r in approx) - 1.0) < 1e-9
