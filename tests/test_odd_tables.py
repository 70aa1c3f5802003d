"""Jobs over the small copy of the tables with nulls, repeated rows and repeated keys."""

import os

import pytest
from pyspark.sql import functions as F

from moodflow.plans import queries as Q


@pytest.fixture(scope="module")
def odd(data_root):
    path = f"{data_root}/odd"
    if not os.path.isdir(path):
        pytest.skip("no odd tables next to the scale folders")
    return path


def test_counts_sum_to_valid_labelled_documents(spark, odd):
    docs = Q._docs(spark, odd)
    valid = docs.where((F.col("arrival_ms") >= 1) & F.col("label").isNotNull()).count()
    assert sum(r.n for r in Q.sentiment_counts(spark, odd).collect()) == valid
    assert sum(r.n for r in Q.daily_sentiment_counts(spark, odd).collect()) == valid


def test_one_row_per_key_after_dedupe_and_upsert(spark, odd):
    deduped = Q.dedupe_redelivered_messages(spark, odd)
    keys = Q._records(spark, odd).select("shard_id", "seq_no").distinct().count()
    assert deduped.count() == keys
    assert deduped.select("shard_id", "seq_no").distinct().count() == keys
    merged = Q.upsert_scored_messages(spark, odd)
    assert merged.count() == keys


def test_every_record_scored_once(spark, odd):
    records = Q._records(spark, odd).count()
    scored = Q.score_messages(spark, odd)
    assert scored.count() == records
    assert scored.where(F.col("label").isNull()).count() == 0


def test_treemap_and_copies(spark, odd):
    tree = Q.sentiment_treemap(spark, odd).collect()
    if tree:
        assert abs(sum(r.share for r in tree) - 1.0) < 1e-9
    copies = Q.dedupe_result_documents(spark, odd).agg(F.sum("copies")).first()[0]
    from moodflow.sources.tables import read_table

    assert copies == read_table(spark, odd, "sentiment_docs").count()
