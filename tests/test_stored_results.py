"""How results are stored, and tables that are folders of part files."""

import datetime

import pytest

from moodflow.plans import queries
from moodflow.schemas import LEXICON, STREAM_MESSAGES
from moodflow.sources.tables import read_table
from moodflow.streaming import jobs

DAY = datetime.datetime(2026, 9, 1, 12)


@pytest.fixture
def landed(spark, tmp_path):
    """Messages made up for the test, landed as a folder of several files."""
    texts = [r'"I \"love\" it.\nBest day"', '"bad"', '"so so"', "raw text", None]
    rows = [
        (i, "shardId-000000000000", "abcde", text and text.encode(), DAY + datetime.timedelta(days=i), DAY)
        for i, text in enumerate(texts)
    ]
    spark.createDataFrame(rows, STREAM_MESSAGES).repartition(3).write.parquet(f"{tmp_path}/stream_messages.parquet")
    spark.createDataFrame([("love", 2), ("bad", -1)], LEXICON).write.parquet(f"{tmp_path}/lexicon.parquet")
    return str(tmp_path)


def test_backfill_replaces_days_that_are_gone(spark, landed, tmp_path):
    scored = jobs.scored_messages(read_table(spark, landed, "stream_messages"), read_table(spark, landed, "lexicon"))
    stored = jobs.stored_layout(scored)
    queries.write_backfill(stored, f"{tmp_path}/results")
    queries.write_backfill(stored.where("seq_no < 2"), f"{tmp_path}/results")
    assert spark.read.parquet(f"{tmp_path}/results").count() == 2


def test_saved_cut_off_is_kept_by_a_restart(spark, tmp_path):
    first = jobs.saved_start_at(spark, f"{tmp_path}/state", "2026-09-15 00:00:00")
    assert jobs.saved_start_at(spark, f"{tmp_path}/state", None) == first == "2026-09-15 00:00:00"
