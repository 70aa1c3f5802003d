"""Streams against batch: restarts, cut-offs, keyed merges and live panels.

All records here are made up for the tests.
"""

import datetime as dt
import uuid
from fnmatch import fnmatch
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from moodflow.operators import upsert
from moodflow.schemas import STREAM_MESSAGES
from moodflow.streaming import jobs as J

TEXTS = ["I love it! A good day.", "A bad day.", "It ships today.", "", "Awful, I hate it."]
PAYLOADS = [None, b"", b'"bad \\x"', b"raw text", b"\xff\xfe"]


def ts(day, minute=0):
    return dt.datetime(2026, 9, day, 12, minute)


def make_records(n, first_seq=0, day=1, arrival_day=None):
    rows = []
    for i in range(first_seq, first_seq + n):
        text = TEXTS[i % len(TEXTS)]
        data = PAYLOADS[i % len(PAYLOADS)] if i % 7 == 6 else ('"' + text + '"').encode()
        rows.append((i, f"shard-{i % 2}", "abcde", data, ts(arrival_day or day, i % 60), ts(day, i % 60)))
    return rows


@pytest.fixture
def folder(tmp_path):
    def new(name):
        return str(tmp_path / f"{name}-{uuid.uuid4().hex[:8]}")

    return new


@pytest.fixture(scope="module")
def lexicon(spark):
    return spark.createDataFrame([("love", 2), ("good", 1), ("bad", -1), ("hate", -2), ("awful", -2)], "token string, weight int")


def land(spark, rows, path):
    spark.createDataFrame(rows, STREAM_MESSAGES).coalesce(1).write.mode("append").parquet(path)


def batch_result(spark, rows, lexicon):
    frame = spark.createDataFrame(rows, STREAM_MESSAGES)
    return sorted(tuple(r) for r in J.stored_layout(J.scored_messages(frame, lexicon)).select(*J.SCORED_COLUMNS).collect())


def run(query):
    query.awaitTermination()
    assert query.exception() is None
    return query


def test_stream_equals_batch_across_restarts(spark, lexicon, folder):
    landing, results, checkpoint = folder("landing"), folder("results"), folder("checkpoint")
    first, second = make_records(20, 0, day=3), make_records(20, 20, day=4)
    late = make_records(10, 40, day=5, arrival_day=1)  # older arrivals than rows already written
    land(spark, first, landing)
    land(spark, second, landing)

    def stream():
        return spark.readStream.schema(STREAM_MESSAGES).parquet(landing)

    run(J.start_scoring_stream(stream(), lexicon, results, checkpoint))
    land(spark, late, landing)
    run(J.start_scoring_stream(stream(), lexicon, results, checkpoint))
    run(J.start_scoring_stream(stream(), lexicon, results, checkpoint))  # nothing new
    got = sorted(tuple(r) for r in J.read_scoring_results(spark, results).collect())
    assert got == batch_result(spark, first + second + late, lexicon)


def test_bounded_intake_skips_backlog_and_keeps_cutoff(spark, lexicon, folder):
    landing, results, checkpoint = folder("landing"), folder("results"), folder("checkpoint")
    # One file of hundreds of records from days before, and one of the first day from before the cut-off.
    land(spark, make_records(500, 1000, day=9), f"{landing}/landed_date=2026-09-09")
    land(spark, make_records(5, 0, day=15), f"{landing}/landed_date=2026-09-15")
    fresh = [make_records(10, 100 + 10 * k, day=day) for k, day in enumerate((16, 21, 29))]
    for rows, day in zip(fresh[:2], (16, 21), strict=True):
        land(spark, rows, f"{landing}/landed_date=2026-09-{day}")
    query = run(J.start_bounded_scoring_stream(spark, landing, lexicon, results, checkpoint, "2026-09-15 15:00:00", 1))
    assert [p["numInputRows"] for p in query.recentProgress if p["numInputRows"]] == [5, 10, 10]
    land(spark, fresh[2], f"{landing}/landed_date=2026-09-29")
    # The restart passes no cut-off; the saved one applies.
    run(J.start_bounded_scoring_stream(spark, landing, lexicon, results, checkpoint, None, 1))
    got = sorted(tuple(r) for r in J.read_scoring_results(spark, results).collect())
    assert got == batch_result(spark, fresh[0] + fresh[1] + fresh[2], lexicon)


def test_dates_from_a_day_on():
    listed = J.days_from("2026-09-15")[1:-1].split(",")
    days = [dt.date(2026, 1, 1) + dt.timedelta(n) for n in range(1500)] + [dt.date(1999, 12, 31), dt.date(2100, 1, 1)]
    assert [any(fnmatch(str(day), pattern) for pattern in listed) for day in days] == [day >= dt.date(2026, 9, 15) for day in days]


def test_no_records(spark, lexicon, folder):
    landing, results, checkpoint = folder("landing"), folder("results"), folder("checkpoint")
    land(spark, [], landing)
    run(J.start_scoring_stream(spark.readStream.schema(STREAM_MESSAGES).parquet(landing), lexicon, results, checkpoint))
    assert J.read_scoring_results(spark, results).count() == 0


def brute_upsert(batches):
    table = {}
    for batch in batches:
        for row in batch:
            key = (row[1], row[0])
            table.setdefault(key, []).append(row)

    def order(r):
        return (-r[5].timestamp(), (0, r[3]) if r[3] is not None else (1, b""), (0, r[4]) if r[4] else (1, 0))

    return {k: min(v, key=order) for k, v in table.items()}


def test_upsert_keeps_latest_delivery_and_is_idempotent(spark, lexicon, folder):
    table = folder("keyed")
    base = make_records(12, 0, day=2)
    # Redeliveries of some positions, later, some with a different payload.
    again = [(r[0], r[1], r[2], b'"A good day."' if r[0] % 2 else r[3], r[4], ts(6, r[0])) for r in base[:6]]
    tie = [(r[0], r[1], r[2], b'"Awful."', r[4], r[5]) for r in again[:2]]  # same landing, other payload
    batches = [base, again + tie, again + tie]
    for rows in batches:
        upsert.merge_scored_records(spark.createDataFrame(rows, STREAM_MESSAGES), table, lexicon)
    got = {(r.shard_id, r.seq_no): r for r in upsert.read_scored_table(spark, table).collect()}
    want = brute_upsert(batches)
    assert set(got) == set(want)
    scored = J.scored_messages(spark.createDataFrame(list(want.values()), STREAM_MESSAGES), lexicon).collect()
    expected = {(r.shard_id, r.seq_no): (r.text, r.score, r.label) for r in scored}
    for key, row in got.items():
        assert (row.text, row.score, row.label) == expected[key]
        assert row.last_landed_ts == want[key][5]
        assert row.arrival_ts == want[key][4]
    compacted = folder("compacted")
    upsert.compact_scored_table(spark, table, compacted)
    assert spark.read.parquet(compacted).count() == len(want)
    assert {(r.shard_id, r.seq_no): r for r in upsert.read_scored_table(spark, compacted).collect()} == got


def test_a_merge_leaves_stored_files_alone(spark, lexicon, folder):
    table = folder("keyed")
    upsert.merge_scored_records(spark.createDataFrame(make_records(40), STREAM_MESSAGES), table, lexicon)
    before = {path: path.stat().st_mtime_ns for path in Path(table).glob("*.parquet")}
    upsert.merge_scored_records(spark.createDataFrame(make_records(2, day=3), STREAM_MESSAGES), table, lexicon)
    after = {path: path.stat().st_mtime_ns for path in Path(table).glob("*.parquet")}
    assert before and before.items() < after.items()


def test_live_label_counts_match_batch(spark, lexicon, folder):
    landing, panel, checkpoint = folder("landing"), folder("panel"), folder("checkpoint")
    rows = make_records(30, 0, day=2) + [(99, "shard-1", "zzzzz", b'"A good day."', None, ts(2))]
    land(spark, rows, landing)
    stream = spark.readStream.schema(STREAM_MESSAGES).parquet(landing)
    run(J.start_live_label_counts(stream, lexicon, panel, checkpoint))
    got = {(r.label, r.is_other): (r.n, r.total) for r in J.read_panel(spark, panel).collect()}
    scored = J.scored_messages(spark.createDataFrame(rows, STREAM_MESSAGES), lexicon)
    valid = scored.where(F.col("arrival_ts") >= F.lit("1970-01-01 00:00:00.001").cast("timestamp"))
    counts = {r.label: r["count"] for r in valid.groupBy("label").count().collect()}
    assert sum(n for n, _ in got.values()) == sum(counts.values())
    assert {t for _, t in got.values()} == {len(rows)}
    for (label, is_other), (n, _) in got.items():
        if not is_other:
            assert counts[label] == n
