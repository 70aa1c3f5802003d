"""Day-to-day jobs, mood alerts and search against plain Python versions.

All posts, records and documents here are made up for the tests.
"""

import datetime as dt
import math
import random
from collections import Counter, defaultdict

import pytest
import regex
from pyspark.sql import functions as F

from moodflow.functions.sentiment import SENTENCE_PATTERN, TOKEN_PATTERN
from moodflow.operators import search
from moodflow.operators.payloads import message_text
from moodflow.operators.scoring import score_text
from moodflow.plans import trends
from moodflow.schemas import SEARCH_PAGES, STREAM_MESSAGES
from moodflow.sources.tables import flatten_search_pages
from moodflow.streaming import alerts
from moodflow.streaming.jobs import read_panel

WEIGHTS = {"love": 2, "good": 1, "bad": -1, "awful": -2, "plain": 0}
WORDS = ["love", "good", "bad", "awful", "plain", "not", "never", "chip", "#Arm", "#arm", "@you", "Ünder", "don't", "x.", "y!", "\n"]
START = dt.datetime(2026, 9, 1)


@pytest.fixture(scope="module")
def lexicon(spark):
    return spark.createDataFrame(list(WEIGHTS.items()), "token string, weight int")


def sentences(text):
    return [regex.findall(TOKEN_PATTERN, s.lower()) for s in regex.findall(SENTENCE_PATTERN, text or "")]


def make_text(draw):
    return draw.choice([None, "", " ".join(draw.choices(WORDS, k=draw.randint(1, 12)))])


@pytest.fixture(scope="module")
def pages():
    draw = random.Random(5)
    posts = [
        (draw.choice([str(i), str(i % 40), None]), make_text(draw), draw.choice(["en", "en", "de", None]), draw.choice([True, False, None]),
         draw.choice([None, START + dt.timedelta(hours=draw.randrange(24 * 12))]))
        for i in range(400)
    ]
    rows = []
    for i in range(60):
        data = draw.choice([None, [], draw.choices(posts, k=12), draw.choices(posts, k=12)])
        rows.append((i, START + dt.timedelta(hours=draw.randrange(200)), draw.choice([200, 200, 200, 429]), None, data, None))
    return rows


def test_crawl_usage_equals_a_plain_count(spark, pages):
    expected, seen = defaultdict(lambda: [0] * 5), set()
    for _, fetched, status, _, data, _ in sorted(pages, key=lambda p: (p[1], p[0])):
        row = expected[fetched.date()]
        row[0] += 1
        row[1] += status != 200
        for ident, text, lang, is_retweet, _ in data or [] if status == 200 else []:
            row[2] += 1
            row[3] += ident is not None and ident not in seen
            seen.add(ident)
            row[4] += lang == "en" and not is_retweet and bool(regex.search(r"(?i)(?<![\w#@])#arm(?!\w)", text or ""))
    found = trends.crawl_usage_report(spark.createDataFrame(pages, SEARCH_PAGES)).collect()
    assert {r.day: [*r[1:]] for r in found} == dict(expected)


def test_rising_tags_equal_a_plain_ranking(spark, pages):
    first = {}
    for page_id, fetched, _, _, data, _ in pages:
        for place, post in enumerate(data or []):
            if post[0] is not None:
                first[post[0]] = min(first.get(post[0], ((dt.datetime.max,), None)), ((fetched, page_id, place), post), key=lambda p: p[0])
    counts = Counter()
    for _, (_, text, lang, is_retweet, created) in first.values():
        if lang == "en" and not is_retweet and created:
            counts.update((created.date(), tag) for tag in {t for s in sentences(text) for t in s} if tag[0] in "#@")
    ranked = defaultdict(list)
    for (day, tag), n in counts.items():
        before = sum(counts[day - dt.timedelta(days=k), tag] for k in range(1, 8))
        ranked[day].append((before - 7 * n, tag, n, before))
    expected = {(day, i + 1, *row[1:]) for day, rows in list(ranked.items()) for i, row in enumerate(sorted(rows)[:2])}
    posts = flatten_search_pages(spark.createDataFrame(pages, SEARCH_PAGES))
    assert {tuple(r) for r in trends.rising_hashtags(posts, size=2).collect()} == expected


def test_words_explain_the_change_of_mood(spark, lexicon):
    draw = random.Random(3)
    rows = [((START + dt.timedelta(days=draw.choice([0, 1, 4, 5]))).date(), make_text(draw)) for _ in range(200)]
    rows.append(((START + dt.timedelta(days=9)).date(), None))
    sums, n = defaultdict(Counter), Counter(day for day, _ in rows)
    for day, text in rows:
        for tokens in sentences(text):
            for before, token in zip([None, *tokens], tokens, strict=False):
                if WEIGHTS.get(token):
                    sums[day][token] += WEIGHTS[token] * (-1 if before in ("not", "no", "never") else 1)
    expected, days = {}, sorted(n)
    for old, new in zip(days, days[1:], strict=False):
        change = sum(sums[new].values()) / n[new] - sum(sums[old].values()) / n[old]
        for word in {*sums[old], *sums[new]}:
            now, before = sums[new][word], sums[old][word]
            expected[new, word] = (now, before, pytest.approx(now / n[new] - before / n[old]), pytest.approx(change))
    found = trends.explain_mood_changes(spark.createDataFrame(rows, "day date, text string"), lexicon).collect()
    assert {(r.day, r.word): tuple(r[2:]) for r in found} == expected
    assert len(found) == len(expected)


def test_drift_shares(spark):
    at = lambda day: START + dt.timedelta(days=day)
    ms = lambda day: int(at(day).replace(tzinfo=dt.timezone.utc).timestamp() * 1000)
    scored = spark.createDataFrame([(at(0), "A"), (at(0), "A"), (at(0), "B"), (at(1), "A")], "landed_ts timestamp, label string")
    docs = spark.createDataFrame([("A", ms(0)), ("C", ms(0)), ("C", ms(2)), (None, ms(2)), ("C", 0), ("C", None)], "label string, arrival_ms bigint")
    found = {(r.day.day, r.label): tuple(r[2:]) for r in trends.label_drift_by_day(scored, docs).collect()}
    assert found == {
        (1, "A"): (2, 1, 2 / 3, 0.5), (1, "B"): (1, 0, 1 / 3, 0.0), (1, "C"): (0, 1, 0.0, 0.5),
        (2, "A"): (1, 0, 1.0, None), (3, "C"): (0, 1, None, 1.0),
    }


def test_search_ranks_like_a_plain_version(spark, tmp_path):
    draw = random.Random(8)
    docs = [(f"d{i:03}", text if text is None else f'"{text}"'.replace("\n", "\\n")) for i in range(150) for text in [make_text(draw)]]
    docs += [(f"copy{i}", docs[-1][1]) for i in range(3)]
    tokens = {i: [t for s in sentences(text.replace("\\n", "\n").strip('"')) for t in s] for i, text in docs if text is not None}
    mean = sum(map(len, tokens.values())) / len(tokens)
    expected = []
    for query in ("GOOD #ARM good", "ünder don't", "nowhere", ""):
        scores = Counter()
        for term in {t for s in sentences(query) for t in s}:
            held = sum(term in words for words in tokens.values())
            for i, words in tokens.items():
                if n := words.count(term):
                    rarity = math.log(1 + (len(tokens) - held + 0.5) / (held + 0.5))
                    scores[i] += rarity * n / (n + 1.2 * (0.25 + 0.75 * len(words) / mean))
        best = sorted((-round(score, 6), i) for i, score in scores.items())[:7]
        expected += [(query, place + 1, i, pytest.approx(-score, abs=1e-6)) for place, (score, i) in enumerate(best)]
    index = str(tmp_path / "index")
    search.save_index(spark.createDataFrame(docs, "doc_id string, text string"), index)
    found = search.search(spark, index, ["GOOD #ARM good", "ünder don't", "nowhere", ""], size=7)
    assert sorted(map(tuple, found.collect())) == sorted(expected, key=lambda r: r[:2])
    search.save_index(spark.createDataFrame([], "doc_id string, text string"), str(tmp_path / "none"))
    assert search.search(spark, str(tmp_path / "none"), ["good"]).count() == 0


def _plain_alerts(records):
    """Hourly counts and alerts of stream records, of which only one payload is negative."""
    kept = {}
    for seq_no, shard, _, data, arrival, landed in records:
        rank = (landed, arrival is None, arrival or START, data is None, data or b"")
        kept[shard, seq_no] = min((rank, arrival, data), kept.get((shard, seq_no), (rank, arrival, data)), key=lambda r: r[0])
    hours, bad = Counter(), Counter()
    for _, arrival, data in kept.values():
        if arrival and arrival > dt.datetime(1970, 1, 1):
            hour = arrival.replace(minute=0, second=0, microsecond=0)
            hours[hour] += 1
            bad[hour] += data == b'"bad day"'
    rows = set()
    for hour, n in hours.items():
        day = [hour - dt.timedelta(hours=k) for k in range(1, 25)]
        m, j = sum(hours[h] for h in day), sum(bad[h] for h in day)
        alert = m > 0 and bad[hour] / n - j / m > 2 * math.sqrt(j / m * (1 - j / m) / n)
        rows.add((hour, n, bad[hour], m, j, alert))
    return rows


def test_alerts_follow_late_and_redelivered_records(spark, lexicon, tmp_path):
    draw = random.Random(4)
    records = []
    for i in range(900):
        hour = draw.randrange(60)
        arrival = draw.choice([None, dt.datetime(1970, 1, 1)]) if i % 50 == 0 else START + dt.timedelta(hours=hour, minutes=draw.randrange(60))
        data = b'"bad day"' if draw.random() < (0.6 if hour == 40 else 0.1) else draw.choice([None, b'"good day"', b'"a day"'])
        records.append((draw.randrange(600), f"shard-{i % 2}", "k", data, arrival, START + dt.timedelta(hours=draw.randrange(50))))
    landing, panel, checkpoint = (str(tmp_path / name) for name in ("landing", "panel", "checkpoint"))
    for part in (records[:300], records[300:500], records[500:], records[:100]):
        spark.createDataFrame(part, STREAM_MESSAGES).repartition(2).write.mode("append").parquet(landing)
        stream = spark.readStream.schema(STREAM_MESSAGES).option("maxFilesPerTrigger", 1).parquet(landing)
        scored = score_text(stream.withColumn("text", message_text(F.col("data"), "json")), lexicon)
        query = alerts.start_mood_alerts(scored, panel, checkpoint)
        query.awaitTermination()
        assert query.exception() is None
    found = {tuple(r) for r in read_panel(spark, panel).collect()}
    assert found == _plain_alerts(records)
    assert any(row[-1] for row in found)
