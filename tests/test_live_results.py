"""Result documents, published posts and live panels: streams against batch, also after restarts.

All records and posts here are made up for the tests.
"""

import datetime as dt
import random
import uuid

import pytest
from pyspark.sql import functions as F

from moodflow.functions.sentiment import LABELS
from moodflow.operators import dedupe
from moodflow.operators.filters import original_topic_posts
from moodflow.operators.timing import lexicon_loader
from moodflow.plans import panels as P
from moodflow.schemas import SEARCH_PAGES, STREAM_MESSAGES
from moodflow.sources.tables import flatten_search_pages
from moodflow.streaming import documents as D
from moodflow.streaming import jobs as J
from moodflow.streaming import panels as L

PAYLOADS = [b'"I love it! A good day."', b'"A bad day."', b'"It ships today."', None, b"", b'"bad \\x"', b"raw text", b"\xff\xfe"]


@pytest.fixture
def folder(tmp_path):
    return lambda name: str(tmp_path / f"{name}-{uuid.uuid4().hex[:8]}")


@pytest.fixture(scope="module")
def lexicon(spark):
    return spark.createDataFrame([("love", 2), ("good", 1), ("bad", -1)], "token string, weight int")


def run(query):
    query.awaitTermination()
    assert query.exception() is None


def rows_of(frame):
    return sorted(map(tuple, frame.collect()), key=repr)


@pytest.mark.parametrize("fmt", ["parquet", "json"])
def test_documents_of_a_stream_equal_batch_scores(spark, lexicon, folder, fmt):
    landing, index, checkpoint = folder("landing"), f"{folder('indices')}/sentiments-live", folder("checkpoint")
    at = dt.datetime(2026, 9, 1, 12, 0, 0, 1999)
    records = [(i, "shard-0", "abcde", PAYLOADS[i % 8], [at, None, dt.datetime(1970, 1, 1)][i % 3], at) for i in range(40)]
    for part in (records[:15], records[15:30], records[30:]):
        spark.createDataFrame(part, STREAM_MESSAGES).coalesce(1).write.mode("append").parquet(landing)
        stream = spark.readStream.schema(STREAM_MESSAGES).option("maxFilesPerTrigger", 1).parquet(landing)
        run(D.start_document_stream(stream, lexicon_loader(lexicon), index, checkpoint, fmt))
    found = D.read_documents(spark, index, fmt)
    scored = J.scored_messages(spark.createDataFrame(records, STREAM_MESSAGES), lexicon)
    raw = scored.select(F.expr("make_valid_utf8(cast(data as string))"), "label", F.unix_millis("arrival_ts"))
    assert rows_of(found.select("text", "label", "arrival_ms")) == rows_of(raw)
    assert found.where("inference_ms is null or inference_ms < 0").count() == 0
    fresh = P.label_counts(scored.where(F.col("arrival_ts") >= F.lit(J.VALID_ARRIVAL).cast("timestamp")))
    assert rows_of(P.sentiment_counts(found)) == rows_of(fresh)


def test_posts_reach_the_documents_once(spark, lexicon, folder):
    landing, stream, index = folder("pages"), folder("stream"), folder("indices")
    checkpoints = folder("publish"), folder("score")

    def page(number):
        texts = ["  good #Arm news ", "bad @arm \"day\"", "no topic", "RT #arm", None]
        posts = [(f"p{i % 7}", text, "en", text == "RT #arm", None) for i, text in enumerate(texts)]
        return number, dt.datetime(2026, 9, 1, number), 200, None, posts, None

    for first in (0, 3):
        spark.createDataFrame([page(n) for n in range(first, first + 3)], SEARCH_PAGES).write.mode("append").parquet(landing)
        posts = original_topic_posts(flatten_search_pages(spark.readStream.schema(SEARCH_PAGES).parquet(landing)))
        run(D.start_publishing(posts, stream, checkpoints[0], "seed"))
        run(D.start_document_stream(D.read_published(spark, stream), lexicon_loader(lexicon), index, checkpoints[1]))
    found = D.read_documents(spark, index)
    assert {(r.text, r.label): r["count"] for r in found.groupBy("text", "label").count().collect()} == {
        ('"good #Arm news"', "POSITIVE"): 6, ('"bad @arm \\"day\\""', "NEGATIVE"): 6,
    }
    messages = spark.read.schema(STREAM_MESSAGES).option("recursiveFileLookup", "true").parquet(stream).orderBy("seq_no").collect()
    assert len({m.seq_no for m in messages}) == 12 and [m.arrival_ts for m in messages] == sorted(m.arrival_ts for m in messages)
    assert all(None not in m for m in messages)


def test_a_batch_is_published_once(spark, folder):
    posts = spark.createDataFrame([(1, 0, "p", "text", dt.datetime(2026, 9, 1))], "page_id long, position int, post_id string, text string, arrival_ts timestamp")
    stream = folder("stream")
    assert [D.publish_posts(posts, stream, "seed", number) for number in (0, 0, 1)] == [1, 0, 1]


def _scored(n_texts):
    draw = random.Random(n_texts)
    texts = [None, "", *[f"text {i}" for i in range(n_texts)]]
    at = lambda: draw.choice([None, 0, draw.randrange(1, 50), 1_789_430_400_000 + draw.randrange(86_400_000)])
    return [[(draw.choice(texts), draw.choice(LABELS), at()) for _ in range(draw.choice((1, 60, 300)))] for _ in range(5)]


@pytest.mark.parametrize("n_texts", [2, 40, 200])
@pytest.mark.parametrize(
    ("follow", "panel", "options"),
    [
        (L.start_recent_messages, P.recent_messages, {}),
        (L.start_treemap, P.sentiment_treemap, {}),
        (L.start_sentiment_rate, P.sentiment_rate, {"start": "2026-09-15T00:00:00", "end": "2026-09-16T00:00:00"}),
    ],
)
def test_live_panels_equal_batch_panels(spark, folder, follow, panel, options, n_texts):
    schema, landing, target, checkpoint = "text string, label string, arrival_ms long", folder("scored"), folder("panel"), folder("checkpoint")
    rows = []
    for part in _scored(n_texts):
        rows += part
        spark.createDataFrame(part, schema).coalesce(1).write.mode("append").parquet(landing)
        run(follow(spark.readStream.schema(schema).parquet(landing), target, checkpoint, **options))
    got, want = J.read_panel(spark, target), panel(spark.createDataFrame(rows, schema), **options)
    assert got.columns == want.columns and rows_of(got) == rows_of(want)


def test_a_deduped_stream_equals_the_batch_result(spark, folder):
    landing, target, checkpoint = folder("landing"), folder("deduped"), folder("checkpoint")
    draw = random.Random(5)
    at = lambda day: dt.datetime(2026, 9, day, draw.randrange(2))
    rows = []
    for day in (1, 1, 3, 4, 20):  # ties across triggers, redeliveries within three days and long after
        part = [(draw.randrange(40), f"shard-{draw.randrange(2)}", "abcde", draw.choice(PAYLOADS), draw.choice([None, at(1), at(2)]), at(day)) for _ in range(60)]
        rows += part + part[:5]
        spark.createDataFrame(part + part[:5], STREAM_MESSAGES).coalesce(1).write.mode("append").parquet(landing)
        run(dedupe.start_dedupe_stream(spark.readStream.schema(STREAM_MESSAGES).parquet(landing), target, checkpoint))
    found = dedupe.read_deduped(spark, target)
    assert rows_of(found) == rows_of(dedupe.dedupe_redelivered_messages(spark.createDataFrame(rows, STREAM_MESSAGES)))
    assert spark.read.parquet(target).where("batch > 1 and batch < 4 and landed_date > '2026-09-01'").count() < 60
