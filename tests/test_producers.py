"""Producer-side steps: sampling, partition keys, landed files, crawl chains.

Every row here is made up for the tests.
"""

import datetime as dt
import hashlib

from pyspark.sql import functions as F
from moodflow.operators import crawl, payloads, sampling
from moodflow.sources import tables


def h(seed, ident):
    return int(hashlib.md5(f"{seed}:{ident}".encode()).hexdigest()[:8], 16)


def test_sample_with_replacement_matches_brute_force(spark):
    lines = spark.createDataFrame([(i * 10 + 3, f"line {i}") for i in range(37)], "line_id bigint, text string")
    got = sorted((r.draw, r.line_id) for r in sampling.sample_with_replacement(lines, 500, "replay").collect())
    ids = sorted(i * 10 + 3 for i in range(37))
    assert got == [(i, ids[h("replay", i) % 37]) for i in range(500)]
    # Same answer whatever the partitioning.
    again = sampling.sample_with_replacement(lines.repartition(7), 500, "replay")
    assert sorted((r.draw, r.line_id) for r in again.collect()) == got


def test_partition_keys_match_brute_force(spark):
    posts = spark.createDataFrame([(str(i),) for i in range(200)] + [("42",)], "post_id string")
    out = payloads.assign_partition_keys(posts, "post_id", "search").collect()
    for row in out:
        value = h("search", row.post_id) % 26**5
        letters = ""
        for _ in range(5):
            letters = chr(ord("a") + value % 26) + letters
            value //= 26
        assert row.partition_key == letters
        digest = int(hashlib.md5(letters.encode()).hexdigest(), 16)
        assert row.shard == (0 if digest < 2**127 else 1)


def test_text_corpus_keeps_every_physical_line(spark, tmp_path):
    path = tmp_path / "replay_00001.csv"
    path.write_bytes('id,text\n1,"a, b"\n\n2,café\r\nlast'.encode())
    corpus = tables.read_text_corpus(tables.read_text_files(spark, str(path)))
    got = [r.text for r in corpus.orderBy("line_no").collect()]
    assert got == ["id,text", '1,"a, b"', "", "2,café", "last"]


def test_search_pages_from_json(spark, tmp_path):
    path = tmp_path / "pages.json"
    path.write_text(
        '{"page_id": 1, "http_status": 200, "data":[{"id":"a","text":" Good. ","lang":"en"},{"id":"b","text":"Bon.","lang":"fr"}],"meta":{"next_token":"p2"}}\n'
        '{"page_id": 2, "http_status": 200, "meta":{}}\n'
        '{"page_id": 3, "http_status": 429}\n'
    )
    posts = tables.flatten_search_pages(tables.read_search_pages_json(spark, str(path)))
    rows = posts.collect()
    assert [(r.page_id, r.position, r.post_id) for r in rows] == [(1, 0, "a"), (1, 1, "b")]
    assert posts.where(F.col("lang") == "en").count() == 1


def page(pid, minute, request, nxt):
    return (pid, dt.datetime(2026, 9, 1, 0, minute), 200, request, [], (nxt, 0))


def test_crawl_chain_positions_small(spark):
    from moodflow.schemas import SEARCH_PAGES

    rows = [
        page(1, 0, None, "t1"), page(2, 1, "t1", "t2"), page(3, 2, "t2", "t3"), page(4, 3, "t3", None),
        page(5, 10, None, "t1"),  # a restarted crawl offers the same first cursor
        page(6, 11, "t1", None),
        page(7, 12, None, None),
    ]
    frame = spark.createDataFrame(rows, SEARCH_PAGES)
    found = crawl.crawl_chain_positions(frame).collect()
    got = {r.page_id: (r.chain_start, r.position) for r in found}
    assert got == {1: (1, 0), 2: (1, 1), 3: (1, 2), 4: (1, 3), 5: (5, 0), 6: (5, 1), 7: (7, 0)}
    assert {r.page_id for r in found if r.refetch} == {5, 6, 7}


def test_line_numbers_across_many_splits(spark, tmp_path):
    lines = [f"line {i} " + "x" * (i * 7 % 80) for i in range(3000)]
    path = tmp_path / "replay_00002.csv"
    path.write_text("\n".join(lines))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        assert spark.read.text(str(path)).rdd.getNumPartitions() > 10
        rows = tables.read_text_files(spark, str(path)).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert sorted((r.line_no, r.line) for r in rows) == [(i + 1, line) for i, line in enumerate(lines)]
    assert {r.file_name for r in rows} == {"replay_00002.csv"}


def test_publish_and_read_back_through_files(spark, tmp_path):
    from moodflow.functions.text import encode_json_string
    from moodflow.operators.payloads import message_text
    from moodflow.sources import connectors

    texts = ["A good day.", 'quote " and \\ slash', "ünïcode ✓", ""]
    posts = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "post_id bigint, text string")
    messages = payloads.assign_partition_keys(posts, "post_id", "search").select(
        F.col("post_id").alias("seq_no"),
        F.lit("shard-0").alias("shard_id"),
        "partition_key",
        encode_json_string(F.col("text")).alias("data"),
        F.current_timestamp().alias("arrival_ts"),
        F.current_timestamp().alias("landed_ts"),
    )
    target = str(tmp_path / "stream")
    connectors.publish_messages(messages, "json", target)
    back = connectors.read_message_stream(spark, "json", path=target, streaming=False)
    got = sorted((r.seq_no, r.text) for r in back.select("seq_no", message_text(F.col("data")).alias("text")).collect())
    assert got == list(enumerate(texts))
