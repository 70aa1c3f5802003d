"""URL rules, shards, licenses, secrets and revisits on small, made-up tables."""

import datetime
import random
import re
from collections import Counter
from pathlib import Path

import numpy as np
from pyspark.sql import functions as F

from moodflow.llm.hilbert_shards import assign_shards, curve_index, write_shards
from moodflow.llm.license_notices import all_notices
from moodflow.llm.licenses import find_licenses, notice_table
from moodflow.llm.revisits import resolve_revisits
from moodflow.llm.secrets import ASSIGNMENT, find_secrets, redact_secrets, text_key
from moodflow.llm.url_rules import judge_urls, rule_table

RULES = [("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "example.org", "/en/1"), ("block", "a.b", "")]


def _verdict(url: str | None) -> tuple:
    found = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (found[1].lower(), found[2]) if found else ("", "")
    fits = [
        (len(h + p), h + p, verdict)
        for verdict, h, p in RULES
        if (host == h or host.endswith("." + h)) and path.startswith(p)
    ]
    _, rule, verdict = max(fits, default=(0, None, "allow"))
    return host, path, rule, verdict


def test_url_verdicts_equal_plain_ones(spark):
    urls = [
        None, "", "no scheme", "http://", "HTTP://WWW.Example.ORG/es/x?q=/en/1", "https://example.org/en/12#a",
        "https://example.org/en/2", "https://notexample.org/es/", "ftp://org", "x://a.b", "x://c.a.b?u=http://org/",
        "http://b/", "http://" + "a." * 3000 + "org/" + "p" * 9000, "http://example.org/es/\nnext", "http://a.b",
    ]
    pages = spark.createDataFrame([(i, u, "clash", "clash") for i, u in enumerate([*urls, *urls])], "page_id int, url string, rule string, host string")
    found = judge_urls(pages, rule_table(spark, RULES), "page_id").collect()
    assert {r.page_id: tuple(r)[1:] for r in found} == {i: _verdict(u) for i, u in enumerate([*urls, *urls])}
    assert judge_urls(pages, rule_table(spark, RULES).limit(0), "page_id").where("verdict = 'allow'").count() == 2 * len(urls)


def test_neighbours_on_the_curve_touch():
    cells = np.array([(x, y, z) for x in range(8) for y in range(8) for z in range(8)])
    index = curve_index(cells, 3)
    assert sorted(index) == list(range(512))
    assert (np.abs(np.diff(cells[np.argsort(index)], axis=0)).sum(axis=1) == 1).all()


def test_shards_are_even_and_narrow(spark, tmp_path):
    rows = [(i, None if i % 50 == 0 else "hot" if i % 3 else f"s{i % 40}", (i * 7919) % 1000, "x") for i in range(4001)]
    table = spark.createDataFrame(rows, "id long, source string, size long, shard string")
    found = assign_shards(table, ["source", "size"], ["id"], 16).collect()
    assert {r.id for r in found} == set(range(4001))
    sizes = Counter(r.shard for r in found)
    assert sorted(sizes) == list(range(16)) and max(sizes.values()) - min(sizes.values()) <= 1
    assert all(sorted(r.slot for r in found if r.shard == s) == list(range(n)) for s, n in sizes.items())
    spread = [np.ptp([r["size"] for r in found if r.shard == shard]) for shard in range(16)]
    assert np.mean(spread) < 700
    assert assign_shards(table.limit(0), ["source", "size"], ["id"], 16).count() == 0
    same = assign_shards(table.select("id", "source", "size"), ["source", "size"], ["id"], 4)
    write_shards(table.drop("shard"), same, "id", f"{tmp_path}/shards")
    assert spark.read.parquet(f"{tmp_path}/shards").count() == 4001


def test_strings_that_begin_alike_get_cells_of_their_own(spark):
    rows = [(i, f"common_crawl_{'abcd'[i % 4]}") for i in range(400)]
    table = spark.createDataFrame(rows, "id long, source string")
    found = assign_shards(table, ["source"], ["id"], 4).collect()
    assert sorted({(r.shard, r.source) for r in found}) == [(i, f"common_crawl_{'abcd'[i]}") for i in range(4)]


def test_licenses_are_found_by_their_notices(spark):
    filler = "these are other words that say nothing of the kind " * 5
    texts = {
        "MIT": f"{filler} Released under the MIT License. {filler}",
        "GPL-3.0-only": "This work is licensed under the GNU General Public License, version 3.",
        "CC-BY-NC-4.0": f"{filler}\nLICENSED under CC BY-NC 4.0",
        "Apache-2.0": f"{filler * 200} Licensed under the Apache License, Version 2.0",
    }
    rows = [(name, text, "clash") for name, text in texts.items()] + [("none", filler, ""), ("null", None, ""), ("short", "MIT", "")]
    documents = spark.createDataFrame([*rows, rows[0]], "doc_id string, text string, license string")
    found = find_licenses(documents, notice_table(spark)).collect()
    assert sorted((r.doc_id, r.license) for r in found) == sorted((name, name) for name in texts)
    assert find_licenses(documents, notice_table(spark).limit(0)).count() == 0


def _plain_shingles(text):
    words = [word for word in re.split("[^a-z0-9]+", (text or "").lower()) if word]
    return [tuple(words[i : i + 5]) for i in range(len(words) - 4)]


def test_each_notice_is_found_where_a_plain_search_finds_it(spark):
    notices = {
        "A": "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu",
        "B": "one two three four five six seven eight nine ten eleven twelve thirteen",
    }
    draw = random.Random(6)
    texts = [None, "", "alpha beta gamma"]
    for _ in range(60):
        words = draw.choice(list(notices.values())).split()
        for _ in range(draw.randrange(3)):
            words[draw.randrange(len(words))] = draw.choice(["changed", "", "ALPHA"])
        filler = draw.choices(["some", "other", "words", "of", "text"], k=draw.randrange(40))
        texts.append(" ".join([*filler, *words, *filler]))
    expected = set()
    for i, text in enumerate(texts):
        for license, notice in notices.items():
            wanted = set(_plain_shingles(notice))
            share = len(wanted & set(_plain_shingles(text))) / len(wanted)
            if share >= 0.6:
                expected.add((i, license, round(share, 9)))
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    templates = spark.createDataFrame(list(notices.items()), "license string, notice string")
    found = find_licenses(documents, templates, min_containment=0.6).collect()
    assert {(r.doc_id, r.license, round(r.containment, 9)) for r in found} == expected
    assert 0 < len(expected) < 60


def test_common_notices_and_full_texts_name_one_license(spark):
    gnu = (
        "you can redistribute it and/or modify it under the terms of the GNU {} Public License as published by the "
        "Free Software Foundation, either version {} of the License, or (at your option) any later version."
    )
    texts = {
        "MIT": "The code is licensed under the MIT License.",
        "GPL-3.0-or-later": "This program is free software: " + gnu.format("General", "3"),
        "GPL-2.0-or-later": "This program is free software; " + gnu.format("General", "2"),
        "LGPL-3.0-or-later": "This library is free software: " + gnu.format("Lesser General", "3"),
        "LGPL-2.1-or-later": "This library is free software; " + gnu.format("Lesser General", "2.1"),
        "AGPL-3.0-or-later": "This program is free software: " + gnu.format("Affero General", "3"),
        "CC-BY-NC-SA-4.0": "Shared under CC BY-NC-SA 4.0 by its author",
        "CC-BY-ND-4.0": "Under a Creative Commons Attribution-NoDerivatives 4.0 International License",
    } | {license: text for license, text in all_notices() if len(text) > 5000}
    rows = [(name, f"A page of some words. {text}") for name, text in texts.items()]
    documents = spark.createDataFrame(rows, "doc_id string, text string")
    found = find_licenses(documents, notice_table(spark)).collect()
    assert sorted((r.doc_id, r.license) for r in found) == sorted((name, name) for name in texts)


#: Credentials made up for this test; none of them opens anything.
LIVE, COPIED = "f3" * 20, "0123456789abcdef" * 2


def _documents(spark):
    texts = [
        f'é password = "{LIVE}" end', f"token: {COPIED}", f"api_key={COPIED}!", f"see {COPIED}", None, "",
        "token=secret: abcdefghij", "AKIA" + "X" * 12, "AKIAXX", "PassWord:'12345678'", f"token: {COPIED}",
    ]
    rows = [(i, text, f"owner{i % 7}", "clash") for i, text in enumerate(texts)]
    return texts, spark.createDataFrame(rows, "doc_id long, text string, source string, kind string")


def _plain_spans(text: str) -> list[str]:
    kinds = (ASSIGNMENT, 2, 8, "assign"), ("AKIA[A-Z0-9]+", 0, 16, "access"), ("[0-9a-f]+", 0, 32, "hex")
    found = [
        (m.start(), place, f"{kind}:{m.start()}:{m.end()}")
        for place, (pattern, group, least, kind) in enumerate(kinds)
        for m in re.finditer(pattern, text)
        if len(m[group]) >= least
    ]
    return [span for _, _, span in sorted(found)]


def test_secret_spans_equal_plain_ones(spark):
    texts, documents = _documents(spark)
    named = documents.select("doc_id", text_key(F.col("text")).alias("key"))
    found = {r.doc_id: r.spans for r in named.join(find_secrets(documents, max_owners=2), "key", "left").collect()}
    spans = {i: [f"{s.kind}:{s.start}:{s.end}" for s in spans or []] for i, spans in found.items()}
    assert spans == {i: _plain_spans(text or "") for i, text in enumerate(texts)}
    assert all(s.live for s in found[0]) and not any(s.live for s in found[3])
    assert find_secrets(documents.limit(0)).count() == 0


def test_only_live_secrets_are_masked(spark):
    texts, documents = _documents(spark)
    masked = redact_secrets(documents, max_owners=2)
    assert masked.columns == documents.columns
    found = {r.doc_id: r.text for r in masked.collect()}
    assert found[0] == 'é [SECRET]" end' and found[7] == "[SECRET]"
    assert all(found[i] == texts[i] for i in (3, 4, 5, 8))


def test_a_key_that_one_owner_repeats_stays_live(spark):
    # Made-up credentials, as above.
    key, bearer = "AKIA" + "Q7" * 8, "Bearer " + "a1B2" * 6
    rows = [(i, f"page {i % 30}: {key} {bearer}", "one owner") for i in range(60)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string")
    spans = [span for row in find_secrets(documents).collect() for span in row.spans]
    assert {span.kind for span in spans} == {"access", "bearer", "mixed"} and all(span.live for span in spans)
    assert not redact_secrets(documents).where(F.col("text").contains(key) | F.col("text").contains("a1B2")).count()


def test_only_many_owners_make_an_example(spark):
    # Made-up credentials, as above.
    rows = [(f"key: {'a7' * 20}", f"owner {i}") for i in range(3)] + [(f"key: {'b8' * 20}", f"owner {i}") for i in range(10)]
    documents = spark.createDataFrame(rows, "text string, source string")
    found = redact_secrets(documents).groupBy("text").count().collect()
    assert {(r.text, r["count"]) for r in found} == {("key: [SECRET]", 3), (f"key: {'b8' * 20}", 10)}


def test_no_secret_is_written(spark):
    # Made-up credentials, as above.
    key = "AKIA" + "7QZX" * 5
    folder = Path(spark.sparkContext.getCheckpointDir().removeprefix("file:"))
    before = set(folder.rglob("*"))
    find_secrets(spark.createDataFrame([(f"{key} password={key}", "a")], "text string, source string")).collect()
    written = [path for path in set(folder.rglob("*")) - before if path.is_file()]
    assert any(path.stat().st_size for path in written)
    assert not any(key.encode() in path.read_bytes() for path in written)


def test_revisits_take_the_latest_earlier_response(spark):
    at = lambda hour: datetime.datetime(2026, 9, 1) + datetime.timedelta(hours=hour)
    rows = [
        (1, "http://A.example:80/x#top", at(0), 200, {"ETag": '"1"', "Content-Length": "3", "Age": "0"}, "old"),
        (2, "http://a.example/x", at(30), 200, {"etag": 'W/"2"'}, "new"),
        (3, "http://a.example/x", at(20), 304, {"ETag": 'W/"1"', "Content-Length": "0", "Age": "9"}, None),
        (4, "http://a.example/x", at(31), 304, {"ETag": '"2"'}, None),
        (5, "http://a.example/x", at(90), 304, {"ETag": '"3"'}, None),
        (6, "http://a.example/x", at(0), 304, {"ETag": '"1"'}, None),
        (7, "http://a.example/x", at(95), 304, None, None),
        (8, "http://b.example", at(95), 304, {"ETag": '"1"'}, None),
        (9, None, at(95), 304, {"ETag": '"1"'}, None),
        (10, "http://a.example/x", at(32), 500, {}, "error"),
    ]
    schema = "record_id int, url string, captured_at timestamp, status int, headers map<string,string>, body string"
    found = {r.record_id: r for r in resolve_revisits(spark.createDataFrame(rows, schema)).collect()}
    assert {i: (r.outcome, r.response_id, r.body) for i, r in found.items()} == {
        3: ("resolved", 1, "old"), 4: ("resolved", 2, "new"), 5: ("changed", 2, None),
        6: ("no response", None, None), 7: ("unproven", 2, None), 8: ("no response", None, None),
    }
    assert found[3].headers == {"etag": 'W/"1"', "content-length": "3", "age": "9"}


def test_revisits_equal_a_plain_search(spark):
    draw = random.Random(7)
    start = datetime.datetime(2026, 9, 1)
    rows = []
    for i in range(500):
        # One page is captured all the time.
        url = f"http://{draw.choice('aaabcd')}.example/"
        at = start + datetime.timedelta(minutes=30 * draw.randrange(300))
        headers = draw.choice([{"etag": f'"{draw.randrange(2)}"'}, {"last-modified": f"day {draw.randrange(2)}"}, {}, None])
        status = draw.choice([200, 304, 304, 404])
        rows.append((i, url, at, status, headers, f"body {i}" if status == 200 else None))
    expected = {}
    for i, url, at, status, headers, _ in rows:
        if status != 304:
            continue
        earlier = [(r[2], r[0]) for r in rows if r[3] == 200 and r[1] == url and r[2] < at]
        if not earlier:
            expected[i] = ("no response", None, None)
            continue
        found = rows[max(earlier)[1]]
        new, old = headers or {}, found[4] or {}
        same = [new[name] == old[name] for name in ("etag", "last-modified") if name in new and name in old]
        outcome = ("resolved" if same[0] else "changed") if same else "unproven"
        expected[i] = (outcome, found[0], found[5] if outcome == "resolved" else None)
    schema = "record_id int, url string, captured_at timestamp, status int, headers map<string,string>, body string"
    # Every fifth record occurs twice.
    found = resolve_revisits(spark.createDataFrame([*rows, *rows[::5]], schema)).collect()
    assert {r.record_id: (r.outcome, r.response_id, r.body) for r in found} == expected
    assert len(found) == len(expected)
