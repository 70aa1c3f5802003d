"""Quality rules, quality network and byte pair encoding on small, made-up texts."""

import math
import os
import random
import re
import time
from collections import Counter

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from corpus_pipeline import keep_good_documents
from moodflow.llm import byte_pairs
from moodflow.llm.byte_network import STEP, ByteNetwork, fit, network_score, train_quality_network
from moodflow.llm.quality_rules import quality_report

PROSE = "The river rose in spring and the mill had to stop for days.\nNobody minded, as there was much else to do.\n"


def _counts(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    triples = list(zip(words, words[1:], words[2:], strict=False))
    times = Counter(triples)
    repeated = {i + k for i, triple in enumerate(triples) if times[triple] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)


def _varied(n: int) -> str:
    return "\n".join(f"Line {i} tells of {i * 7} things that were seen by {i + 3} people." for i in range(n))


def test_quality_counts_equal_plain_ones(spark):
    texts = [None, "", " \n", "é ü x", "a a a a a", PROSE * 3, "A b c. a b c. A b c.", "<b>|#*$%&</b>", _varied(9), "x " * 40_000]
    rows = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, kept int")
    found = rows.select("doc_id", quality_report(F.col("text")).alias("r")).select("doc_id", "r.*").collect()
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    assert {r.doc_id: tuple(r[name] for name in names) for r in found} == {i: _counts(t) for i, t in enumerate(texts)}
    for r in found:
        assert r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words)
        assert not (r.kept and r.base_failed)


def test_lines_that_fail_are_removed(spark):
    menu, shout = "Home | News | Sport | Shop | About", "BUY!! NOW!! CHEAP!! PILLS!!"
    texts = [f"{_varied(12)}\n{menu}", "\n".join([_varied(5), *[f"{shout}{i}" for i in range(30)]]), _varied(12)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = rows.select(quality_report(F.col("text")).alias("r")).select("r.*").collect()
    assert [r.kept for r in found] == [True, False, True]
    assert found[0].clean_text == _varied(12) == found[2].clean_text


def test_a_long_line_may_mention_a_notice(spark):
    article = _varied(12).replace("\n", " ") + " They changed the privacy policy."
    banner = "We use cookies to improve this site. See our privacy policy."
    rows = spark.createDataFrame([(0, article), (1, f"{_varied(12)}\n{banner}")], "doc_id int, text string")
    found = rows.select(quality_report(F.col("text")).alias("r")).select("r.*").collect()
    assert [r.kept for r in found] == [True, True]
    assert [r.clean_text for r in found] == [article, _varied(12)]


@pytest.mark.parametrize(
    "lines",
    [
        ['"No," she said. "I don\'t know."', '"Why?" he asked. "You knew!"'],
        ["See [1], [2], [3] and [4].", "As (Miller, 1999; Braun, 2004) show: yes."],
        ["Prices: $1,200.50, $3,400.75, $9.99", "Up 5%, down 3%, up 12%."],
        ["| a | b | c |", "| - | - | - |", "| 1 | 2 | 3 |"],
        ["Name | Age | Town", "Ann | 31 | Bern", "Bob | 27 | Rome"],
        ["> You wrote that it rained.", "> > It did.", "• milk and eggs"],
        ["if (a == b && c != d) { i++; }", "----------", "* * *"],
        ["Milk", "Two eggs", "Brown sugar", "Salt"],
        ["We went home and read the news about the shop"],
    ],
)
def test_ordinary_lines_pass(spark, lines):
    text = "\n".join([*lines, _varied(12)])
    report = spark.createDataFrame([(text,)], "text string").select(quality_report(F.col("text")).alias("r")).first().r
    assert report.clean_text == text and report.kept and report.kept_share == 1


@pytest.mark.parametrize(
    "lines",
    [
        ["Home About Contact Login"], ["Home", "Products", "About us", "Contact"],
        ["Startseite Über uns Kontakt Impressum"], ["Accueil À propos Contact Connexion"], ["Inicio Acerca Contacto Entrar"],
        ["Home » News » Sport » Football"], ["Accept all cookies"], ["Wir verwenden Cookies. Alle Rechte vorbehalten."],
        ["Nous utilisons des cookies. Tous droits réservés."], ["Utilizamos cookies. Todos los derechos reservados."],
        ["word### other$$$ more*** words&&&"],
    ],
)
def test_menus_notices_and_junk_fail(spark, lines):
    text = "\n".join([*lines, _varied(12)])
    report = spark.createDataFrame([(text,)], "text string").select(quality_report(F.col("text")).alias("r")).first().r
    assert report.clean_text == _varied(12) and report.kept


def test_kept_documents_lose_the_lines_that_fail(spark):
    text = f"{_varied(12)}\nHome | News | Sport | Shop | About"
    rows = [(0, text, len(text)), (1, "too short", 9), (2, None, None)]
    documents = spark.createDataFrame(rows, "doc_id int, text string, n_chars int")
    kept = keep_good_documents(spark, documents, "")
    assert kept.schema == documents.schema
    assert [tuple(row) for row in kept.collect()] == [(0, _varied(12), len(_varied(12)))]
    assert kept._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1


def test_network_learns_and_scores_every_text(spark):
    draw = random.Random(2)
    say = lambda mark: " ".join("".join(draw.choices("aeinorst", k=5)) + mark for _ in range(draw.randint(5, 60)))
    rows = [(say(""), 1) for _ in range(150)] + [(say("##"), 0) for _ in range(150)]
    network = train_quality_network(spark.createDataFrame([*rows, (None, 1), ("x", None)], "text string, label int"))
    fresh = [say("") for _ in range(50)] + [say("##") for _ in range(50)]
    frame = spark.createDataFrame([(i, t) for i, t in enumerate([*fresh, None, "", "é" * 100_000])], "id int, score string")
    scores = [r.s for r in frame.select("id", network_score(F.col("score"), network).alias("s")).orderBy("id").collect()]
    assert np.mean([s >= 0.5 for s in scores[:50]] + [s < 0.5 for s in scores[50:100]]) >= 0.95
    assert all(0 <= s <= 1 for s in scores) and scores[100] == scores[101]
    assert fit([], np.zeros(0)).score(np.zeros(0, np.uint8), np.array([0, 0])).shape == (1,)


def _plain_score(text: bytes, network: ByteNetwork) -> float:
    """Filter by filter and chunk by chunk, the largest value of each filter combined."""
    total = float(network.bias[0])
    for i, weight in enumerate(network.output):
        best = 0.0
        for start in range(0, len(text), STEP):
            chunk = text[start : start + 2 * STEP].ljust(2 * STEP, b"\0")
            halves = [np.concatenate([network.letters[b] for b in chunk[k : k + STEP]]) for k in (0, STEP)]
            best = max(best, float(halves[0] @ network.left[:, i] + halves[1] @ network.right[:, i] + network.offset[i]))
        total += best * float(weight)
    return 1 / (1 + math.exp(-total))


def test_scores_equal_a_plain_pass_over_all_chunks(spark):
    draw = random.Random(9)
    texts = ["", "a", "12345678", "123456789", "é" * 40, "end matters " * 30 + "!!!"] + ["".join(draw.choices("abc #\n", k=k)) for k in range(1, 90, 7)]
    network = fit([text.encode() for text in texts], np.arange(len(texts)) % 2.0, rounds=3)
    frame = spark.createDataFrame(list(enumerate(texts)), "id int, text string").repartition(3)
    found = {r.id: r.s for r in frame.select("id", network_score(F.col("text"), network).alias("s")).collect()}
    assert found == {i: pytest.approx(_plain_score(text.encode(), network), abs=1e-4) for i, text in enumerate(texts)}


def test_training_reads_a_bounded_number_of_bytes(spark):
    rows = [("good words " * 5 + str(i), 1) for i in range(40)] + [("x" * 10_000, 0)]
    labelled = spark.createDataFrame(rows, "text string, label int")
    few = train_quality_network(labelled, max_bytes=1600)
    order = labelled.where("label = 1").orderBy(F.xxhash64(F.lit("training"), "text")).collect()
    sizes = np.cumsum([len(r.text) for r in order])
    same = fit([r.text.encode() for r in order[: int((sizes <= 1600).sum())]], np.ones(int((sizes <= 1600).sum()), np.float32))
    assert np.array_equal(few.letters, same.letters) and 0 < (sizes <= 1600).sum() < 40


@pytest.mark.parametrize("run", ["a", "=", " ", "aab"])
def test_long_runs_take_little_time(vocabulary, run):
    ranks = byte_pairs.read_ranks(vocabulary)
    known = tiktoken.Encoding("known", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    text, start = run * (100_001 // len(run)), time.process_time()
    assert np.frombuffer(byte_pairs.Encoder(ranks).encode(text), np.int32).tolist() == known.encode_ordinary(text)
    assert time.process_time() - start < 10


@pytest.fixture(scope="module")
def vocabulary():
    return f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken"


def test_tokens_equal_those_of_a_known_encoder(spark, vocabulary):
    ranks = byte_pairs.read_ranks(vocabulary)
    known = tiktoken.Encoding("known", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    draw = random.Random(4)
    alphabets = ("ab", "aaab", "the rain ", "éçaeiou", "0123456789", "=-*#", "日本語のテスト", "\n\t x")
    texts = [None, "", "<|endoftext|>", "it's THE'S  end \n\n", "a" * 3000]
    texts += ["".join(draw.choices(draw.choice(alphabets), k=draw.choice((5, 50, 700)))) for _ in range(150)]
    shared = byte_pairs.share_ranks(spark, vocabulary)
    rows = spark.createDataFrame(list(enumerate(texts)), "id int, text string").repartition(3)
    encoded = rows.select("id", byte_pairs.encode_text(F.col("text"), shared).alias("ids"))
    found = encoded.select("id", "ids", byte_pairs.decode_ids(F.col("ids"), shared).alias("bytes")).collect()
    assert {r.id: r.ids for r in found} == {i: known.encode_ordinary(t or "") for i, t in enumerate(texts)}
    assert {r.id: bytes(r.bytes) for r in found} == {i: (t or "").encode() for i, t in enumerate(texts)}
    both = rows.select("id", byte_pairs.round_trip(F.col("text"), shared).alias("x")).select("id", "x.*")
    assert sorted(both.collect()) == sorted(found)
