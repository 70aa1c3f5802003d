"""Counts and digests that the corpus jobs report, against plain versions over small, made-up tables."""

import hashlib
import os
import re

import tiktoken

from moodflow.llm import byte_pairs, queries

KEY = "AKIA" + "Z3XW" * 4  # made up for this test, like all secrets here
TEXTS = [
    None, "", "It's a plain text.\n\n  Größe 日本語 ", f"key {KEY} and Token = 'abcd1234efgh' or {'0f' * 16}",
    'api_key: "short" password:longenough1', f"ü {KEY.lower()} {KEY}x é secret=12345678",
]
KINDS = {
    "assign": r"(?:[pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]|[aA][pP][iI]_?[kK][eE][yY])"
    r"[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)",
    "access": r"(AKIA[A-Z0-9]+)",
    "hex": r"([0-9a-f]+)",
}
LEAST = {"assign": 8, "access": 16, "hex": 32}


def _sha(data):
    return hashlib.sha256(data if isinstance(data, bytes) else data.encode()).hexdigest()


def _documents(spark, folder):
    rows = [(i, text, "en", "a") for i, text in enumerate(TEXTS)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").write.parquet(f"{folder}/documents.parquet")


def test_token_digests(spark, tmp_path):
    _documents(spark, tmp_path)
    ranks = byte_pairs.read_ranks(f"{os.environ['TOKENIZER_DIR']}/{queries.VOCABULARY}")
    known = tiktoken.Encoding("known", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    ids = [known.encode_ordinary(text or "") for text in TEXTS]
    expected = {(i, len(x), _sha(" ".join(map(str, x))), _sha((TEXTS[i] or "").encode())) for i, x in enumerate(ids)}
    assert {tuple(row) for row in queries.document_tokens(spark, str(tmp_path)).collect()} == expected


def test_secret_digests(spark, tmp_path):
    _documents(spark, tmp_path)
    found = {row.doc_id: row for row in queries.document_secrets(spark, str(tmp_path)).collect()}
    assert len(found) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        spans = [
            (m.start(), n, f"{kind}:{m.start()}:{m.end()}")
            for n, (kind, pattern) in enumerate(KINDS.items())
            for m in re.finditer(pattern, text or "")
            if len(m[1]) >= LEAST[kind]
        ]
        counts = [sum(n == kind for _, n, _ in spans) for kind in range(3)]
        assert [found[i].n_assign, found[i].n_access, found[i].n_hex] == counts
        assert found[i].base_sha256 == _sha(",".join(span for *_, span in sorted(spans)))
