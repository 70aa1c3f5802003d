"""The whole corpus pipeline over small, made-up tables."""

import os

import tiktoken

import corpus_pipeline
from moodflow.llm import byte_pairs


def _text(topic: str, n: int = 14) -> str:
    return "\n".join(f"Part {i} has {i * 7} {topic} at {topic}{i} and {i + 3} people saw {i + 90} more." for i in range(n))


def test_each_stage_takes_effect(spark, tmp_path):
    key = "AKIA" + "Q7RT" * 4  # made up for this test
    passage = "a question that nobody should find in any text used to train a model at all"
    rows = [
        (1, _text("rivers"), "en", "a"),
        (2, _text("rivers") + "\nOne more line.", "en", "b"),
        (3, f"{_text('mills')}\nHome | News | Sport | Shop | About", "en", "a"),
        (4, f"{_text('lakes')}\n{passage}\nThe end.", None, "a"),
        (5, f"{_text('roads')}\nThe key is {key} today.", "en", None),
        (6, "too short", "en", "a"),
        (7, None, None, None),
    ]
    documents = spark.createDataFrame([(*row, len(row[1] or "")) for row in rows], "doc_id long, text string, lang string, source string, n_chars int")
    documents.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([("q1", passage)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    found = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}

    ranks = byte_pairs.read_ranks(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken")
    known = tiktoken.Encoding("known", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = {i: known.decode(row.ids) for i, row in found.items()}
    assert sorted(texts) == [1, 3, 4, 5] and all(row.exact and row.n_tokens == len(row.ids) for row in found.values())
    assert texts[1] == _text("rivers") and texts[3] == _text("mills")
    assert "nobody should find" not in texts[4] and texts[4].startswith(_text("lakes"))
    assert texts[5] == f"{_text('roads')}\nThe key is [SECRET] today."


def test_no_documents(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars int").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
