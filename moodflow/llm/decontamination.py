"""Find and remove benchmark passages in training texts.

Documents that lie together, about 1 MB of text, are a training shard. A task
builds an FM-index over the shard's words, searches all benchmark phrases in it and merges the
places where they occur into spans. Documents are never moved between tasks, so
neither a passage that many documents share nor a large source slows one task.

The benchmark is read in blocks of `BLOCK_WORDS` words, one after another; each
block is sent to all tasks. A further block costs a further pass, and the spans
found so far are kept with the documents in the shared checkpoint folder.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodflow.llm import words as W
from moodflow.llm.fm_index import FMIndex
from moodflow.llm.spans import cut_spans

PHRASE_WORDS = 10
BLOCK_WORDS = 5_000_000
#: Bytes of text that share an index. All phrases are looked up in each.
SHARD_BYTES = 1 << 19

_HITS_TYPE = (
    "struct<n_words:long, n_hit:long, items:array<string>, ranges:array<long>, "
    "spans:array<struct<start:long,end:long>>>"
)
_HITS = pa.struct(
    {
        "n_words": pa.int64(),
        "n_hit": pa.int64(),
        "items": pa.list_(pa.string()),
        "ranges": pa.list_(pa.int64()),
        "spans": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
    }
)


class Phrases(NamedTuple):
    """Distinct phrases of a block of benchmark items, in words numbered from 1."""

    vocabulary: np.ndarray  # sorted word hashes
    words: np.ndarray  # a phrase a row, aligned to the right, -1 where it is shorter
    phrase: np.ndarray  # pairs of a phrase and an item that holds it
    item: np.ndarray
    names: list[str]


def _phrases(names: list[str], texts: list[str | None], width: int) -> Phrases:
    hashes, owner, rows = [], [], []
    for _, data, bounds in W.slices(pa.array(texts, pa.large_string())):
        words = W.find_words(data, bounds, W.ALPHANUMERIC)
        named = W.hash_words(data, words)
        hashes += [named[a:b] for a, b in itertools.pairwise(words.first)]
    vocabulary = np.unique(np.concatenate([np.zeros(0, np.uint64), *hashes]))
    for item, of_item in enumerate(hashes):
        if len(of_item):
            symbols = np.searchsorted(vocabulary, of_item) + 1
            padded = np.concatenate([np.full(max(width - len(symbols), 0), -1), symbols])
            windows = np.lib.stride_tricks.sliding_window_view(padded, width)
            rows.append(windows)
            owner.append(np.full(len(windows), item))
    if not rows:
        return Phrases(vocabulary, np.zeros((0, width), np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64), names)
    distinct, phrase = np.unique(np.concatenate(rows), axis=0, return_inverse=True)
    return Phrases(vocabulary, distinct, phrase.ravel(), np.concatenate(owner), names)


def _blocks(benchmark: DataFrame, id_column: str, text_column: str, width: int) -> Iterator[Phrases]:
    """The benchmark in blocks; the driver holds one at a time."""
    names, texts, size = [], [], 0
    for name, text in benchmark.select(F.col(id_column).cast("string"), text_column).toLocalIterator():
        names.append(name or "")
        texts.append(text)
        size += len(text or "") // 4
        if size >= BLOCK_WORDS:
            yield _phrases(names, texts, width)
            names, texts, size = [], [], 0
    yield _phrases(names, texts, width)


def _occurrences(hashes: np.ndarray, first: np.ndarray, phrases: Phrases) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, number of words and phrase of every place where a phrase occurs in the shard.

    Words that no phrase holds end a segment, and segments shorter than the
    shortest phrase are left out: nothing can be found in either.
    """
    none = np.zeros(0, np.int64)
    if not len(hashes) or not len(phrases.words):
        return none, none, none
    lengths = (phrases.words >= 0).sum(axis=1)
    near = np.minimum(np.searchsorted(phrases.vocabulary, hashes), len(phrases.vocabulary) - 1)
    known = phrases.vocabulary[near] == hashes
    breaks = np.ones(len(hashes) + 1, dtype=bool)
    breaks[1:-1] = ~known[1:] | ~known[:-1]
    breaks[first] = True
    bounds = np.flatnonzero(breaks)
    keep = known[bounds[:-1]] & (np.diff(bounds) >= lengths.min())
    starts, sizes = bounds[:-1][keep], np.diff(bounds)[keep]
    if not len(starts):
        return none, none, none
    slot = np.cumsum(sizes + 1) - sizes - 1
    symbols = np.zeros(int((sizes + 1).sum()), dtype=np.int64)
    source = np.repeat(starts - slot, sizes + 1) + np.arange(len(symbols))
    inside = np.ones(len(symbols), dtype=bool)
    inside[slot + sizes] = False
    symbols[inside] = near[source[inside]] + 1
    index = FMIndex(symbols, len(phrases.vocabulary) + 1)
    low, high = index.search(phrases.words)
    times = np.maximum(high - low, 0)
    phrase = np.repeat(np.arange(len(times)), times)
    rows = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times) + np.repeat(low, times)
    return source[index.locate(rows)], lengths[phrase], phrase


def _items_by_text(text: np.ndarray, phrase: np.ndarray, phrases: Phrases, n_texts: int) -> list[list[str]]:
    by_phrase = np.argsort(phrases.phrase, kind="stable")
    bounds = np.searchsorted(phrases.phrase[by_phrase], np.arange(len(phrases.words) + 1))
    found: list[set[int]] = [set() for _ in range(n_texts)]
    for t, p in np.unique(np.stack([text, phrase], axis=1), axis=0):
        found[t].update(phrases.item[by_phrase[bounds[p] : bounds[p + 1]]].tolist())
    return [sorted({phrases.names[i] for i in items}) for items in found]


def _search(phrases: Phrases, texts: pa.Array, earlier: pa.Array | None = None) -> pa.Array:
    before = earlier.to_pylist() if earlier is not None else None
    out = []
    for row, data, bounds in W.slices(texts, SHARD_BYTES):
        words = W.find_words(data, bounds, W.ALPHANUMERIC)
        first = words.first
        start, length, phrase = _occurrences(W.hash_words(data, words), first, phrases)
        items = _items_by_text(np.searchsorted(first, start, side="right") - 1, phrase, phrases, len(bounds) - 1)
        change = np.zeros(len(words.start) + 1, dtype=np.int64)
        np.add.at(change, start, 1)
        np.add.at(change, start + length, -1)
        for i, old in enumerate(before[row : row + len(items)] if before else ()):
            np.add.at(change, first[i] + np.array(old["ranges"][::2], dtype=np.int64), 1)
            np.add.at(change, first[i] + np.array(old["ranges"][1::2], dtype=np.int64), -1)
            items[i] = sorted({*items[i], *old["items"]})
        hit = np.cumsum(change)[:-1] > 0
        characters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
        for i, (a, b) in enumerate(itertools.pairwise(first)):
            ranges = np.flatnonzero(np.diff(np.concatenate([[False], hit[a:b], [False]]).astype(np.int8)))
            begins = characters[words.start[a + ranges[::2]]] - characters[bounds[i]]
            ends = characters[words.end[a + ranges[1::2] - 1]] - characters[bounds[i]]
            spans = [{"start": x, "end": y} for x, y in zip(begins.tolist(), ends.tolist(), strict=True)]
            n_hit = int(hit[a:b].sum())
            out.append({"n_words": int(b - a), "n_hit": n_hit, "items": items[i], "ranges": ranges, "spans": spans})
    return pa.array(out, _HITS)


def find_passages(
    documents: DataFrame,
    benchmark: DataFrame,
    text_column: str = "text",
    item_column: str = "item_id",
    item_text_column: str = "text",
    phrase_words: int = PHRASE_WORDS,
    into: str = "hits",
) -> DataFrame:
    """Documents with a struct column `into` that tells where benchmark phrases occur.

    A phrase is any `phrase_words` consecutive words of an item, or the whole of
    a shorter item. Words are runs of letters and digits, compared in lower case
    (A to Z). Fields: n_words, n_hit (words inside an occurrence), items (ids of
    the items with an occurrence, as strings, sorted), ranges (hit words: first
    and one past the last, in turn), spans (the same in characters).

    Null and empty texts have no word; an item without a word, or an empty
    benchmark, hits nothing. Repeated rows get equal results. An existing column
    named `into` is replaced.
    """
    found = documents
    for n, block in enumerate(_blocks(benchmark, item_column, item_text_column, phrase_words)):
        sent = documents.sparkSession.sparkContext.broadcast(block)
        if n:
            found = found.checkpoint()
        found = found.withColumn(into, _search_block(sent, F.col(text_column), *[F.col(into)] * bool(n)))
    return found


def _search_block(block: Broadcast, *columns: Column) -> Column:
    if len(columns) == 1:
        return F.arrow_udf(lambda texts: _search(block.value, texts), _HITS_TYPE)(*columns)
    return F.arrow_udf(lambda texts, earlier: _search(block.value, texts, earlier), _HITS_TYPE)(*columns)


def remove_passages(documents: DataFrame, benchmark: DataFrame, text_column: str = "text") -> DataFrame:
    """Documents without the benchmark passages in their texts.

    Each span is cut out. A document that held nothing but passages is dropped;
    all others stay, with their own columns and no others.
    """
    found = find_passages(documents, benchmark, text_column, into="__hits")
    # As rows of a generator, texts are searched once; a plain column would be searched again for the filter.
    found = found.withColumn("__hits", F.explode(F.array("__hits")))
    rest = cut_spans(F.col(text_column), F.col("__hits.spans"))
    return (
        found.where("__hits.n_hit = 0 or __hits.n_hit < __hits.n_words")
        .withColumn(text_column, F.when(F.col("__hits.n_hit") > 0, rest).otherwise(F.col(text_column)))
        .drop("__hits")
    )
