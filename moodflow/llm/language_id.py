"""Tell the language of a text from its words, and from letters where a word is unknown.

A known word counts with the logarithm of its frequency in each language. An unknown
word is cut into runs of five characters; if no language has any of them, into runs of
four, and so on. The language with the largest sum wins.

Word frequencies come from all labelled texts. The model keeps the most frequent words,
so its size is bounded whatever the corpus.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodflow.llm import words as W
from moodflow.llm.source_divergence import count_terms

UNKNOWN = "und"
#: Words of the model over all languages; each has an equal part of them.
MODEL_WORDS = 200_000
#: Longest run of characters looked up for an unknown word.
LONGEST = 5
#: Occurrences that every language is given of every word and run.
SMOOTHING = 0.5
#: Bytes of words cut into runs at once.
WORD_BYTES = 1 << 16

_AT_START, _AT_END = np.uint64(0x2545F4914F6CDD1D), np.uint64(0x27D4EB2F165667C5)


class Table(NamedTuple):
    """Log frequencies by language of hashed words or runs, sorted by hash."""

    keys: np.ndarray
    scores: np.ndarray

    @classmethod
    def of(cls, parts: Iterable[tuple[np.ndarray, np.ndarray, np.ndarray]], n_languages: int) -> Table:
        """From parts with keys, their languages and counts.

        Each part is summed before the next is made, since its keys repeat many times.
        """
        sums = []
        for keys, languages, counts in parts:
            known, place = np.unique(keys, return_inverse=True)
            total = np.bincount(place * n_languages + languages, counts, len(known) * n_languages)
            sums.append((known, total.reshape(-1, n_languages)))
        known = np.unique(np.concatenate([np.zeros(0, np.uint64), *[keys for keys, _ in sums]]))
        total = np.full((len(known), n_languages), SMOOTHING)
        for keys, counts in sums:
            total[np.searchsorted(known, keys)] += counts
        return cls(known, np.log(total / total.sum(axis=0)).astype(np.float32))

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row of each key, and whether it is there."""
        if not len(self.keys):
            return np.zeros(len(keys), np.int64), np.zeros(len(keys), bool)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return at, self.keys[at] == keys


class LanguageModel(NamedTuple):
    """Languages, most frequent first; their words; their runs of 1 to `LONGEST` characters."""

    languages: list[str]
    words: Table
    runs: list[Table]


def _runs(data: np.ndarray, start: np.ndarray, end: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of `length` characters within words, and the word of each.

    Runs at the start or end of a word differ from equal ones elsewhere.
    """
    letters = np.flatnonzero((data & 0xC0) != 0x80)  # UTF-8 continuation bytes start no character
    first, last = np.searchsorted(letters, start), np.searchsorted(letters, end)
    counts = np.maximum(last - first - length + 1, 0)
    word = np.repeat(np.arange(len(start)), counts)
    at = first[word] + np.arange(len(word)) - np.repeat(np.cumsum(counts) - counts, counts)
    bounds = np.append(letters, len(data))
    hashes = W.hash_words(data, W.Words(bounds[at], bounds[at + length], None))
    edges = _AT_START * (at == first[word]) + _AT_END * (at + length == last[word])
    return W.mix(hashes + edges), word


def build_model(counts: list[tuple[str, str, int]]) -> LanguageModel:
    """A model from languages, words and their counts."""
    columns = zip(*counts, strict=True) if counts else ([], [], [])
    kinds = (pa.string(), pa.string(), pa.int64())
    return model_of_table(pa.table([pa.array(c, kind) for c, kind in zip(columns, kinds, strict=True)], ["lang", "term", "n"]))


def model_of_table(counts: pa.Table) -> LanguageModel:
    """A model from the columns lang, term and n.

    The words are cut into runs a slice at a time, as all their runs together take far more room than the model.
    """
    order = [("n_sum", "descending"), ("lang", "ascending")]
    languages = counts.group_by("lang").aggregate([("n", "sum")]).sort_by(order)["lang"]
    owner = pc.index_in(counts["lang"], value_set=languages).to_numpy()
    times = counts["n"].to_numpy().astype(np.float64)
    terms = pa.concat_arrays(counts["term"].chunks) if len(counts) else pa.array([], pa.string())

    def words() -> Iterable[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        for row, data, bounds in W.slices(terms, WORD_BYTES):
            own = slice(row, row + len(bounds) - 1)
            yield W.hash_words(data, W.Words(bounds[:-1], bounds[1:], None)), owner[own], times[own]

    def runs(length: int) -> Iterable[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        for row, data, bounds in W.slices(terms, WORD_BYTES):
            keys, word = _runs(data, bounds[:-1], bounds[1:], length)
            # An unknown word is a rare one, so frequent words must not rule the runs.
            yield keys, owner[row + word], np.log1p(times[row + word])

    tables = [Table.of(runs(length), len(languages)) for length in range(1, LONGEST + 1)]
    return LanguageModel(languages.to_pylist(), Table.of(words(), len(languages)), tables)


def train_language_model(
    labelled: DataFrame, text: str = "text", lang: str = "lang", model_words: int = MODEL_WORDS
) -> LanguageModel:
    """Count the words of all labelled texts and keep the most frequent of each language.

    Rows without text or language are left out. Of equally frequent words the first in
    order is kept. Without any word the model knows no language.
    """
    rows = labelled.select(F.col(lang).cast("string").alias("lang"), F.lit("").alias("source"), F.lower(text).alias("text")).dropna()
    counts = count_terms(rows).select("lang", "term", F.inline("counts"))
    counts = counts.groupBy("lang", "term").agg(F.sum("n").alias("n")).checkpoint()
    share = model_words // max(counts.select("lang").distinct().count(), 1)
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "term")
    frequent = counts.withColumn("place", F.row_number().over(order)).where(F.col("place") <= share)
    kept = counts.join(frequent.select("term").distinct(), "term", "left_semi")
    return model_of_table(kept.select("lang", "term", "n").toArrow())


def _word_scores(model: LanguageModel, data: np.ndarray, words: W.Words) -> np.ndarray:
    """For each word its log frequency in each language."""
    at, known = model.words.find(W.hash_words(data, words))
    scores = np.zeros((len(at), len(model.languages)), dtype=np.float32)
    scores[known] = model.words.scores[at[known]]
    left = np.flatnonzero(~known)
    for length in range(LONGEST, 0, -1):
        if not len(left):
            break
        table = model.runs[length - 1]
        keys, word = _runs(data, words.start[left], words.end[left], length)
        at, known = table.find(keys)
        word, times = np.unique(word[known], return_counts=True)
        if len(word):
            sums = np.add.reduceat(table.scores[at[known]], np.cumsum(times) - times)
            scores[left[word]] = sums / times[:, None]
            left = np.delete(left, word)
    return scores


def score_texts(model: LanguageModel, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Probabilities of all languages for texts that lie one after another in `data`.

    Words of a text depend on each other, so n of them count as the square root of n.
    """
    words = W.find_words(data, bounds, W.LETTERS)
    total = np.zeros((len(words.start) + 1, len(model.languages)))
    np.cumsum(_word_scores(model, data, words), axis=0, out=total[1:])
    n = np.diff(words.first)
    sums = (total[words.first[1:]] - total[words.first[:-1]]) / np.sqrt(np.maximum(n, 1))[:, None]
    odds = np.exp(sums - sums.max(axis=1, keepdims=True))
    return odds / odds.sum(axis=1, keepdims=True)


def predict_language(text: Column, model: Broadcast) -> Column:
    """The language of each whole text and its probability: struct of lang and score.

    `und` with a score of 0 for a null text, one without a letter, and any text if the
    model knows no language. Of equally likely languages the one most used in training wins.
    """

    def predict(texts: pa.Array) -> pa.Array:
        known = model.value
        if not known.languages:
            found = [np.zeros((len(texts), 1))]
        else:
            found = [np.zeros((0, len(known.languages)))]
            found += [score_texts(known, data, bounds) for _, data, bounds in W.slices(texts)]
        odds = np.concatenate(found)
        names = pa.array(known.languages or [UNKNOWN], pa.string())
        return pa.StructArray.from_arrays([names.take(pa.array(odds.argmax(axis=1))), pa.array(odds.max(axis=1))], ["lang", "score"])

    guess = F.arrow_udf(predict, "lang string, score double")(F.lower(text))
    none = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"))
    return F.when(F.coalesce(text.rlike(r"\p{L}"), F.lit(False)), guess).otherwise(none)
