"""Scoring with a pluggable per-sentence model and measured inference time.

Spark splits sentences and tokens with built-in functions; an iterator pandas
UDF hands Arrow batches of token lists to a Python model, which a loader
builds once per worker process and reuses across tasks. The UDF returns each
message's sentence classes and the whole milliseconds spent classifying
them; the weighted score and the label are Spark expressions again.
"""

from __future__ import annotations

import hashlib
import time
from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from moodflow.functions import sentiment as S
from moodflow.sources.tables import clean_lexicon

# Models built by a loader, kept per worker process under the loader's key.
_MODELS: dict[str, object] = {}


class LexiconSentenceModel:
    """The lexicon classifier as a Python model: 2 plus signed weights, clamped to 0..4."""

    def __init__(self, weights: dict[str, int], negations: Sequence[str] = S.NEGATIONS):
        self.weights = weights
        self.negations = frozenset(negations)

    def predict(self, tokens: Sequence[str]) -> int:
        total = 0
        previous = None
        for token in tokens:
            weight = self.weights.get(token, 0)
            total += -weight if previous in self.negations else weight
            previous = token
        return max(S.MIN_CLASS, min(S.MAX_CLASS, S.NEUTRAL_CLASS + total))


def lexicon_loader(lexicon: DataFrame) -> tuple[str, Callable[[], LexiconSentenceModel]]:
    """A loader for the lexicon model; the cleaned lexicon travels as a broadcast.

    The lexicon is kept by hand and does not grow with the messages.
    """
    rows = clean_lexicon(lexicon).collect()
    weights = {r.token: int(r.weight) for r in rows}
    shared = lexicon.sparkSession.sparkContext.broadcast(weights)
    key = "lexicon-" + hashlib.md5(repr(sorted(weights.items())).encode("utf-8")).hexdigest()
    return key, lambda: LexiconSentenceModel(shared.value)


def _classes_udf(model_key: str, load_model: Callable[[], object]):
    @pandas_udf("classes array<int>, inference_ms bigint")
    def classify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model = _MODELS.get(model_key)
        if model is None:
            model = _MODELS[model_key] = load_model()
        for sentences in batches:
            classes, elapsed = [], []
            for tokens_of_message in sentences:
                started = time.perf_counter_ns()
                found = [int(model.predict(list(tokens))) for tokens in (tokens_of_message if tokens_of_message is not None else [])]
                elapsed.append((time.perf_counter_ns() - started) // 1_000_000)
                classes.append(found)
            yield pd.DataFrame({"classes": classes, "inference_ms": elapsed})

    return classify.asNondeterministic()


def score_with_timing(frame: DataFrame, model_key: str, load_model: Callable[[], object], text: str = "text") -> DataFrame:
    """Add ``score``, ``label`` and ``inference_ms`` using a per-sentence model.

    ``load_model()`` returns an object with ``predict(tokens) -> int`` (class
    0..4); it runs once per worker process for each ``model_key``.
    """
    classify = _classes_udf(model_key, load_model)
    sentences = frame.withColumn("_sentences", S.sentence_texts(F.col(text)))
    timed = (
        sentences.withColumn("_lengths", F.transform("_sentences", lambda s: F.length(s)))
        .withColumn("_timed", classify(F.transform("_sentences", S.sentence_tokens)))
        .drop("_sentences")
    )
    score = S.weighted_score(F.col("_timed.classes"), F.col("_lengths"))
    return (
        timed.withColumn("score", score)
        .withColumn("label", S.label_for_score(F.col("score")))
        .withColumn("inference_ms", F.col("_timed.inference_ms"))
        .drop("_lengths", "_timed")
    )
