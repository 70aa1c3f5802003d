"""Column expressions for sentence splitting, lexicon classes, scores and labels.

A message is scored without leaving its row: sentences and tokens are arrays,
and folds over them (``transform``/``aggregate``) give the per-sentence classes
and the length-weighted score. Scoring therefore adds no shuffle and no state,
so one plan serves batch jobs and streams.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# A sentence: a run that starts with a non-terminator, non-space character,
# does not cross a line break, and takes its trailing terminators with it.
SENTENCE_PATTERN = r"[^.!?\s][^.!?\n]*[.!?]*"

# A token: an optional hashtag or mention sign, letters, digits or
# underscores of any script, and an optional apostrophe suffix ("isn't").
TOKEN_PATTERN = r"[#@]?[\p{L}\p{N}_]+(?:'\p{L}+)?"

# Tokens that flip the sign of the next token's weight.
NEGATIONS = ("not", "no", "never")

# The six labels a message can get, in the order of the score thresholds.
NOT_UNDERSTOOD = "NOT_UNDERSTOOD"
VERY_NEGATIVE = "VERY_NEGATIVE"
NEGATIVE = "NEGATIVE"
NEUTRAL = "NEUTRAL"
POSITIVE = "POSITIVE"
VERY_POSITIVE = "VERY_POSITIVE"
LABELS = (
    NOT_UNDERSTOOD,
    VERY_NEGATIVE,
    NEGATIVE,
    NEUTRAL,
    POSITIVE,
    VERY_POSITIVE,
)

NEUTRAL_CLASS = 2
MIN_CLASS = 0
MAX_CLASS = 4


def sentence_texts(text: Column) -> Column:
    """Ordered sentences of a text; empty for null or blank text."""
    return F.coalesce(
        F.regexp_extract_all(text, F.lit(SENTENCE_PATTERN), 0),
        F.array().cast("array<string>"),
    )


def sentences_with_length(text: Column) -> Column:
    """``array<struct<sentence, length>>``, length in Unicode code points."""
    return F.transform(
        sentence_texts(text),
        lambda s: F.struct(s.alias("sentence"), F.length(s).alias("length")),
    )


def lower_letters(text: Column) -> Column:
    """Text in lower case, each letter lowered by itself.

    ``lower`` alone makes two characters of a dotted capital I and looks at the
    neighbours of a capital sigma.
    """
    return F.lower(F.translate(text, "\u0130\u03a3", "i\u03c3"))


def sentence_tokens(sentence: Column) -> Column:
    """Lower-case tokens of one sentence, in order."""
    return F.coalesce(
        F.regexp_extract_all(lower_letters(sentence), F.lit(TOKEN_PATTERN), 0),
        F.array().cast("array<string>"),
    )


# Gives tokens their weights: a ``map<string,int>`` column, or a function from a token to its weight.
Lexicon = Column | Callable[[Column], Column]


def word_weights(weights: Mapping[str, int]) -> Callable[[Column], Column]:
    """A function from a token to its weight; tokens not in ``weights`` weigh 0.

    Spark searches a map entry by entry, but the words of ``isin`` in a hashed set, so a token
    takes no longer when the lexicon grows. There is one set for each weight, and one of all
    words, as most tokens are in none.
    """
    words = defaultdict(list)
    for word, weight in weights.items():
        words[weight].append(word)

    def weight_of(token: Column) -> Column:
        if not weights:
            return F.lit(0)
        found = F.coalesce(*[F.when(token.isin(listed), weight) for weight, listed in words.items()])
        return F.when(token.isin(list(weights)), found).otherwise(0)

    return weight_of


def _weight(token: Column, lexicon: Lexicon) -> Column:
    return F.coalesce(F.try_element_at(lexicon, token), F.lit(0)) if isinstance(lexicon, Column) else lexicon(token)


def token_class(tokens: Column, lexicon: Lexicon) -> Column:
    """Class 0..4 of a token list: 2 plus the lexicon weights, clamped.

    A weight is negated when the previous token is a negation word; unknown
    tokens weigh 0. One fold walks the tokens once, carrying whether the
    previous token negates.
    """
    negations = F.array(*[F.lit(w) for w in NEGATIONS])
    start = F.struct(F.lit(0).cast("bigint").alias("total"), F.lit(False).alias("negate"))
    total = F.aggregate(
        tokens,
        start,
        lambda acc, t: F.struct(
            (
                acc["total"]
                + _weight(t, lexicon)
                * F.when(acc["negate"], F.lit(-1)).otherwise(F.lit(1))
            ).alias("total"),
            F.array_contains(negations, t).alias("negate"),
        ),
        lambda acc: acc["total"],
    )
    return F.least(
        F.greatest(F.lit(NEUTRAL_CLASS) + total, F.lit(MIN_CLASS)), F.lit(MAX_CLASS)
    ).cast("int")


def opinion_words(tokens: Column, lexicon: Lexicon) -> Column:
    """``array<struct<word, weight>>``: the tokens that add to a sentence's class, with the sign they add with.

    ``tokens`` should be a column of its own, as it is read for every token.
    """
    negations = F.array(*[F.lit(w) for w in NEGATIONS])

    def weighed(token: Column, place: Column) -> Column:
        sign = F.when(F.array_contains(negations, F.get(tokens, place - 1)), -1).otherwise(1)
        return F.struct(token.alias("word"), (_weight(token, lexicon) * sign).alias("weight"))

    return F.filter(F.transform(tokens, weighed), lambda found: found["weight"] != 0)


def classify_sentence(sentence: Column, lexicon: Lexicon) -> Column:
    """Lexicon class 0..4 of one sentence."""
    return token_class(sentence_tokens(sentence), lexicon)


def classified_sentences(text: Column, lexicon: Lexicon) -> Column:
    """``array<struct<sentence, length, class>>`` for a text."""
    return F.transform(
        sentence_texts(text),
        lambda s: F.struct(
            s.alias("sentence"),
            F.length(s).alias("length"),
            classify_sentence(s, lexicon).alias("class"),
        ),
    )


def weighted_score(classes: Column, lengths: Column) -> Column:
    """Length-weighted mean class of parallel arrays; -1.0 with no sentence.

    Both sums are exact integers and are divided once, so the score does not
    depend on evaluation order.
    """
    pairs = F.arrays_zip(classes.alias("c"), lengths.alias("l"))
    num = F.aggregate(
        pairs,
        F.lit(0).cast("bigint"),
        lambda acc, p: acc + p["c"].cast("bigint") * p["l"].cast("bigint"),
    )
    den = F.aggregate(
        pairs, F.lit(0).cast("bigint"), lambda acc, p: acc + p["l"].cast("bigint")
    )
    return F.coalesce(
        F.try_divide(num.cast("double"), den.cast("double")), F.lit(-1.0)
    )


def score_from_sentences(sentences: Column) -> Column:
    """Weighted score of an ``array<struct<length, class>>`` column."""
    return weighted_score(
        F.transform(sentences, lambda s: s["class"]),
        F.transform(sentences, lambda s: s["length"]),
    )


def label_for_score(score: Column) -> Column:
    """Map a score to a label; thresholds floor the score, NaN and null are not understood."""
    return (
        F.when(score.isNull() | F.isnan(score), F.lit(NOT_UNDERSTOOD))
        .when(score <= 0, F.lit(NOT_UNDERSTOOD))
        .when(score < 1, F.lit(VERY_NEGATIVE))
        .when(score < 2, F.lit(NEGATIVE))
        .when(score < 3, F.lit(NEUTRAL))
        .when(score < 4, F.lit(POSITIVE))
        .when(score < 5, F.lit(VERY_POSITIVE))
        .otherwise(F.lit(NOT_UNDERSTOOD))
    )
