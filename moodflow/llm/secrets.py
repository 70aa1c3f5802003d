"""Find secrets in texts and tell live-looking ones from examples that everyone copies.

Patterns give candidates. A candidate value is then looked up across the whole
corpus: a key that many owners hold is a documentation example or a test value,
one that stays with few owners looks live, however many documents these repeat it in.
Only DataFrame functions are used.

Spans depend on the text alone, so texts are handled once however often they
occur, and meet their documents again by a digest of the text. Counts are taken
over distinct (value, owner) rows, which Spark reduces before it
moves them: a value found in a third of all documents is no hot group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodflow.llm.spans import cut_spans

ASSIGNMENT = (
    r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
#: Kinds in the order in which they are listed: pattern, the group that holds the value, its least length.
#: A run shorter than the least length is no match; in assignments it is one that is dropped.
ALWAYS_REPORTED = (
    ("assign", ASSIGNMENT, 2, 8),
    ("access", r"AKIA[A-Z0-9]{12,}", 0, 16),
    ("hex", r"[0-9a-f]{32,}", 0, 32),
)
#: These look like much that is no secret, so they count only where few owners hold the value.
REPORTED_IF_OWNED = (
    ("bearer", r"Bearer\x20+([A-Za-z0-9._~+/-]{16,}=*)", 1, 16),
    ("mixed", r"[A-Za-z0-9+/_-]{24,}", 0, 24),
)
#: A value that more owners hold is a widely copied example; with fewer it may be a shared key.
MAX_OWNERS = 9

_KINDS = (*ALWAYS_REPORTED, *REPORTED_IF_OWNED)
_ORDER = {kind: place for place, (kind, *_) in enumerate(_KINDS)}


def text_key(text: Column) -> Column:
    """Names a text; null counts as empty."""
    return F.md5(F.coalesce(text, F.lit("")))


def _usable(kind: str, value: Column, least: int) -> Column:
    long_enough = F.length(value) >= least
    if kind != "mixed":
        return long_enough
    return long_enough & value.rlike("[0-9]") & value.rlike("[a-z]") & value.rlike("[A-Z]")


def _matches(text: Column, kind: str, pattern: str, group: int, least: int) -> Column:
    """Each match in order with the number of characters since the one before.

    Of the value only a digest is kept, and only where it can be a secret.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.slice(F.split(text, pattern, -1), 1, F.size(found))
    value = (lambda match: F.regexp_extract(match, pattern, group)) if group else (lambda match: match)
    pairs = F.zip_with(
        found, gaps, lambda match, gap: F.struct(match.alias("match"), F.length(gap).alias("gap"), value(match).alias("value"))
    )
    values = F.transform(
        pairs,
        lambda pair, i: F.struct(
            F.lit(kind).alias("kind"),
            i.alias("place"),
            pair["gap"].cast("long").alias("gap"),
            F.length(pair["match"]).cast("long").alias("size"),
            F.when(_usable(kind, pair["value"], least), F.md5(pair["value"])).alias("value"),
        ),
    )
    return F.when(F.size(found) > 0, values)


def find_candidates(documents: DataFrame, text: str, owner: str) -> DataFrame:
    """One row for each match in each document: key, owner, kind, place, gap, size, value (a digest or null)."""
    none = F.array().cast("array<struct<kind:string,place:int,gap:long,size:long,value:string>>")
    matches = F.concat(*[F.coalesce(_matches(F.col(text), *kind), none) for kind in _KINDS])
    held_by = F.col(owner).cast("string").alias("owner")
    rows = documents.select(text_key(F.col(text)).alias("key"), held_by, F.explode(matches).alias("match"))
    return rows.select("key", "owner", "match.*")


def owners_of_values(candidates: DataFrame) -> DataFrame:
    """For each candidate value (by digest) how many owners hold it."""
    held = candidates.where("value is not null").select("value", "owner").distinct()
    return held.groupBy("value").agg(F.count("owner").alias("n_owners"))


def find_secrets(
    documents: DataFrame, text: str = "text", owner: str = "source", max_owners: int = MAX_OWNERS
) -> DataFrame:
    """Secrets of each distinct text that has any: key (see `text_key`) and spans.

    A span has start, rank (place of its kind in the list), kind, end (exclusive)
    and live (whether few owners hold the value); spans are in order of start,
    then kind, in characters from 0. Kinds in `ALWAYS_REPORTED` are reported
    whoever holds them. Null and empty texts have no spans. A null owner counts as
    none, so the value looks live.
    """
    candidates = find_candidates(documents, text, owner).checkpoint()
    matches = candidates.drop("owner").distinct()
    so_far = Window.partitionBy("key", "kind").orderBy("place")
    end = F.sum(F.col("gap") + F.col("size")).over(so_far)
    placed = matches.withColumn("end", end).where("value is not null")
    live = F.col("n_owners") <= max_owners
    judged = placed.join(owners_of_values(candidates), "value").withColumn("live", live)
    rank = F.element_at(F.create_map(*[F.lit(x) for pair in _ORDER.items() for x in pair]), F.col("kind"))
    span = F.struct((F.col("end") - F.col("size")).alias("start"), rank.alias("rank"), "kind", "end", "live")
    reported = judged.where(F.col("live") | F.col("kind").isin([kind for kind, *_ in ALWAYS_REPORTED]))
    return reported.groupBy("key").agg(F.sort_array(F.collect_list(span)).alias("spans"))


def _merged(spans: Column) -> Column:
    """Overlapping spans made one."""
    start = F.array().cast("array<struct<start:long,end:long>>")

    def add(done: Column, span: Column) -> Column:
        last = F.try_element_at(done, F.lit(-1))
        widened = F.struct(last["start"].alias("start"), F.greatest(last["end"], span["end"]).alias("end"))
        fresh = F.struct(span["start"].alias("start"), span["end"].alias("end"))
        return F.when(
            last["end"] > span["start"],
            F.concat(F.slice(done, 1, F.size(done) - 1), F.array(widened)),
        ).otherwise(F.concat(done, F.array(fresh)))

    return F.aggregate(spans, start, add)


def redact_secrets(documents: DataFrame, text: str = "text", mark: str = "[SECRET]", **options) -> DataFrame:
    """The same documents with live-looking secrets replaced by `mark`; widely copied examples stay.

    Rows, their number and all other columns are unchanged. `options` are those
    of `find_secrets`.
    """
    found = find_secrets(documents, text, **options)
    live = found.select(F.col("key").alias("__key"), F.filter("spans", lambda s: s["live"]).alias("__spans"))
    joined = documents.withColumn("__key", text_key(F.col(text))).join(live.where("size(__spans) > 0"), "__key", "left")
    cut = F.when(F.col("__spans").isNull(), F.col(text)).otherwise(cut_spans(F.col(text), _merged(F.col("__spans")), mark))
    return joined.withColumn(text, cut).select(documents.columns)
