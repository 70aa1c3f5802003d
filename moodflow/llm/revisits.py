"""Resolve not-modified captures of a web crawl to the response that they confirm.

A crawler that gets "304 Not Modified" stores a revisit record without a body. Its
page is the latest earlier full response of the same canonical URL, provided that
the validators (entity tag, else modification date) agree. Headers that the 304
may update replace those of the response.

The as-of join works in two steps, so that a URL captured all the time does not
end up in one task: captures are grouped by URL and time slot, each slot finds
its own latest response, and only one row a slot is carried to later slots.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SLOT_SECONDS = 6 * 3600

#: Headers of a 304 that describe the message itself and never replace stored ones.
KEPT_HEADERS = (
    "connection", "content-encoding", "content-length", "content-range", "content-type", "keep-alive",
    "proxy-authenticate", "proxy-connection", "te", "trailer", "transfer-encoding", "upgrade",
)


def canonical_url(url: Column) -> Column:
    """Scheme and host in lower case, without default port and fragment, with a path."""
    scheme = F.lower(F.regexp_extract(url, r"(?s)^([^:/?#]+)://", 1))
    host = F.lower(F.regexp_extract(url, r"(?s)^[^:/?#]+://([^/?#]*)", 1))
    host = F.when(scheme == "http", F.regexp_replace(host, ":80$", "")).otherwise(F.regexp_replace(host, ":443$", ""))
    rest = F.regexp_extract(url, r"(?s)^[^:/?#]+://[^/?#]*([^#]*)", 1)
    full = F.concat(scheme, F.lit("://"), host, F.when(rest.startswith("/"), rest).otherwise(F.concat(F.lit("/"), rest)))
    return F.when(scheme != "", full).otherwise(url)


def _lower_names(headers: Column) -> Column:
    """Headers with lower-case names; of names that then agree the last in order stays."""
    entries = F.map_entries(headers)
    named = F.transform(entries, lambda e: F.struct(F.lower(e["key"]).alias("key"), e["value"].alias("value")))
    return F.aggregate(
        F.coalesce(named, F.array()),
        F.map_from_arrays(F.array().cast("array<string>"), F.array().cast("array<string>")),
        lambda done, e: F.map_concat(
            F.map_filter(done, lambda k, _: k != e["key"]), F.create_map(e["key"], e["value"])
        ),
    )


def latest_responses(records: DataFrame, slot_seconds: int = SLOT_SECONDS) -> DataFrame:
    """For each revisit the id of the latest strictly earlier full response of its URL.

    Of responses at the same time the one with the largest id counts. `records`
    has record_id, url (canonical), captured_at and is_revisit. Returns record_id
    and response_id (null when there is none).
    """
    slot = F.floor(F.unix_micros("captured_at") / (slot_seconds * 1_000_000))
    full = F.when(~F.col("is_revisit"), F.struct(F.unix_micros("captured_at").alias("at"), "record_id"))
    captures = records.select("url", "record_id", "is_revisit", F.unix_micros("captured_at").alias("at"), slot.alias("slot"), full.alias("full"))
    earlier_slots = Window.partitionBy("url").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    slots = captures.groupBy("url", "slot").agg(F.max("full").alias("full"))
    carried = slots.select("url", "slot", F.max("full").over(earlier_slots).alias("carried")).dropna()
    earlier = Window.partitionBy("url", "slot").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    own = captures.withColumn("own", F.max("full").over(earlier)).where("is_revisit")
    joined = own.join(carried, ["url", "slot"], "left")
    return joined.select("record_id", F.coalesce("own.record_id", "carried.record_id").alias("response_id"))


def _same_tag(a: Column, b: Column) -> Column:
    """Weak comparison: a leading W/ does not count."""
    return F.regexp_replace(a, "^W/", "") == F.regexp_replace(b, "^W/", "")


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Every revisit record with the page that it stands for.

    `records` has record_id, url, captured_at, status, headers (map) and
    body; a record of status 304 is a revisit, one of status 200 a full response,
    and all others are left out, as are records without id, URL or time. Ids are
    unique, but a record may occur repeatedly and then counts once.

    Returns record_id, url (canonical), response_id, outcome, headers and body.
    Outcomes: ``resolved``; ``no response`` (none is earlier); ``changed`` (the
    validators disagree) and ``unproven`` (they cannot be compared). The last
    three have neither headers nor body, and ``no response`` has no response_id.
    """
    usable = records.where("status in (200, 304)").dropna(subset=["record_id", "url", "captured_at"])
    usable = usable.select("record_id", canonical_url(F.col("url")).alias("url"), "captured_at", "headers", "body", (F.col("status") == 304).alias("is_revisit"))
    found = latest_responses(usable).dropDuplicates(["record_id"])
    revisits = usable.where("is_revisit").select("record_id", "url", _lower_names(F.col("headers")).alias("new"))
    responses = usable.where("not is_revisit").select(
        F.col("record_id").alias("response_id"), _lower_names(F.col("headers")).alias("old"), "body"
    )
    # Repeated rows go after the shuffle that the joins need anyway.
    revisits, responses = revisits.dropDuplicates(["record_id"]), responses.dropDuplicates(["response_id"])
    pairs = revisits.join(found, "record_id").join(responses, "response_id", "left")
    agree = F.coalesce(
        _same_tag(F.col("new")["etag"], F.col("old")["etag"]),
        F.col("new")["last-modified"] == F.col("old")["last-modified"],
    )
    outcome = (
        F.when(F.col("response_id").isNull(), "no response")
        .when(agree.isNull(), "unproven")
        .when(agree, "resolved")
        .otherwise("changed")
    )
    updates = F.map_filter("new", lambda name, _: ~name.isin(*KEPT_HEADERS))
    merged = F.map_concat(F.map_filter("old", lambda name, _: ~F.map_contains_key(updates, name)), updates)
    resolved = F.col("outcome") == "resolved"
    return pairs.withColumn("outcome", outcome).select(
        "record_id", "url", "response_id", "outcome",
        F.when(resolved, merged).alias("headers"), F.when(resolved, F.col("body")).alias("body"),
    )
