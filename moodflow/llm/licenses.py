"""Find license notices in texts by MinHash windows and exact containment.

Templates and texts are cut into overlapping windows of word shingles. Each
window has a MinHash value for every band; a window and a template that share a
value are a candidate. The template's shingles are then counted exactly in the
text around the window. Only DataFrame functions are used.

A window has two shingles (six words) and one starts at every shingle, so each
shingle lies in two windows. With 6 bands of one value, even a notice of a single
shingle is retrieved with a chance of 0.9998; a longer one has windows that
equal its own, and these always share all bands.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodflow.llm.license_notices import all_notices

SHINGLE_WORDS = 5
BANDS = 6
MIN_CONTAINMENT = 0.8
#: A template costs about 2 kB in memory for each of its words.
MAX_SENT_CHARACTERS = 500_000

#: A notice is part of a larger one if at most one in so many of its shingles found lies outside that.
PART_OF_LARGER = 50


def notice_table(spark: SparkSession) -> DataFrame:
    """Templates with license and notice: one-line notices, headers and full texts of common licenses."""
    return spark.createDataFrame(all_notices(), "license string, notice string")


def _with_shingles(frame: DataFrame, text: str) -> DataFrame:
    """Add `shingles`: hashes of all runs of five words; texts with fewer words are left out.

    The words get a column of their own, so that they are found once and not for
    every shingle.
    """
    words = F.array_remove(F.split(F.lower(text), "[^a-z0-9]+"), "")
    hashed = F.transform("__words", lambda w, i: F.xxhash64(w, *[F.get("__words", i + k) for k in range(1, SHINGLE_WORDS)]))
    found = frame.withColumn("__words", words).where(F.size("__words") >= SHINGLE_WORDS)
    return found.withColumn("shingles", F.slice(hashed, 1, F.size("__words") - SHINGLE_WORDS + 1)).drop("__words")


def _band_values(frame: DataFrame, shingles: str, *columns: str) -> DataFrame:
    """One row for each window and band: `columns`, the window's first shingle `at`, and the MinHash value."""
    pairs = F.transform(
        shingles, lambda h, i: F.struct(i.alias("at"), h.alias("first"), F.coalesce(F.get(shingles, i + 1), h).alias("next"))
    )
    windows = frame.select(*columns, F.inline(pairs))
    values = [F.least(F.xxhash64(F.lit(band), "first"), F.xxhash64(F.lit(band), "next")) for band in range(BANDS)]
    return windows.select(*columns, "at", F.explode(F.array(*values)).alias("value"))


def _largest(found: Column) -> Column:
    """The matches that are no part of a larger match in the same text."""

    def holds(larger: Column, match: Column) -> Column:
        n, other = F.size(match["hits"]), F.size(larger["hits"])
        bigger = (other > n) | ((other == n) & (larger["containment"] > match["containment"]))
        return bigger & (F.size(F.array_except(match["hits"], larger["hits"])) * PART_OF_LARGER <= n)

    return F.filter(found, lambda match: ~F.exists(found, lambda larger: holds(larger, match)))


def find_licenses(
    documents: DataFrame, templates: DataFrame, id_column: str = "doc_id", text_column: str = "text",
    min_containment: float = MIN_CONTAINMENT,
) -> DataFrame:
    """Licenses whose notice a text holds: id column, license, containment, shingle.

    `templates` has license and notice. Containment is the share of the notice's
    distinct word shingles found in the part of the text that holds the matching
    windows, and shingle the place of the first of these. A document has one row for each license,
    whichever of its notices fits best, and none if it has no license. A notice
    whose matching words are part of a larger match does not count: of two
    versions of one license the better one stays, and a full text is not taken for
    the notices that it quotes. Null texts, texts and notices of fewer than five words match nothing. Rows with the same
    id count as one document. Other columns are not read.

    Templates of up to `MAX_SENT_CHARACTERS` in all are sent to every task; a
    larger table is joined by a shuffle, with the same result.
    """
    known = _with_shingles(templates, "notice").select("license", F.array_distinct("shingles").alias("wanted"))
    known = known.withColumn("notice", F.xxhash64("wanted"))
    values = _band_values(known, "wanted", "notice").select("notice", "value").distinct()
    size = templates.agg(F.sum(F.length("notice"))).first()[0] or 0
    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    bands = _band_values(_with_shingles(rows, "text"), "shingles", "id")
    sent = "broadcast" if size <= MAX_SENT_CHARACTERS else "merge"
    near = bands.join(values.hint(sent), "value")
    candidates = near.groupBy("id", "notice").agg(F.min("at").alias("first"), F.max("at").alias("last")).checkpoint()

    texts = rows.join(candidates.select("id").distinct(), "id", "left_semi")
    pairs = candidates.join(_with_shingles(texts, "text"), "id").join(known.hint(sent), "notice")
    reach = F.size("wanted")
    start = F.greatest(F.col("first") - reach, F.lit(0))
    around = F.slice("shingles", start + 1, F.col("last") + reach + 1 - start)
    long_enough = pairs.withColumn("around", around).where(F.size("around") >= min_containment * reach)
    matches = long_enough.withColumn("hits", F.array_intersect("around", "wanted"))
    fitting = matches.withColumn("containment", F.size("hits") / reach).where(F.col("containment") >= min_containment)
    found = fitting.groupBy("id").agg(F.collect_set(F.struct("license", "first", "containment", "hits")).alias("found"))
    stated = found.select("id", F.inline(_largest(F.col("found"))))
    result = stated.groupBy("id", "license").agg(F.max("containment").alias("containment"), F.min("first").alias("shingle"))
    return result.withColumnRenamed("id", id_column)
