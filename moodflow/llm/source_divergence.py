"""How the sources of each language differ in the words they use.

1. Every document is cut at white space into chunks, which are counted; only sums
   leave a task.
2. Each chunk that occurs anywhere is cut once into terms, runs of letters (A to Z and
   all beyond ASCII), and these are joined back to its counts.
3. Each language keeps the terms that enough of its documents hold. Every source has a
   smoothed share of each kept term, and sources are compared by these shares.

Shares are whole numbers in parts of 10**9 and every step is exact, so the result does
not depend on the order in which rows arrive.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodflow.llm import words as W
from moodflow.session import new_work_dir

#: Documents of a language that must hold a term. A chunk's counts carry two documents, its first
#: and its last, which is enough to tell exactly whether a term is in up to three.
MIN_DOCUMENTS = 3
TOP_TERMS = 200

#: Text whose chunks are counted at once.
COUNTED_BYTES = 16 << 20
#: Terms and sources compared in one block; a block has two parts of the sources at most.
BLOCK_TERMS = 4096
BLOCK_SOURCES = 200


_COUNTED = "lang string, {} string, documents long, first long, last long, counts array<struct<source:string,n:long>>"


def _ranges(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The numbers start[i] to start[i] + size[i] - 1 for each i, one after another."""
    return np.repeat(start - np.cumsum(size) + size, size) + np.arange(size.sum())


def _gather(word: str, names: dict[str, pa.Array], holders: pa.Table, counts: pa.Table, settled: np.ndarray) -> pa.Table:
    """One row for each language and word, numbered ``group = lang * len(words) + word``.

    `holders` has distinct rows of group and id, `counts` has group, source and n. Groups in
    `settled` have three documents or more, whatever `holders` says.
    """
    held = holders.group_by("group", use_threads=False).aggregate([("id", "count"), ("id", "min"), ("id", "max")]).sort_by("group")
    sums = counts.group_by(["group", "source"], use_threads=False).aggregate([("n", "sum")]).sort_by("group")
    group = held["group"].to_numpy()
    lang, place = np.divmod(group, max(len(names[word]), 1))
    bounds = np.append(np.searchsorted(sums["group"].to_numpy(), group), len(sums))
    each = pa.StructArray.from_arrays([names["source"].take(sums["source"].combine_chunks()), sums["n_sum"].combine_chunks()], ["source", "n"])
    return pa.table(
        {
            "lang": names["lang"].take(pa.array(lang)), word: names[word].take(pa.array(place)),
            "documents": np.where(np.isin(group, settled), 3, np.minimum(held["id_count"].to_numpy(), 3)),
            "first": held["id_min"], "last": held["id_max"],
            "counts": pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), each),
        }
    )


def _count_slice(table: pa.Table) -> pa.Table:
    """Counts of the chunks of a few documents."""
    chunks = pc.ascii_split_whitespace(table["text"].combine_chunks())
    found = pc.list_flatten(chunks).dictionary_encode()
    held = pa.table({"row": pc.list_parent_indices(chunks), "chunk": found.indices})
    held = held.group_by(["row", "chunk"], use_threads=False).aggregate([([], "count_all")])
    row, n = held["row"].to_numpy(), held["count_all"]
    lang, source = (table[name].combine_chunks().dictionary_encode() for name in ("lang", "source"))
    group = lang.indices.to_numpy()[row].astype(np.int64) * len(found.dictionary) + held["chunk"].to_numpy()
    names = {"lang": lang.dictionary, "source": source.dictionary, "chunk": found.dictionary}
    holders = pa.table({"group": group, "id": table["id"].to_numpy()[row]})
    return _gather("chunk", names, holders, pa.table({"group": group, "source": source.indices.to_numpy()[row], "n": n}), group[:0])


def count_chunks(documents: DataFrame) -> DataFrame:
    """Counts of each chunk by language, for parts of the documents: the same chunk can have several rows.

    `documents` has lang, source and text without nulls. Columns: lang, chunk, documents (how many
    hold it, 3 for more), first and last (two of these), counts (occurrences by source).
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = pa.Table.from_batches([batch])
            for row, _, bounds in W.slices(batch["text"], COUNTED_BYTES):
                yield from _count_slice(table.slice(row, len(bounds) - 1)).to_batches()

    rows = documents.select("lang", "source", "text", F.monotonically_increasing_id().alias("id"))
    return rows.mapInArrow(count, _COUNTED.format("chunk")).where("chunk <> ''")


def _cut(chunks: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The terms of some chunks, one after another, and the range of each chunk's terms."""
    terms, sizes = [], [np.zeros(1, np.int64)]
    for _, data, bounds in W.slices(chunks):
        words, raw = W.find_words(data, bounds, W.LETTERS), data.tobytes().lower()  # of bytes, only A to Z
        terms += [raw[a:b] for a, b in zip(words.start.tolist(), words.end.tolist(), strict=True)]
        sizes.append(np.diff(words.first))
    return pa.array(terms, pa.binary()).cast(pa.string()), np.cumsum(np.concatenate(sizes))


def _join_terms(table: pa.Table) -> pa.Table:
    """Counts of the terms of some chunks, from the counts of the chunks."""
    chunk, lang = (table[name].combine_chunks().dictionary_encode() for name in ("chunk", "lang"))
    terms, bounds = _cut(chunk.dictionary)
    terms, place = terms.dictionary_encode(), chunk.indices.to_numpy()
    sizes = np.diff(bounds)[place]
    row = np.repeat(np.arange(len(place)), sizes)
    group = lang.indices.to_numpy()[row].astype(np.int64) * len(terms.dictionary)
    group += terms.indices.to_numpy()[_ranges(bounds[:-1][place], sizes)]

    counts = table["counts"].combine_chunks()
    each, ends = counts.flatten(), np.cumsum(np.append(0, pc.list_value_length(counts).to_numpy()))
    source, n_sources = each.field("source").dictionary_encode(), np.diff(ends)[row]
    at = _ranges(ends[:-1][row], n_sources)
    sums = pa.table({"group": np.repeat(group, n_sources), "source": source.indices.to_numpy()[at], "n": each.field("n").to_numpy()[at]})

    ids = np.concatenate([table["first"].to_numpy()[row], table["last"].to_numpy()[row]])
    holders = pa.table({"group": np.tile(group, 2), "id": ids}).group_by(["group", "id"], use_threads=False).aggregate([])
    names = {"lang": lang.dictionary, "source": source.dictionary, "term": terms.dictionary}
    return _gather("term", names, holders, sums, np.unique(group[table["documents"].to_numpy()[row] > 2]))


def count_terms(documents: DataFrame) -> DataFrame:
    """Counts of each term by language, written to the shared folder: `count_chunks` with a term for each chunk.

    Chunks are sorted, so all counts of a chunk are together and it is cut into terms once, except where
    a portion of `COUNTED_BYTES` ends. Rows for the same term are summed in each portion.
    """

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            waiting.append(batch)
            if sum(part.nbytes for part in waiting) >= COUNTED_BYTES:
                yield from _join_terms(pa.Table.from_batches(waiting)).to_batches()
                waiting = []
        if waiting:
            yield from _join_terms(pa.Table.from_batches(waiting)).to_batches()

    chunks = count_chunks(documents).repartition("chunk").sortWithinPartitions("chunk")
    folder = new_work_dir(documents.sparkSession, "terms")
    chunks.mapInArrow(join, _COUNTED.format("term")).write.parquet(folder)
    return documents.sparkSession.read.parquet(folder)


def kept_terms(counted: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """Languages and terms that at least `min_documents` (1 to 3) of the language's documents hold.

    `counted` is a result of `count_terms`. A row with three documents settles its term; of
    other rows the first and last document are all there are.
    """
    if not 1 <= min_documents <= 3:
        raise ValueError("min_documents must be 1, 2 or 3")
    none = F.array(F.lit(None).cast("long"))
    few = F.when(F.col("documents") == 1, F.array("first")).when(F.col("documents") == 2, F.array("first", "last")).otherwise(none)
    held = counted.select("lang", "term", "documents", F.explode(few).alias("id"))
    found = held.groupBy("lang", "term").agg(F.max("documents").alias("most"), F.count_distinct("id").alias("n"))
    return found.where(F.greatest("most", "n") >= min_documents).select("lang", "term")


def _share(n: Column) -> Column:
    """The smoothed share of a term with `n` occurrences, in parts of 10**9 and never 0."""
    parts = F.lit(10**9).cast("decimal(10,0)") * (n + 1).cast("decimal(20,0)")
    return (F.call_function("div", parts, (F.col("total") + F.col("terms")).cast("decimal(20,0)")) + 1).alias("share")


def _pair_sums(cells: DataFrame, groups: DataFrame, terms: DataFrame) -> DataFrame:
    """For every two sources of a language the sum, over all its kept terms, of how far their shares differ.

    Terms and sources are dealt into blocks, and each block is a small matrix of shares.
    `cells` has the shares of terms that occur, `groups` each source's share of others, and
    `terms` the kept terms of each language.
    """
    size = groups.groupBy("lang").agg(
        F.greatest(F.ceil(F.max("terms") / BLOCK_TERMS), F.lit(1)).cast("int").alias("slabs"),
        F.ceil(F.count("*") / BLOCK_SOURCES).cast("int").alias("parts"),
    )
    part = F.pmod(F.xxhash64("source"), F.col("parts")).cast("int").alias("part")
    slab = F.pmod(F.xxhash64("term"), F.col("slabs")).cast("int").alias("slab")
    width = terms.join(size, "lang").select("lang", slab).groupBy("lang", "slab").agg(F.count("*").alias("width"))
    absent = groups.join(size, "lang").withColumn("slab", F.explode(F.sequence(F.lit(0), F.col("slabs") - 1)))
    absent = absent.join(width, ["lang", "slab"], "left").withColumn("term", F.lit(None).cast("string"))
    occurring = cells.join(size, "lang").withColumn("width", F.lit(None).cast("long"))
    fields = ["lang", "source", "term", "share", "width", "parts", part]
    rows = occurring.select(*fields, slab).unionByName(absent.select(*fields, "slab"))
    meeting = rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    meeting = meeting.withColumns({"low": F.least("part", "other"), "high": F.greatest("part", "other")})

    def compare(key: tuple, block: pa.Table) -> pa.Table:
        rest = block.filter(pc.is_null(block["term"]))
        sources, there = rest["source"].combine_chunks(), block.filter(pc.is_valid(block["term"]))
        codes = there["term"].combine_chunks().dictionary_encode()
        # Terms that no source of this block has fill the matrix up, with equal columns.
        share = np.repeat(rest["share"].to_numpy()[:, None], rest["width"][0].as_py() or 0, axis=1)
        share[pc.index_in(there["source"], sources).to_numpy(), codes.indices.to_numpy()] = there["share"].to_numpy()
        part = rest["part"].to_numpy()
        out = []
        for one in range(len(sources)):
            others = np.flatnonzero((part != part[one]) if key[2] != key[3] else np.arange(len(part)) != one)
            sums = ((share[one] - share[others]) ** 2 // share[others]).sum(axis=1)
            out.append(pa.table({"source": sources.take(pa.array(np.full(len(others), one))), "item": sources.take(pa.array(others)), "value": sums}))
        found = pa.concat_tables(out)
        return found.add_column(0, "lang", pa.array([key[0].as_py()] * len(found), pa.string()))

    parts = meeting.groupBy("lang", "slab", "low", "high").applyInArrow(
        compare, "lang string, source string, item string, value long"
    )
    return parts.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def source_divergence(
    documents: DataFrame, lang: str = "lang", source: str = "source", text: str = "text",
    min_documents: int = MIN_DOCUMENTS, top_terms: int = TOP_TERMS,
) -> DataFrame:
    """Compare the sources of each language: lang, source, part, item, value, rank.

    With p a source's share of a term, q the share it is compared with and
    f = floor((p - q)**2 / q):

    - part ``pair``: item is each other source of the language, value the sum of f over all kept terms;
    - part ``term``: item is a term that the source uses more than its language does, value its f;
      the `top_terms` largest are listed.

    Ranks count from 1 in each source and part, by falling value, then by item. Every row is a
    document of its own, repeated ones too. A null language, source or text counts as ''. A
    source without words takes part with equal shares of all terms; where a language keeps
    no term, its sources differ by 0. An empty table gives no rows.
    """
    named = documents.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(n) for c, n in ((lang, "lang"), (source, "source"), (text, "text"))])
    counted = count_terms(named)
    kept = counted.join(kept_terms(counted, min_documents), ["lang", "term"])
    counts = kept.select("lang", "term", F.inline("counts")).groupBy("lang", "term", "source").agg(F.sum("n").alias("n"))
    counts = counts.checkpoint()

    in_lang = counts.groupBy("lang", "term").agg(F.sum("n").alias("n")).checkpoint()
    langs = in_lang.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("n").alias("total"))
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = named.select("lang", "source").distinct().join(totals, ["lang", "source"], "left")
    groups = groups.join(langs.select("lang", "terms"), "lang", "left").fillna(0, ["total", "terms"])
    share = F.when(F.col("terms") > 0, _share(F.lit(0))).otherwise(1).alias("share")
    groups = groups.select("lang", "source", "terms", "total", share).checkpoint()

    cells = counts.join(groups.drop("share"), ["lang", "source"]).select("lang", "source", "term", _share(F.col("n")))
    usual = in_lang.join(langs, "lang").select("lang", "term", _share(F.col("n")).alias("usual"))
    above = cells.join(usual, ["lang", "term"]).where("share > usual")
    terms = above.select("lang", "source", F.col("term").alias("item"), F.expr("(share - usual) * (share - usual) div usual").alias("value"))

    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    pairs = _pair_sums(cells, groups, in_lang).withColumn("rank", F.row_number().over(order))
    terms = terms.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top_terms)
    both = pairs.withColumn("part", F.lit("pair")).unionByName(terms.withColumn("part", F.lit("term")))
    return both.select("lang", "source", "part", "item", "value", "rank")
