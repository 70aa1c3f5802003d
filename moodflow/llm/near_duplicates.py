"""Group near-duplicate documents by HyperMinHash sketches and exact verification.

1. Every text becomes a set of word shingles, a digest of the set and a sketch.
   Texts with equal sets form a class at once; only one member goes on.
2. Bands of the sketches give buckets. Buckets with the same hub, their member of
   the least hashed id, form a cluster, so a text is not compared anew in each of
   its bands.
3. Sketches estimate similarities and rule out what cannot be a link; the full sets
   decide about the rest. Every text of a cluster is compared with the hub first.
   Then those that are not linked to it are compared with all others, in blocks of
   bounded size. So the cost of a large group of copies grows with its size.
4. The links' connected components are the groups.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodflow.llm import hyperminhash as H
from moodflow.llm import words as W
from moodflow.llm.components import connected_components

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 80
#: A block compares two parts of a cluster; each has about so many texts and shingles at most.
BLOCK_TEXTS = 1000
BLOCK_SHINGLES = 2_000_000

MEMBER = "size long, sketch binary, set binary"


def _sets(texts: pa.Array) -> list[np.ndarray]:
    """The distinct shingle hashes of each text, sorted."""
    out = []
    for _, data, bounds in W.slices(texts):
        words = W.find_words(data, bounds, W.BETWEEN_SPACES)
        shingles, first = W.hash_shingles(W.hash_words(data, words), words.first, SHINGLE_WORDS)
        out += [np.unique(shingles[a:b]) for a, b in zip(first[:-1], first[1:], strict=True)]
    return out


def _describe(texts: pa.Array) -> pa.Array:
    sets = _sets(texts)
    return pa.StructArray.from_arrays(
        [
            pa.array(map(len, sets), pa.int64()),
            pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary()),
            pa.array([H.sketch(s).tobytes() if len(s) else None for s in sets], pa.binary()),
        ],
        ["size", "digest", "sketch"],
    )


def _members(texts: pa.Array) -> pa.Array:
    sets = _sets(texts)
    return pa.StructArray.from_arrays(
        [
            pa.array(map(len, sets), pa.int64()),
            pa.array([H.sketch(s).tobytes() if len(s) else None for s in sets], pa.binary()),
            pa.array([s.tobytes() for s in sets], pa.binary()),
        ],
        ["size", "sketch", "set"],
    )


def _registers(sketches: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(sketches.to_pylist()), dtype=np.uint16).reshape(len(sketches), -1)


def _band_keys(sketch: Column) -> Column:
    def keys(sketches: pa.Array) -> pa.Array:
        found = H.bands(_registers(sketches)).view(np.int64)
        return pa.FixedSizeListArray.from_arrays(pa.array(found.ravel()), H.BANDS).cast(pa.list_(pa.int64()))

    return F.arrow_udf(keys, "array<long>")(sketch)


def _shared(one: np.ndarray, others: list[np.ndarray]) -> np.ndarray:
    """How many elements a sorted set has in common with each of several sets, none of them empty."""
    flat = np.concatenate(others)
    near = np.minimum(np.searchsorted(one, flat), len(one) - 1)
    starts = np.cumsum([0, *map(len, others[:-1])])
    return np.add.reduceat((one[near] == flat).astype(np.int64), starts)


class _Members:
    """Sets and sketches of some texts, to be compared with each other."""

    def __init__(self, rows: pa.Table):
        self.sets = [np.frombuffer(s, np.uint64) for s in rows["set"].to_pylist()]
        self.sketches = _registers(rows["sketch"].combine_chunks())
        self.sizes = np.array([len(s) for s in self.sets])

    def similar(self, one: int, others: np.ndarray, percent: int) -> np.ndarray:
        """Those of `others` whose similarity to `one` reaches `percent`."""
        least, size = percent / 100, self.sizes[one]
        small, large = np.minimum(self.sizes[others], size), np.maximum(self.sizes[others], size)
        others, small = others[100 * small >= percent * large], small[100 * small >= percent * large]
        guess = H.similarity(self.sketches[others], self.sketches[one], self.sizes[others], size)
        others = others[guess >= least - H.margin(least, small)]
        if not len(others):
            return others
        shared = _shared(self.sets[one], [self.sets[other] for other in others])
        return others[100 * shared >= percent * (size + self.sizes[others] - shared)]


def link_members(members: _Members, part: np.ndarray, group: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that connect all members whose similarity reaches `percent`, directly or through others.

    Members of one `group` are connected already. With members of two parts only those of
    different parts are compared.
    """
    group, across = group.copy(), part.min() != part.max()
    links = []
    for one in range(len(group) - 1):
        others = np.flatnonzero(group[one + 1 :] != group[one]) + one + 1
        if across:
            others = others[part[others] != part[one]]
        others = members.similar(one, others, percent)
        if len(others):
            _, first = np.unique(group[others], return_index=True)
            links += [(one, int(other)) for other in others[first]]
            group[np.isin(group, group[others])] = group[one]
    return links


def _blocks(texts: Column, shingles: Column) -> Column:
    """Into how many parts so many texts and shingles are dealt."""
    return F.greatest(F.ceil(texts / BLOCK_TEXTS), F.ceil(shingles / BLOCK_SHINGLES)).cast("int")


def _dealt(blocks: str) -> Column:
    return F.pmod(F.xxhash64("id"), F.greatest(F.col(blocks), F.lit(1))).cast("int")


def _link_to_hubs(clusters: DataFrame, members: DataFrame, percent: int) -> DataFrame:
    """Members that are similar to the hub of their cluster: columns hub and id.

    `clusters` has hub, id and size. Each block has the hub and a part of the others.
    """
    blocks = clusters.groupBy("hub").agg(_blocks(F.count("*"), F.sum("size")).alias("blocks"))
    others = clusters.where("id <> hub").join(blocks, "hub").select("hub", "id", _dealt("blocks").alias("part"))
    hubs = blocks.select("hub", F.col("hub").alias("id"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("part"))

    def compare(key: tuple, block: pa.Table) -> pa.Table:
        ids = block["id"].combine_chunks()
        hub = pc.index(ids, key[0]).as_py()
        found = _Members(block).similar(hub, np.delete(np.arange(len(ids)), hub), percent)
        return pa.table({"hub": ids.take(pa.array(np.full(len(found), hub))), "id": ids.take(pa.array(found))})

    kind = dict(clusters.dtypes)["id"]
    rows = others.unionByName(hubs).join(members.select("id", "set", "sketch"), "id")
    return rows.groupBy("hub", "part").applyInArrow(compare, f"hub {kind}, id {kind}")


def _link_clusters(clusters: DataFrame, members: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) between the members of each cluster (columns hub and id)."""
    clusters = clusters.join(members.select("id", "size"), "id")
    linked = _link_to_hubs(clusters, members, percent).checkpoint()

    # What is left: members without a link to the hub ("lone") against each other and all linked ones.
    rest = clusters.where("id <> hub").join(linked.withColumn("linked", F.lit(True)), ["hub", "id"], "left")
    rest = rest.withColumn("lone", F.col("linked").isNull())
    n, n_lone = F.count("*"), F.count_if("lone")
    size, lone_size = F.sum("size"), F.sum(F.when(F.col("lone"), F.col("size")).otherwise(0))
    deal = rest.groupBy("hub").agg(
        n.alias("n"), n_lone.alias("n_lone"), _blocks(n, size).alias("whole"),
        _blocks(n_lone, lone_size).alias("lone_blocks"), _blocks(n - n_lone, size - lone_size).alias("linked_blocks"),
    )
    rest = rest.join(deal.where("n > 1 and n_lone > 0"), "hub")
    behind = F.when(F.col("whole") == 1, 0).otherwise(F.col("lone_blocks") + _dealt("linked_blocks"))
    blocks = F.when(F.col("whole") == 1, 1).otherwise(F.col("lone_blocks") + F.col("linked_blocks"))
    met = F.when(F.col("lone"), blocks).otherwise(F.col("lone_blocks"))
    rest = rest.withColumn("part", F.when(F.col("lone"), _dealt("lone_blocks")).otherwise(behind))
    rest = rest.withColumn("other", F.explode(F.sequence(F.lit(0), met - 1)))
    meeting = rest.select("hub", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"), "part", "lone", "id")

    def compare(block: pa.Table) -> pa.Table:
        ids, lone = block["id"].combine_chunks(), block["lone"].to_numpy()
        group = np.where(lone, np.arange(1, len(ids) + 1), 0)
        links = link_members(_Members(block), block["part"].to_numpy(), group, percent)
        ends = [pa.array([link[side] for link in links], pa.int64()) for side in (0, 1)]
        return pa.table({"a": ids.take(ends[0]), "b": ids.take(ends[1])})

    kind = dict(clusters.dtypes)["id"]
    rows = meeting.join(members.select("id", "set", "sketch"), "id")
    found = rows.groupBy("hub", "low", "high").applyInArrow(compare, f"a {kind}, b {kind}")
    return found.unionByName(linked.select(F.col("hub").alias("a"), F.col("id").alias("b")))


def group_near_duplicates(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", percent: int = SIMILARITY_PERCENT
) -> DataFrame:
    """Every document with its group: id column, n_shingles, component_id and kept.

    Two documents are linked when their sets of five-word shingles (words between
    ASCII white space, A to Z in lower case) have a Jaccard similarity of `percent`
    or more. A text of fewer words has one shingle. component_id is the smallest
    id that links lead to, and kept is true for the document of that id.

    Null and empty texts have no shingle and stay alone. Ids must sort and be
    unique but for repeated rows, which get equal results. Rows with a null
    id are left out. Other columns are not read.
    """
    usable = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).dropna(subset=["id"])
    described = usable.select("id", F.arrow_udf(_describe, "size long, digest binary, sketch binary")("text").alias("x"))
    described = described.select("id", "x.*").checkpoint()
    firsts = described.where("size > 0").groupBy("digest").agg(F.min("id").alias("class"))
    classes = described.join(firsts, (F.col("id") == F.col("class")) & (described.digest == firsts.digest), "left_semi")
    classes = classes.dropDuplicates(["id"]).select("id", "sketch")

    keyed = classes.select("id", F.explode(_band_keys(F.col("sketch"))).alias("key"))
    hubs = keyed.groupBy("key").agg(F.min_by("id", F.xxhash64("id")).alias("hub"), F.count("*").alias("n")).where("n > 1")
    clusters = keyed.join(hubs, "key").select("hub", "id").distinct().checkpoint()

    texts = usable.join(clusters.select("id").distinct(), "id", "left_semi").dropDuplicates(["id"])
    members = texts.select("id", F.arrow_udf(_members, MEMBER)("text").alias("x"))
    members = members.select("id", "x.*").checkpoint()
    groups = connected_components(_link_clusters(clusters, members, percent).checkpoint())
    leaders = firsts.join(groups, F.col("class") == F.col("node"), "left").select(
        "digest", F.coalesce("component", "class").alias("component")
    )
    component = F.coalesce("component", "id")
    return described.join(leaders, "digest", "left").select(
        F.col("id").alias(id_column), F.col("size").alias("n_shingles"),
        component.alias("component_id"), (F.col("id") == component).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", percent: int = SIMILARITY_PERCENT
) -> DataFrame:
    """The documents with one of each group of near duplicates, that of the smallest id.

    Columns are unchanged. Rows with a null id cannot be grouped and stay. Of rows
    with equal ids and texts one stays.
    """
    groups = group_near_duplicates(documents, id_column, text_column, percent).where("not kept")
    gone = groups.select(id_column).distinct()
    named = documents.where(F.col(id_column).isNotNull()).join(gone, id_column, "left_anti").dropDuplicates([id_column, text_column])
    return named.select(documents.columns).unionByName(documents.where(F.col(id_column).isNull()))
