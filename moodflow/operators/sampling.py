"""Uniform draws with replacement from a corpus, reproducible from a seed.

Draw ``i`` takes the line at dense index ``h(seed, i) % N``. The dense index
(0..N-1 in ``line_id`` order) is built without a global window: the lines are
range-partitioned and sorted by id, each partition's rows are counted, the
partition offsets are summed over that small table of counts, and every row
adds its partition's offset to its place within the partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodflow.functions.keys import seeded_hash

# monotonically_increasing_id keeps the partition id above this bit.
_ROW_BITS = 33


def dense_index(frame: DataFrame, order_col: str, partitions: int | None = None) -> DataFrame:
    """Add ``idx``, 0..N-1 in ascending ``order_col`` (which must be unique)."""
    spark = frame.sparkSession
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = (
        frame.repartitionByRange(parts, F.col(order_col))
        .sortWithinPartitions(order_col)
        .withColumn("_mid", F.monotonically_increasing_id())
        .withColumn("_part", F.shiftright("_mid", _ROW_BITS))
        .withColumn("_row", F.col("_mid") - F.shiftleft(F.col("_part"), _ROW_BITS))
        # Materialized once: the counts and the rows must see the same
        # partitions, which a recomputed range shuffle (or adaptive
        # coalescing of it) does not promise.
        .checkpoint()
    )
    # One row per partition: a table as small as the partition count.
    counts = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
        ).alias("_offset"),
    ).fillna(0, ["_offset"])
    return (
        ordered.join(F.broadcast(offsets), "_part")
        .withColumn("idx", F.col("_offset") + F.col("_row"))
        .drop("_mid", "_part", "_row", "_offset")
    )


def draw_indices(spark: SparkSession, n: int, population: int, seed: str) -> DataFrame:
    """``draw`` 0..n-1 and the index each one picks from a population of that size."""
    draws = spark.range(n).withColumnRenamed("id", "draw")
    if population <= 0:
        return draws.select("draw", F.lit(None).cast("bigint").alias("idx")).limit(0)
    return draws.withColumn("idx", seeded_hash(seed, F.col("draw")) % F.lit(population))


def sample_with_replacement(lines: DataFrame, n: int | None, seed: str, order_col: str = "line_id") -> DataFrame:
    """``n`` independent uniform draws of rows, with replacement, by seeded hash.

    Without ``n`` there are as many draws as rows. Only ids are sorted and
    indexed; the drawn rows join their texts last, by ``order_col``. Draws meet
    ids in an equi-join on the dense index, which spreads evenly because draws
    are uniform.
    """
    ids = dense_index(lines.select(order_col), order_col)
    population = ids.count()
    draws = draw_indices(lines.sparkSession, population if n is None else n, population, seed)
    return draws.join(ids, "idx").drop("idx").join(lines, order_col)
