"""Cut a table into equal shards along a Hilbert curve through its metadata.

Several metadata columns are quantised into cells of about equal size, rows are
sorted by the place of their cell on a Hilbert curve, and the order is cut into
runs. Rows of a run are close in every dimension, so a filter on any of the
columns can skip most files by their least and largest values. A value that many
rows share only makes a longer stretch of the curve, which is cut like any other.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Each dimension has 2**BITS cells.
BITS = 6


def string_edges(frame: DataFrame, names: list[str], n_cells: int) -> dict[str, list[str]]:
    """For each string column the values that end its cells, in order; cells hold about equally many rows.

    Distinct values are counted and sorted as a table. Only totals of its
    partitions and the edges, fewer than `n_cells` a column, reach the driver.
    """
    if not names:
        return {}
    values = F.array(*[F.struct(F.lit(name).alias("name"), F.col(name).alias("value")) for name in names])
    counts = frame.select(F.inline(values)).where("value is not null").groupBy("name", "value").count()
    ordered = counts.repartitionByRange("name", "value").withColumn("part", F.spark_partition_id()).checkpoint()
    totals = sorted(ordered.groupBy("name", "part").agg(F.sum("count")).collect())
    starts, sizes = [], dict.fromkeys(names, 0)
    for name, part, total in totals:
        starts.append((name, part, sizes[name]))
        sizes[name] += total
    before = frame.sparkSession.createDataFrame(starts, "name string, part int, before long")
    whole = frame.sparkSession.createDataFrame(list(sizes.items()), "name string, total long")
    placed = ordered.withColumn("upto", F.sum("count").over(Window.partitionBy("name", "part").orderBy("value")))
    placed = placed.join(F.broadcast(before), ["name", "part"]).join(F.broadcast(whole), "name")
    cell = f"(before + upto) * {n_cells} div total"
    last = f"(before + upto - count) * {n_cells} div total"
    edges = placed.where(f"{cell} > {last} and before + upto < total").select("name", "value").collect()
    return {name: sorted(value for of, value in edges if of == name) for name in names}


def curve_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Places on the Hilbert curve of points given as rows of cell numbers.

    The axes are turned into the transposed index by Gray-code exchanges from the
    highest bit down, and its bits are then interleaved.
    """
    axes = cells.astype(np.int64).T.copy()
    n = len(axes)
    for bit in range(bits - 1, 0, -1):
        low = (1 << bit) - 1
        for axis in axes:
            swap = np.where(axis >> bit & 1, 0, (axes[0] ^ axis) & low)
            flip = np.where(axis >> bit & 1, low, 0)
            axes[0] ^= flip
            if axis is not axes[0]:
                axes[0] ^= swap
                axis ^= swap
    for i in range(1, n):
        axes[i] ^= axes[i - 1]
    turn = np.zeros_like(axes[0])
    for bit in range(bits - 1, 0, -1):
        turn ^= np.where(axes[-1] >> bit & 1, (1 << bit) - 1, 0)
    axes ^= turn
    index = np.zeros_like(turn)
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            index = index << 1 | axis >> bit & 1
    return index


def curve_place(frame: DataFrame, dimensions: list[str], bits: int = BITS) -> Column:
    """The place of each row on the curve; a null lies in the first cell of its dimension."""
    kinds = dict(frame.dtypes)
    ends = string_edges(frame, [name for name in dimensions if kinds[name] == "string"], 1 << bits)

    def number(name: str) -> Column:
        """A number that sorts as the column does: its own value, or the cell of a string."""
        if name not in ends:
            return frame[name].cast("double")
        passed = F.filter(F.array(*map(F.lit, ends[name])).cast("array<string>"), lambda end: end < frame[name])
        return F.when(frame[name].isNotNull(), F.size(passed).cast("double"))

    numbers = [number(name) for name in dimensions]
    shares = [i / (1 << bits) for i in range(1, 1 << bits)]
    found = frame.select(*[F.percentile_approx(number, shares, 10_000) for number in numbers]).first()
    edges = [np.unique(of_column or []) for of_column in found]

    def place(*columns: pa.Array) -> pa.Array:
        cells = [
            np.searchsorted(edge, column.fill_null(float("-inf")).to_numpy(zero_copy_only=False))
            for edge, column in zip(edges, columns, strict=True)
        ]
        return pa.array(curve_index(np.stack(cells, axis=1), bits), pa.int64())

    return F.arrow_udf(place, "long")(*numbers)


def assign_shards(frame: DataFrame, dimensions: list[str], ties: list[str], n_shards: int) -> DataFrame:
    """The rows with columns `curve`, `shard` and `slot`; shard sizes differ by one row at most.

    Shards are numbered from 0 along the curve, slots from 0 within each shard.
    `ties` order the rows of one cell; rows equal in these too are
    interchangeable. Existing columns of the three names are replaced. Pass only
    narrow columns: the sorted rows are kept in the shared checkpoint folder, so
    that a lost executor cannot change their order.
    """
    placed = frame.withColumn("curve", curve_place(frame, dimensions))
    keys = ["curve", *ties]
    order = F.monotonically_increasing_id()  # partition number in the upper 31 bits, row in the lower 33
    ranked = placed.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("slot", order).checkpoint()
    part = F.shiftright("slot", 33)
    counts = sorted(ranked.groupBy(part.alias("part")).count().collect())  # one row a partition
    total = sum(count for _, count in counts)
    before = np.cumsum([0, *(count for _, count in counts)]).tolist()
    starts = [(number, start) for (number, _), start in zip(counts, before, strict=False)]
    offsets = frame.sparkSession.createDataFrame(starts, "__part int, __before long")
    place = F.col("__before") + F.col("slot").bitwiseAND((1 << 33) - 1)
    first = F.expr(f"(shard * {total} + {n_shards - 1}) div {n_shards}")
    return (
        ranked.join(F.broadcast(offsets), part == F.col("__part"))
        .withColumn("slot", place)
        .withColumn("shard", F.expr(f"int(slot * {n_shards} div {max(total, 1)})"))
        .withColumn("slot", F.col("slot") - first)
        .drop("__part", "__before")
    )


def write_shards(frame: DataFrame, assigned: DataFrame, key: str, path: str) -> None:
    """Write whole rows as Parquet, a folder for each shard, in curve order.

    Rows meet their shard by `key`, which must be unique in both.
    """
    rows = frame.join(assigned.select(key, "shard", "slot"), key)
    rows.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").drop("slot").write.partitionBy(
        "shard"
    ).parquet(path)
