"""Top-k with an Other bucket, the shape of every dashboard panel.

Keys are ranked by a metric descending and then by key ascending; the first
``size`` are kept and the rest merge into one row whose key is null and whose
flag is true. The Other row exists only when something is left. Null keys are
dropped before ranking.

Ranking with ``row_number() <= size`` lets Spark insert a partial
``WindowGroupLimit`` before the shuffle, so each map task forwards at most
``size + 1`` keys per group however many distinct keys there are. Sums of the
remainder come from group totals rather than from the dropped rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _order(metric: str, key: str) -> list[Column]:
    return [F.col(metric).desc_nulls_last(), F.col(key).asc()]


def top_with_other(
    counts: DataFrame,
    key: str,
    metric: str,
    size: int,
    within: Sequence[str] = (),
    other_flag: str = "is_other",
    merge: str = "sum",
) -> DataFrame:
    """Keep the top ``size`` keys per ``within`` group and merge the rest.

    ``counts`` holds one row per (within..., key) with its metric. ``merge`` is
    ``"sum"`` (the Other row adds the remaining metrics) or ``"max"`` (it takes
    their largest, which is the metric of the key ranked ``size + 1``).
    Output columns: within..., key, other_flag, metric.
    """
    within = list(within)
    # The counts feed both the winners and the Other row; materializing them
    # once in the shared folder keeps the source from being scanned twice.
    keyed = counts.where(F.col(key).isNotNull()).checkpoint()
    rank_window = Window.partitionBy(*within).orderBy(*_order(metric, key))
    ranked = keyed.withColumn("_rank", F.row_number().over(rank_window)).where(
        F.col("_rank") <= size + 1
    )
    winners = ranked.where(F.col("_rank") <= size).select(
        *within, key, F.lit(False).alias(other_flag), metric
    )
    if merge == "max":
        rest = ranked.where(F.col("_rank") == size + 1).select(
            *within,
            F.lit(None).cast(keyed.schema[key].dataType).alias(key),
            F.lit(True).alias(other_flag),
            metric,
        )
        return winners.unionByName(rest)
    if merge != "sum":
        raise ValueError("merge must be 'sum' or 'max'")
    # Every key once with its metric, minus each winner once: what is left
    # per group is the Other row's metric, with the group's key count beside it.
    parts = keyed.select(
        *within, F.col(metric).alias("_v"), F.lit(1).alias("_k")
    ).unionByName(winners.select(*within, (-F.col(metric)).alias("_v"), F.lit(0).alias("_k")))
    rest = (
        parts.groupBy(*within)
        .agg(F.sum("_v").alias("_rest"), F.sum("_k").alias("_keys"))
        .where(F.col("_keys") > size)
        .select(
            *within,
            F.lit(None).cast(keyed.schema[key].dataType).alias(key),
            F.lit(True).alias(other_flag),
            F.col("_rest").cast(keyed.schema[metric].dataType).alias(metric),
        )
    )
    return winners.unionByName(rest)
