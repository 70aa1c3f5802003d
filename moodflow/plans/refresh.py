"""One dashboard refresh: all five data panels under the two controls.

The data view is filtered once by the controls (arrival range, text
selection), projected to the three columns the panels read and kept for the
duration of the refresh, so the five panels cost one scan of the indices.
Each panel is written to its own table in a folder for this refresh; the
returned frame is every panel in one long layout, read back from there.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodflow.operators.filters import filter_arrival_range, filter_selected_texts
from moodflow.plans import panels as P

PANEL_COLUMNS = ("panel", "label", "label_other", "text", "text_other", "value")


def _long(panel: str, frame: DataFrame, value: str, label="label", label_other=None, text=None, text_other=None) -> DataFrame:
    def col_or_null(name, kind):
        return F.col(name) if name else F.lit(None).cast(kind)

    return frame.select(
        F.lit(panel).alias("panel"),
        col_or_null(label, "string").alias("label"),
        col_or_null(label_other, "boolean").alias("label_other"),
        col_or_null(text, "string").alias("text"),
        col_or_null(text_other, "boolean").alias("text_other"),
        F.col(value).cast("double").alias("value"),
    )


def refresh_panels(docs: DataFrame, target_dir: str, lo=None, hi=None, selected: DataFrame | None = None, exclude: bool = False) -> DataFrame:
    """Compute the five panels over ``docs`` under the controls and write them under ``target_dir``."""
    view = filter_arrival_range(docs, lo, hi)
    if selected is not None:
        view = filter_selected_texts(view, selected, exclude=exclude)
    view = view.select("text", "label", "arrival_ms").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        panels = {
            "total_records": _long("total_records", P.total_records(view), "n", label=None),
            "sentiment_counts": _long("sentiment_counts", P.sentiment_counts(view), "n", label_other="is_other"),
            "sentiment_rate": _long("sentiment_rate", P.today_sentiment_rate(view), "per_minute", label_other="is_other"),
            "sentiment_treemap": _long(
                "sentiment_treemap", P.sentiment_treemap(view), "n",
                label_other="label_other", text="text", text_other="text_other",
            ),
            "recent_messages": _long(
                "recent_messages", P.recent_messages(view), "last_ms",
                label_other="label_other", text="text", text_other="text_other",
            ),
        }
        for name, frame in panels.items():
            frame.write.mode("overwrite").parquet(f"{target_dir}/{name}")
    finally:
        view.unpersist()
    spark = docs.sparkSession
    out = None
    for name in panels:
        part = spark.read.parquet(f"{target_dir}/{name}")
        out = part if out is None else out.unionByName(part)
    return out.select(*PANEL_COLUMNS)
