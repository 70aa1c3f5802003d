"""Edit texts at character spans with DataFrame functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def cut_spans(text: Column, spans: Column, mark: str = "") -> Column:
    """The text with each span replaced by `mark`.

    `spans` is an array of structs with `start` and `end` (exclusive), in
    characters from 0, in order and without overlaps. An empty array leaves the
    text as it is; a null text stays null.
    """
    size = F.length(text).cast("long")
    stops = F.concat(F.transform(spans, lambda s: s["start"]), F.array(size))
    begins = F.concat(F.array(F.lit(0).cast("long")), F.transform(spans, lambda s: s["end"]))
    pieces = F.zip_with(begins, stops, lambda a, b: F.substring(text, (a + 1).cast("int"), (b - a).cast("int")))
    return F.when(text.isNotNull(), F.array_join(pieces, mark))
