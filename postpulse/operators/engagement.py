"""Engagement totals per sentiment label (and per any extra grouping keys)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def engagement_totals(labelled: DataFrame, keys: Sequence[str] = (), label_col: str = "sentiment",
                      with_comments: bool = True, text_col: str | None = "title") -> DataFrame:
    """Per ``keys`` and label: post count and summed ups, downs and comments.

    Rows with a null label are left out. A label is null exactly when its
    text is, so the filter tests ``text_col``: a filter on the label itself
    would be pushed below the projection that computes it and run the scorer
    twice. Sums skip nulls and are 0 when every value is null. The
    aggregation is partial-then-final, so even a hot key is reduced on the
    map side before the shuffle.
    """
    aggs = [F.count(F.lit(1)).alias("sentiment_count"),
            F.coalesce(F.sum("ups"), F.lit(0)).cast("long").alias("total_ups"),
            F.coalesce(F.sum("downs"), F.lit(0)).cast("long").alias("total_downs")]
    if with_comments:
        aggs.append(F.coalesce(F.sum("num_comments"), F.lit(0)).cast("long").alias("total_num_comments"))
    present = F.col(text_col) if text_col and text_col in labelled.columns else F.col(label_col)
    return (labelled.where(present.isNotNull())
            .groupBy(*keys, F.col(label_col).alias("sentiment"))
            .agg(*aggs))
