"""Approximate aggregates with stated error bounds, all mergeable sketches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the distinct-count sketch; 1% keeps a 5%
# bound five standard errors away.
DISTINCT_RSD = 0.01
# Accuracy of the quantile sketch: rank error at most 1 / accuracy.
PERCENTILE_ACCURACY = 10000


def approx_distinct(df: DataFrame, group: str, value: str, out: str) -> DataFrame:
    """HyperLogLog++ distinct count of non-null ``value`` per group (0 when all null)."""
    return df.groupBy(group).agg(
        F.approx_count_distinct(value, DISTINCT_RSD).cast("double").alias(out))


def approx_percentiles(df: DataFrame, group: str, value: Column, quantiles: Sequence[float],
                       names: Sequence[str], count_name: str) -> DataFrame:
    """Exact count and approximate percentiles of ``value`` per group.

    ``percentile_approx`` returns, for each q, an observed value whose rank
    is within ``1 / PERCENTILE_ACCURACY`` of q; groups smaller than the
    sketch's buffer are answered exactly.
    """
    pct = F.percentile_approx(value, list(quantiles), PERCENTILE_ACCURACY)
    agg = df.where(value.isNotNull()).groupBy(group).agg(
        F.count(F.lit(1)).alias(count_name), pct.alias("__p"))
    return agg.select(group, count_name,
                      *[F.col("__p")[i].cast("double").alias(n) for i, n in enumerate(names)])
