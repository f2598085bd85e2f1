"""Approximate aggregates for scales where exact distinct counts and quantiles cost too much.

Both are mergeable sketches with a map-side partial step: HyperLogLog++ for
distinct counts and Greenwald-Khanna summaries for quantiles.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the distinct-count sketch (1%).
DISTINCT_RSD = 0.01
# Accuracy of the quantile summary: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct(df: DataFrame, keys: Sequence[str | Column], value: str, out: str) -> DataFrame:
    """Estimated distinct non-NULL ``value`` per group."""
    return df.groupBy(*keys).agg(F.approx_count_distinct(value, DISTINCT_RSD).alias(out))


def approx_quantiles(
    df: DataFrame, keys: Sequence[str | Column], value: str, quantiles: dict[str, float]
) -> DataFrame:
    """Per group, a value of ``value`` at each quantile (each an actual input value)."""
    names = list(quantiles)
    agg = df.groupBy(*keys).agg(
        F.percentile_approx(value, [quantiles[n] for n in names], QUANTILE_ACCURACY).alias("_q")
    )
    value_type = df.schema[value].dataType
    return agg.select(
        *[c for c in agg.columns if c != "_q"],
        *[F.col("_q")[i].cast(value_type).alias(n) for i, n in enumerate(names)],
    )
