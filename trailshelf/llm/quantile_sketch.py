"""Mergeable quantile sketches stored as DataFrames (DDSketch: Masson, Rim and Lee, 2019).

A sketch counts values in buckets whose width grows geometrically. Merging sums the counts, so
the result does not depend on partitioning or order, and a sketch of any number of values has at
most a few thousand rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RELATIVE_ERROR = 0.01
# Smaller values, including zero, are clamped to this minimum.
SMALLEST_VALUE = 1e-9

_BUCKET_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)


def build_sketches(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Sketch the non-negative ``value_col`` per group as ``group_cols..., bucket, weight``, ignoring nulls."""
    bucket = F.expr(
        f"ceil(ln(greatest({value_col}, {SMALLEST_VALUE}d)) / ln({_BUCKET_GROWTH_FACTOR}d)) AS bucket"
    )
    return (
        df.filter(f"{value_col} IS NOT NULL")
        .groupBy(*group_cols, bucket)
        .agg(F.expr("count(*) AS weight"))
    )


def merge(sketches: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Merge the sketches in each group. The result equals a sketch built from their combined values."""
    return sketches.groupBy(*group_cols, "bucket").agg(F.expr("sum(weight) AS weight"))


def estimate_quantiles(
    sketches: DataFrame, group_cols: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Return ``group_cols..., weight`` and one quantile per named probability, accurate to ``RELATIVE_ERROR``."""
    window = Window.partitionBy(*group_cols)
    cdf = F.sum("weight").over(window.orderBy("bucket")) / F.sum("weight").over(window)
    bucket_value = (
        f"2 * pow({_BUCKET_GROWTH_FACTOR}d, bucket) / ({_BUCKET_GROWTH_FACTOR}d + 1)"
    )
    estimates = [
        F.expr(f"min(if(reached >= {p}d, {bucket_value}, NULL)) AS {name}")
        for name, p in probabilities.items()
    ]
    return (
        sketches.withColumn("reached", cdf)
        .groupBy(*group_cols)
        .agg(F.expr("sum(weight) AS weight"), *estimates)
    )
