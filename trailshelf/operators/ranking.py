"""Distributed ranking that avoids shuffling an entire group or table into a single task."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trailshelf.operators.spreading import repartition_texts
from trailshelf.sources.scratch import materialize

# monotonically_increasing_id() stores the row number in the lower 33 bits and the partition ID in the upper bits.
_ROW_BITS = 33


def top_per_group(
    df: DataFrame,
    group_keys: Sequence[str],
    order_by: Sequence[Column | str],
    count: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``count`` rows of each group, with a 1-based rank in ``rank_col``.

    Spark also applies the ``row_number`` limit before the shuffle, so each task emits at most
    ``count`` rows per group, regardless of group size.
    """
    ranked = df.withColumn(
        rank_col,
        F.row_number().over(Window.partitionBy(*group_keys).orderBy(*order_by)),
    )
    return ranked.filter(f"{rank_col} <= {count}")


def with_position(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str, start: int = 0
) -> DataFrame:
    """Add consecutive global row numbers beginning at ``start``. ``order_by`` must have no ties.

    Rows are numbered within each range partition; only the partition sizes are collected.
    The input is materialized first because sampling the range boundaries requires an extra scan.
    """
    partitioned = repartition_texts(
        materialize(df, "unsorted").repartitionByRange(*order_by), order_by, "range"
    )
    sorted_df = partitioned.sortWithinPartitions(*order_by).withColumn(
        output_col, F.monotonically_increasing_id()
    )
    sorted_df = materialize(sorted_df, "sorted")
    partition_id_sql = f"int(shiftright({output_col}, {_ROW_BITS}))"
    partition_sizes = dict(
        sorted_df.groupBy(F.expr(partition_id_sql)).count().collect()
    )
    offsets = accumulate(
        (
            partition_sizes.get(index, 0)
            for index in range(max(partition_sizes, default=0))
        ),
        initial=start,
    )
    offset_sql = (
        f"array({', '.join(f'{offset}L' for offset in offsets)})[{partition_id_sql}]"
    )
    return sorted_df.withColumn(
        output_col, F.expr(f"{offset_sql} + ({output_col} & {(1 << _ROW_BITS) - 1}L)")
    )
