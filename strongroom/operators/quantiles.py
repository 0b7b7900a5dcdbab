"""Exact order statistics for groups of any size.

Spark's `percentile` and `median` hold all distinct values of a group in one task's memory. This
module instead counts each value and computes cumulative counts with `with_window_measures`.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, isnotnull, lit, when

from strongroom.operators.ordered import RunningSum, PartitionSum, with_window_measures

Position = Callable[[Column], Column]


def percentile_position(percent: int) -> Position:
    """Return the position function for a nearest-rank percentile, in exact integer arithmetic."""
    return lambda size: call_function("div", size * percent + 99, lit(100))


def order_statistics(
    df: DataFrame, key: Sequence[str], value_column: str, **positions: Position
) -> DataFrame:
    """Return `value_count` and the values at the given positions in ascending order, per key.

    Each position is a function from the value count to a 1-based rank. Nulls are ignored.
    """
    counts_df = df.filter(isnotnull(value_column)).groupBy(*key, value_column).count()
    ranked_df = with_window_measures(
        counts_df,
        key,
        [value_column],
        last=RunningSum("count"),
        value_count=PartitionSum("count"),
    )
    first_rank = col("last") - col("count") + 1
    last_rank = col("last")
    aggregates = (
        F.max(
            when(
                position(col("value_count")).between(first_rank, last_rank),
                col(value_column),
            )
        ).alias(name)
        for name, position in positions.items()
    )
    return ranked_df.groupBy(*key, "value_count").agg(*aggregates)


def compute_medians(
    df: DataFrame, key: Sequence[str], value_column: str, output_column: str
) -> DataFrame:
    """Return `value_count` and the median per key, averaging the middle values for even counts."""
    middle_df = order_statistics(
        df,
        key,
        value_column,
        low=percentile_position(50),
        high=lambda size: percentile_position(50)(size + 1),
    )
    return middle_df.select(
        *key, "value_count", ((col("low") + col("high")) / 2).alias(output_column)
    )
