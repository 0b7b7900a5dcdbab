"""Deduplication and top-N selection per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct

from strongroom.session import get_shuffle_partitions


def first_per_key(
    df: DataFrame, key: Sequence[str], order: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the first row per key, sorted by `order` and then the remaining columns, nulls first.

    `aggregates` are extra columns computed over all rows of the key. Using an aggregation instead
    of a window reduces a hot key to one row per input task before the shuffle.
    """
    return _extreme_per_key(F.min, df, key, order, aggregates)


def last_per_key(
    df: DataFrame, key: Sequence[str], order: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the last row per key. See `first_per_key` for ordering and `aggregates`."""
    return _extreme_per_key(F.max, df, key, order, aggregates)


def top_per_key(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[Column | str],
    limit: int,
    rank: str,
) -> DataFrame:
    """Return the first `limit` rows per key by `order`, numbered from 1 in the column `rank`.

    Spark applies the limit within each input task before the shuffle, so hot keys cause no skew.
    """
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*order))
    return df.withColumn(rank, row_number).filter(col(rank) <= limit)


def flag_duplicates(
    df: DataFrame, key: Sequence[str], order: Sequence[str], flag: str
) -> DataFrame:
    """Add a `flag` column that is false for each key's first row by `order` and true for the rest.

    To avoid skew, rows are ranked within salt buckets, then only each bucket's first row is ranked
    across the key.
    """
    order_sql = ", ".join(order)
    is_first_sql = f"row_number() over (partition by {', '.join(key)}, _heat order by {order_sql}) = 1"
    return (
        df.selectExpr(
            "*",
            f"pmod(hash({order_sql}), {get_shuffle_partitions(df.sparkSession)}) as _heat",
        )
        .withColumn("_heat", expr(f"if({is_first_sql}, null, _heat)"))
        .withColumn(flag, expr(f"not (_heat is null and {is_first_sql})"))
        .drop("_heat")
    )


def _extreme_per_key(agg_func, df, key, order, aggregates) -> DataFrame:
    columns = df.columns
    remaining_columns = [name for name in columns if name not in (*key, *order)]
    aggregated_df = df.groupBy(*key).agg(
        agg_func(struct(*order, *remaining_columns)).alias("chosen"),
        *(aggregate.alias(name) for name, aggregate in aggregates.items()),
    )
    select_exprs = (name if name in key else f"chosen.{name}" for name in columns)
    return aggregated_df.selectExpr(*select_exprs, *aggregates)
