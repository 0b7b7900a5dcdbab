"""Approximate amount quantiles and heavy-hitter detection."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    lit,
    percentile_approx,
    try_divide,
)

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99, "p999": 0.999}

# The relative rank error of an estimate is at most 1 / RANK_ACCURACY.
RANK_ACCURACY = 10_000

KEY_TYPES = ("customer", "account", "merchant")


def estimate_amount_quantiles(transaction_versions: DataFrame) -> DataFrame:
    """Estimate amount `QUANTILES` over transaction versions, per category and currency."""
    estimates = percentile_approx("amount", list(QUANTILES.values()), RANK_ACCURACY)
    return transaction_versions.groupBy("category", "currency").agg(
        count("*").alias("version_count"),
        *(estimates[index].alias(name) for index, name in enumerate(QUANTILES)),
    )


def find_heavy_hitters(raw_df: DataFrame, min_share: float) -> DataFrame:
    """Find the customers, accounts and merchants that appear in at least `min_share` of all rows.

    A Misra-Gries pass with 2 / `min_share` counters per key type finds candidates with no false
    negatives. A second pass counts only those candidates to remove false positives.
    """
    keys = raw_df.select(
        *(col(f"{key_type}_id").alias(key_type) for key_type in KEY_TYPES)
    )
    frequent_items = keys.freqItems(list(KEY_TYPES), min_share / 2).toDF(*KEY_TYPES)
    candidates = frequent_items.unpivot([], KEY_TYPES, "key_type", "values").select(
        "key_type", explode("values").alias("key_value")
    )
    return (
        keys.unpivot([], KEY_TYPES, "key_type", "key_value")
        .join(broadcast(candidates), candidates.columns, "left_semi")
        .groupBy("key_type", "key_value")
        .agg(count("*").alias("row_estimate"))
        .withColumn("total_rows", lit(raw_df.count()).cast("bigint"))
        .filter(try_divide("row_estimate", "total_rows") >= min_share)
    )
