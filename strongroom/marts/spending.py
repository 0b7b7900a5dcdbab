"""Spending aggregates per category and per merchant.

Both marts count a transaction once per version, regardless of status, and sum amounts without
currency conversion. For actual money movement, see `strongroom.analytics`.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from strongroom.functions.hashing import compact_key, expand_key
from strongroom.functions.rules import has_status
from strongroom.operators.joins import skew_join
from strongroom.schema import typed_columns
from strongroom.sources.table import TableSpec

_FACT_COLUMNS = ("category", "amount", "status", "is_suspicious")

SPENDING_BY_CATEGORY = TableSpec(
    name="spending_by_category",
    layer="gold",
    columns=typed_columns(
        "category",
        transaction_count="bigint",
        total_amount="double",
        avg_amount="double",
        min_amount="double",
        max_amount="double",
        suspicious_count="bigint",
    ),
    key=("category",),
    order=("total_amount",),
)

TOP_MERCHANTS = TableSpec(
    name="top_merchants",
    layer="gold",
    columns=typed_columns(
        "merchant_id",
        "merchant_name",
        "category",
        transaction_count="bigint",
        total_amount="double",
        avg_amount="double",
        completed_count="bigint",
        failed_count="bigint",
        suspicious_count="bigint",
    ),
    key=("merchant_id", "merchant_name", "category"),
    order=("total_amount",),
)

# Partial aggregates that can be rolled up to a coarser grain without rereading the versions.
SUBTOTAL_COLUMNS = {
    "transaction_count": "bigint",
    "total_amount": "double",
    "min_amount": "double",
    "max_amount": "double",
    "completed_count": "bigint",
    "failed_count": "bigint",
    "suspicious_count": "bigint",
}


def compute_subtotals(versions_df: DataFrame, *key: str) -> DataFrame:
    """Aggregate transaction versions into `SUBTOTAL_COLUMNS` per key."""
    return versions_df.groupBy(*key).agg(
        count("*").alias("transaction_count"),
        F.sum("amount").alias("total_amount"),
        F.min("amount").alias("min_amount"),
        F.max("amount").alias("max_amount"),
        count_if(has_status("completed")).alias("completed_count"),
        count_if(has_status("failed")).alias("failed_count"),
        count_if("is_suspicious").alias("suspicious_count"),
    )


def combine_subtotals(subtotals_df: DataFrame, *key: str) -> DataFrame:
    """Re-aggregate finer-grained subtotals by `key`."""
    agg_overrides = {"min_amount": F.min, "max_amount": F.max}
    aggregates = (
        agg_overrides.get(name, F.sum)(name).alias(name) for name in SUBTOTAL_COLUMNS
    )
    return subtotals_df.groupBy(*key).agg(*aggregates)


def roll_up(subtotals_df: DataFrame, mart: TableSpec) -> DataFrame:
    """Roll subtotals up to the grain and schema of a mart."""
    avg_amount = col("total_amount") / col("transaction_count")
    return (
        combine_subtotals(subtotals_df, *mart.key)
        .withColumn("avg_amount", avg_amount)
        .select(*mart.columns)
    )


def merchant_subtotals(link: DataFrame, details: DataFrame, *finer: str) -> DataFrame:
    """Compute subtotals of stored versions by merchant key, category and any `finer` columns.

    This is the only join of the two largest tables that the marts need. Partial aggregation right
    after the join reduces a hot merchant to a few rows per task before the shuffle by merchant.
    """
    versions_df = details.select(compact_key("link_hash_key"), *_FACT_COLUMNS, *finer)
    merchant_keys_df = link.select(
        compact_key("link_hash_key"), compact_key("merchant_hash_key")
    )
    linked_df = skew_join(versions_df, merchant_keys_df, ["link_hash_key"])
    subtotals_df = compute_subtotals(linked_df, "merchant_hash_key", "category", *finer)
    return subtotals_df.withColumn("merchant_hash_key", expand_key("merchant_hash_key"))


def category_subtotals(link: DataFrame, details: DataFrame) -> DataFrame:
    """Compute subtotals by category for the stored versions that have a matching link row."""
    versions_df = details.select("link_hash_key", *_FACT_COLUMNS)
    linked_df = skew_join(
        versions_df, link.select("link_hash_key"), ["link_hash_key"], "left_semi"
    )
    return compute_subtotals(linked_df, "category")


def spending_by_category(subtotals_df: DataFrame) -> DataFrame:
    """Build the category mart from subtotals at category grain or finer."""
    return roll_up(subtotals_df, SPENDING_BY_CATEGORY)


def top_merchants(subtotals_df: DataFrame, hub_df: DataFrame) -> DataFrame:
    """Build the merchant mart from `merchant_subtotals`. The hub supplies names, not categories."""
    names_df = hub_df.select("merchant_hash_key", "merchant_id", "merchant_name")
    return roll_up(subtotals_df.join(names_df, "merchant_hash_key"), TOP_MERCHANTS)
