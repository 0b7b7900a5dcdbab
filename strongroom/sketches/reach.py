"""Distinct customer estimates per merchant over any period, from daily HyperLogLog sketches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    xxhash64,
)

from strongroom.functions.time import day_of
from strongroom.schema import typed_columns
from strongroom.sources.table import TimePartitioning, TableSpec

# 2^14 registers: a standard error of 0.8% in about 8 KB, and far less for a day with few customers.
REGISTER_BITS = 14

CUSTOMER_SKETCHES = TableSpec(
    name="merchant_customer_sketches",
    layer="summaries",
    columns=typed_columns(
        "merchant_id", load_day="date", row_count="bigint", customers="binary"
    ),
    key=("merchant_id", "load_day"),
    order=("merchant_id", "load_day"),
    split=TimePartitioning("load_month", "load_day"),
)


def build_daily_sketches(raw_df: DataFrame) -> DataFrame:
    """Build one `CUSTOMER_SKETCHES` row per merchant and load day."""
    # Hash the IDs first because the sketch would ignore empty strings.
    customer_sketch = hll_sketch_agg(xxhash64("customer_id"), REGISTER_BITS)
    return raw_df.groupBy("merchant_id", day_of("load_date").alias("load_day")).agg(
        count("*").alias("row_count"), customer_sketch.alias("customers")
    )


def estimate_distinct_customers(sketches: DataFrame) -> DataFrame:
    """Return each merchant's row count and distinct customer estimate by day, month and overall."""
    daily = sketches.selectExpr(
        "merchant_id",
        "'day' as grain",
        "load_day as period_start",
        "row_count",
        "customers",
    )
    periods_expr = "stack(2, 'month', trunc(load_day, 'month'), 'all', null) as (grain, period_start)"
    rollups = (
        sketches.selectExpr("*", periods_expr)
        .groupBy("merchant_id", "grain", "period_start")
        .agg(
            F.sum("row_count").alias("row_count"),
            hll_union_agg("customers").alias("customers"),
        )
    )
    estimate = hll_sketch_estimate("customers")
    return (
        daily.unionByName(rollups)
        .withColumn("customer_estimate", estimate)
        .drop("customers")
    )
