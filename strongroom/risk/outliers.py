"""Outlier detection against per-customer and per-merchant baselines."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    struct,
    unix_date,
    when,
)

from strongroom.functions.money import as_money, to_cents
from strongroom.functions.rules import has_status
from strongroom.functions.time import day_of
from strongroom.operators.joins import skew_join
from strongroom.operators.quantiles import compute_medians
from strongroom.sources.scratch import materialize

MIN_HISTORY_PAYMENTS = 8
OUTLIER_DEVIATIONS = 10

BASELINE_DAYS = 28
MIN_BASELINE_PAYMENTS = 10
MIN_SPIKE_FAILURES = 5
SPIKE_FACTOR = 3


def detect_amount_outliers(payments: DataFrame) -> DataFrame:
    """Detect high outliers per customer and currency using the median absolute deviation (MAD)."""
    # A struct join key matches even when the currency is null.
    key_columns = ["wallet"]
    amounts = materialize(
        payments.select(
            "transaction_id",
            struct("customer_id", "currency").alias("wallet"),
            to_cents().alias("amount"),
        )
    )
    medians = compute_medians(amounts, key_columns, "amount", "median").filter(
        col("value_count") >= MIN_HISTORY_PAYMENTS
    )
    with_median = skew_join(
        amounts, materialize(medians.drop("value_count")), key_columns
    )
    residual = col("amount") - col("median")
    median_deviations = compute_medians(
        with_median.withColumn("distance", F.abs(residual)),
        key_columns,
        "distance",
        "deviation",
    )
    return (
        skew_join(
            with_median.filter(residual > 0),
            median_deviations.filter("deviation > 0"),
            key_columns,
            like=amounts,
        )
        .filter(residual > OUTLIER_DEVIATIONS * col("deviation"))
        .select(
            "transaction_id",
            "wallet.*",
            as_money("amount").alias("amount"),
            _as_double(col("median")).alias("median_amount"),
            _as_double(col("deviation")).alias("median_deviation"),
            (_as_double(residual) / _as_double(col("deviation"))).alias("score"),
        )
    )


def _as_double(cents: Column) -> Column:
    return when(as_money(cents).isNotNull(), cents.cast("double"))


def detect_failure_spikes(payments: DataFrame) -> DataFrame:
    """Compare each merchant's daily failure rate with its trailing baseline and flag spikes."""
    daily_counts = payments.groupBy(
        "merchant_id", day_of("paid_at").alias("paid_day")
    ).agg(
        count("*").alias("payment_count"),
        count_if(has_status("failed")).alias("failed_count"),
    )
    baseline_window = (
        Window.partitionBy("merchant_id")
        .orderBy(unix_date("paid_day"))
        .rangeBetween(-BASELINE_DAYS, -1)
    )
    baselines = {
        "baseline_count": coalesce(
            F.sum("payment_count").over(baseline_window), lit(0)
        ),
        "baseline_failed": coalesce(
            F.sum("failed_count").over(baseline_window), lit(0)
        ),
    }
    # Cross-multiply the rates, using decimals to avoid 64-bit overflow for large merchants.
    scaled_daily_rate = col("failed_count").cast("decimal(19,0)") * col(
        "baseline_count"
    )
    scaled_baseline_rate = col("baseline_failed").cast("decimal(19,0)") * col(
        "payment_count"
    )
    is_spike = (
        (col("failed_count") >= MIN_SPIKE_FAILURES)
        & (col("baseline_count") >= MIN_BASELINE_PAYMENTS)
        & (scaled_daily_rate > SPIKE_FACTOR * scaled_baseline_rate)
    )
    return daily_counts.withColumns(baselines).withColumn("is_spike", is_spike)
