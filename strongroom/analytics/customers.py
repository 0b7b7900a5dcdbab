"""Customer analytics: RFM scores, cohort retention and subscription detection."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    expr,
    lag,
    months_between,
    trunc,
)

from strongroom.analytics.payments import completed
from strongroom.functions.money import CENTS_SUM_TYPE, as_money, cents_sum, to_cents
from strongroom.functions.time import day_of, to_epoch_micros, month_number
from strongroom.operators.joins import skew_join
from strongroom.operators.ordered import RunningSum, PartitionSum, with_window_measures
from strongroom.sources.scratch import materialize

NUM_QUANTILES = 5
MONTHLY_GAP_DAYS = (26, 35)


def compute_rfm_scores(payments: DataFrame) -> DataFrame:
    """Score each paying customer by quintile (1 to 5) on recency, frequency and spend."""
    customers = materialize(
        completed(payments)
        .groupBy("customer_id")
        .agg(
            F.max("paid_at").alias("last_paid_at"),
            count("*").alias("payment_count"),
            cents_sum(to_cents()).alias("total_amount"),
        )
    )
    # Cast to a common exact type so that a single scan can rank all three metrics.
    metrics = {
        "recency_score": to_epoch_micros("last_paid_at").cast(CENTS_SUM_TYPE),
        "frequency_score": col("payment_count").cast(CENTS_SUM_TYPE),
        "spend_score": col("total_amount").cast(CENTS_SUM_TYPE),
    }
    value_counts = (
        customers.withColumns(metrics)
        .unpivot([], list(metrics), "measure", "level")
        .groupBy("measure", "level")
        .count()
    )
    cumulative_counts = with_window_measures(
        value_counts,
        ["measure"],
        ["level"],
        up_to=RunningSum("count"),
        total=PartitionSum("count"),
    )
    quantile = expr(f"int(1 + {NUM_QUANTILES} * (up_to - count) div total)")
    quantiles = materialize(
        cumulative_counts.select("measure", "level", quantile.alias("grade"))
    )

    scored = customers
    for name, metric in metrics.items():
        score_lookup = quantiles.filter(col("measure") == name).select(
            "level", col("grade").alias(name)
        )
        metric_values = customers.select(metric.alias("level"))
        scored = skew_join(
            scored.withColumn("level", metric),
            score_lookup,
            ["level"],
            like=metric_values,
        )
    result = scored.withColumn("total_amount", as_money("total_amount"))
    return result.select(*customers.columns, *metrics)


def compute_cohort_retention(payments: DataFrame) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by month of first payment.

    Both windows have at most one row per calendar month in each partition.
    """
    activity = completed(payments).select(
        "customer_id", trunc(day_of("paid_at"), "month").alias("month")
    )
    cohort_activity = activity.distinct().withColumn(
        "joined", F.min("month").over(Window.partitionBy("customer_id"))
    )
    active_counts = cohort_activity.groupBy(
        month_number("joined").alias("cohort_month"),
        months_between("month", "joined").cast("int").alias("months_since"),
    ).count()
    # The whole cohort is active in its first month, so the maximum count is the cohort size.
    cohort_size = F.max("count").over(Window.partitionBy("cohort_month"))
    return active_counts.select(
        "cohort_month",
        "months_since",
        cohort_size.alias("cohort_size"),
        col("count").alias("active_customers"),
        (col("count") / cohort_size).alias("retention"),
    )


def detect_subscriptions(payments: DataFrame) -> DataFrame:
    """Find series of three or more equal payments in which most gaps are about a month."""
    series_keys = ["customer_id", "merchant_id", "currency", "amount"]
    daily_counts = (
        completed(payments)
        .groupBy(*series_keys, day_of("paid_at").alias("day"))
        .count()
    )
    # Gaps within a day are never monthly, so the window needs only one row per day.
    gap_days = datediff(
        "day", lag("day").over(Window.partitionBy(*series_keys).orderBy("day"))
    )
    return (
        daily_counts.withColumn("is_monthly", gap_days.between(*MONTHLY_GAP_DAYS))
        .groupBy(*series_keys)
        .agg(
            F.sum("count").alias("payment_count"),
            count_if("is_monthly").alias("monthly_gaps"),
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
        )
        .filter("payment_count >= 3 and 2 * monthly_gaps > payment_count - 1")
    )
