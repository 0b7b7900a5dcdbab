"""Forecast daily payment counts per category from a weekly level and day-of-week seasonality.

The level is an exponentially weighted mean of all prior weeks. Each category's weekday shares are
shrunk towards the pooled shares of all categories, which stabilizes low-volume categories.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    datediff,
    explode,
    floor,
    get,
    isnotnull,
    lit,
    sequence,
    sum_distinct,
    weekday,
)

from strongroom.functions.time import day_of
from strongroom.sources.scratch import materialize

WEEKLY_DECAY = 0.85

# Payment count at which a category's own weekday shares weigh as much as the pooled shares.
POOLING_WEIGHT = 5000


def forecast_volumes(payments: DataFrame, first_day: date, days: int) -> DataFrame:
    """Return forecast and actual daily counts per category for `days` days from `first_day`."""
    daily_counts = materialize(
        payments.filter(isnotnull("category"))
        .groupBy("category", day_of("paid_at").alias("day"))
        .count()
    )
    horizon = sequence(lit(first_day), lit(first_day + timedelta(days - 1)))
    forecasts = _estimate_weekday_counts(
        daily_counts.filter(col("day") < first_day), first_day
    ).withColumn("day", explode(horizon))
    return forecasts.join(daily_counts, ["category", "day"], "left").select(
        "category",
        col("day").alias("forecast_day"),
        coalesce("count", lit(0)).alias("actual_count"),
        get("expected", weekday("day")).alias("forecast_count"),
    )


def _estimate_weekday_counts(history: DataFrame, first_day: date) -> DataFrame:
    """Estimate each category's `expected` count per weekday, as an array starting on Monday."""
    weeks_ago = floor((datediff(lit(first_day), "day") - 1) / 7)
    weighted = history.select(
        "category",
        F.pow(WEEKLY_DECAY, weeks_ago).alias("weight"),
        weekday("day").alias("weekday"),
        "count",
    ).withColumn("mass", col("count") * col("weight"))
    weekday_sums = [
        F.sum(col("mass") * (col("weekday") == day).cast("int")) for day in range(7)
    ]

    # Normalize only over weeks with payments, so a short history is not mistaken for low volume.
    total_weight, *pooled_sums = weighted.agg(
        sum_distinct("weight"), *weekday_sums
    ).first()
    pooled_sums = [(pooled_sum or 0) + 1 for pooled_sum in pooled_sums]
    level = F.sum("mass") / (total_weight or 1)
    shares = (
        (weekday_sum + POOLING_WEIGHT * pooled_sum / sum(pooled_sums))
        / (F.sum("mass") + POOLING_WEIGHT)
        for weekday_sum, pooled_sum in zip(weekday_sums, pooled_sums, strict=True)
    )
    expected = array(*(level * share for share in shares))
    return weighted.groupBy("category").agg(expected.alias("expected"))
