"""Merchant chargeback rates and anomaly rule backtesting. Inputs come from `with_disputes`."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    datediff,
    inline,
    lit,
    struct,
    try_divide,
)

from strongroom.analytics.payments import completed
from strongroom.functions.rules import is_anomaly
from strongroom.functions.time import day_of, month_number


def chargeback_rates(payments: DataFrame) -> DataFrame:
    """Compute dispute rates and average days to dispute per merchant and payment month.

    Only completed payments are included.
    """
    days_to_dispute = datediff(day_of("disputed_at"), day_of("paid_at"))
    return (
        completed(payments)
        .groupBy("merchant_id", month_number("paid_at").alias("paid_month"))
        .agg(
            count("*").alias("payment_count"),
            count("disputed_at").alias("disputed_count"),
            count_if("is_fraud").alias("fraud_count"),
            (count("disputed_at") / count("*")).alias("dispute_rate"),
            avg(days_to_dispute).alias("avg_days_to_dispute"),
        )
    )


def backtest(payments: DataFrame, thresholds: Sequence[int]) -> DataFrame:
    """Compute the anomaly rule's precision and recall at each amount threshold in one pass."""
    is_fraud = col("is_fraud")
    threshold_metrics = (
        struct(
            lit(threshold).alias("amount_limit"),
            count_if(is_anomaly(threshold)).alias("alert_count"),
            count_if(is_fraud & is_anomaly(threshold)).alias("caught_count"),
            count_if(is_fraud & ~is_anomaly(threshold)).alias("missed_count"),
        )
        for threshold in thresholds
    )
    fraud_count = col("caught_count") + col("missed_count")
    return (
        payments.agg(array(*threshold_metrics).alias("trials"))
        .select(inline("trials"))
        .withColumn("alert_precision", try_divide("caught_count", "alert_count"))
        .withColumn("alert_recall", try_divide("caught_count", fraud_count))
    )
