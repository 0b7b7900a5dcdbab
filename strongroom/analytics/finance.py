"""Finance reports: currency conversion, settlement, restatement and audit sampling."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    lit,
    md5,
    struct,
    when,
)

from strongroom.analytics.payments import completed, get_latest_payments
from strongroom.functions.money import as_money, cents_sum, money_sum, to_cents
from strongroom.functions.time import day_of, in_range, month_number
from strongroom.operators.asof import asof_join
from strongroom.operators.ordered import PartitionSum, row_number, with_window_measures
from strongroom.operators.pick import last_per_key
from strongroom.operators.quantiles import percentile_position


def compute_monthly_spend_in_euros(
    payments: DataFrame, fx_rates: DataFrame
) -> DataFrame:
    """Sum completed spend in euros per month and category, using the latest FX rate as of each day."""
    quotes = fx_rates.filter(isnotnull("eur_per_unit")).withColumnRenamed(
        "rate_date", "day"
    )
    daily_rates = last_per_key(
        quotes, ["currency", "day"], ["published_at", "eur_per_unit"]
    )
    daily_totals = (
        completed(payments)
        .groupBy("currency", day_of("paid_at").alias("day"), "category")
        .agg(count("*").alias("payments"), F.sum("amount").alias("amount"))
    )
    rate = when(col("currency") == "EUR", 1.0).otherwise(col("eur_per_unit"))
    return (
        asof_join(daily_totals, daily_rates, ["currency"], "day")
        .groupBy(month_number("day").alias("paid_month"), "category")
        .agg(
            F.sum("payments").alias("payment_count"),
            F.sum(when(rate.isNull(), col("payments")).otherwise(0)).alias(
                "unconverted_count"
            ),
            coalesce(F.sum(col("amount") * rate), lit(0.0)).alias("total_eur"),
        )
    )


def compute_daily_settlement(payments: DataFrame) -> DataFrame:
    """Compute daily settlement per merchant and currency from the output of `with_disputes`.

    A disputed payment is booked as a sale on its payment date and reversed on its first dispute date.
    """
    sale = struct(day_of("paid_at").alias("booking_day"), lit(True).alias("is_sale"))
    reversal = struct(
        day_of("disputed_at").alias("booking_day"), lit(False).alias("is_sale")
    )
    ledger_entries = (
        completed(payments)
        .select("merchant_id", "currency", "amount", inline(array(sale, reversal)))
        .filter(isnotnull("booking_day"))
    )
    # Each window partition has at most one row per calendar day, regardless of merchant volume.
    balance_window = Window.partitionBy("merchant_id", "currency").orderBy(
        "booking_day"
    )
    amount_columns = ("sales_amount", "chargeback_amount", "net_amount", "balance")
    return (
        ledger_entries.groupBy("merchant_id", "currency", "booking_day")
        .agg(
            cents_sum(when(col("is_sale"), to_cents())).alias("sales_amount"),
            cents_sum(when(~col("is_sale"), to_cents())).alias("chargeback_amount"),
        )
        .withColumn("net_amount", col("sales_amount") - col("chargeback_amount"))
        .withColumn("balance", F.sum("net_amount").over(balance_window))
        .withColumns({name: as_money(name) for name in amount_columns})
    )


def compute_restatement(raw: DataFrame, close: datetime) -> DataFrame:
    """Compare completed spend before a period close as reported at the close and as known now."""

    def get_period_payments(df: DataFrame, is_final: bool) -> DataFrame:
        period_payments = completed(get_latest_payments(df)).filter(
            in_range("paid_at", until=close)
        )
        return period_payments.select(
            "category", "currency", "amount", lit(is_final).alias("is_final")
        )

    is_final_col = col("is_final")
    return (
        get_period_payments(
            raw.filter(in_range("load_date", until=close)), is_final=False
        )
        .unionByName(get_period_payments(raw, is_final=True))
        .groupBy("category", "currency")
        .agg(
            count_if(~is_final_col).alias("reported_count"),
            count_if(is_final_col).alias("final_count"),
            money_sum(when(~is_final_col, to_cents())).alias("reported_amount"),
            money_sum(when(is_final_col, to_cents())).alias("final_amount"),
        )
        .withColumn(
            "difference", as_money(col("final_amount") - col("reported_amount"))
        )
    )


def stratified_sample(payments: DataFrame, percent: int) -> DataFrame:
    """Sample `percent` of each category and status, rounded up, in hash order for reproducibility."""
    stratum_keys = ["category", "status"]
    hashed = payments.select(
        "transaction_id", *stratum_keys, "amount", md5("transaction_id").alias("lot")
    )
    ranked = with_window_measures(
        hashed,
        stratum_keys,
        ["lot", "transaction_id"],
        turn=row_number(),
        stratum_size=PartitionSum(lit(1)),
    )
    sample_size = percentile_position(percent)(col("stratum_size"))
    return (
        ranked.filter(col("turn") <= sample_size)
        .withColumn("weight", col("stratum_size") / sample_size)
        .drop("lot", "turn")
    )
