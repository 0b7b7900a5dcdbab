"""Detection of suspicious patterns in consecutive payments."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, count_if, isnotnull, struct, when

from strongroom.analytics.payments import completed
from strongroom.functions.rules import has_status
from strongroom.functions.text import is_non_empty, trimmed_upper
from strongroom.functions.time import seconds_between
from strongroom.operators.ordered import LastNonNull, Lag, with_window_measures

DOUBLE_CHARGE_WINDOW = timedelta(minutes=2)
IMPOSSIBLE_TRAVEL_WINDOW = timedelta(hours=1)
CARD_TESTING_WINDOW = timedelta(minutes=10)
MIN_CARD_TESTING_ATTEMPTS = 3

_ORDER_COLUMNS = ["paid_at", "transaction_id"]


def _follows_within(max_gap: timedelta) -> Column:
    return col("paid_at") <= col("before.paid_at") + max_gap


def _gap_seconds() -> Column:
    return seconds_between("before.paid_at", "paid_at").alias("gap_seconds")


def detect_double_charges(payments: DataFrame) -> DataFrame:
    """Detect completed payments repeated under a different ID within `DOUBLE_CHARGE_WINDOW`."""
    purchase_key = ["customer_id", "account_id", "merchant_id", "currency", "amount"]
    charges = completed(payments).select(*purchase_key, *_ORDER_COLUMNS)
    return (
        with_window_measures(
            charges, purchase_key, _ORDER_COLUMNS, before=Lag(struct(*_ORDER_COLUMNS))
        )
        .filter(_follows_within(DOUBLE_CHARGE_WINDOW))
        .select(
            "transaction_id",
            col("before.transaction_id").alias("previous_transaction_id"),
            "customer_id",
            "merchant_id",
            "amount",
            "paid_at",
            _gap_seconds(),
        )
    )


def detect_impossible_travel(payments: DataFrame) -> DataFrame:
    """Detect implausibly fast country changes between a customer's consecutive payments."""
    with_country = payments.select(
        "customer_id",
        *_ORDER_COLUMNS,
        trimmed_upper("customer_country").alias("country")
    ).filter(is_non_empty("country"))
    return (
        with_window_measures(
            with_country,
            ["customer_id"],
            _ORDER_COLUMNS,
            before=Lag(struct(*_ORDER_COLUMNS, "country")),
        )
        .filter(
            _follows_within(IMPOSSIBLE_TRAVEL_WINDOW)
            & (col("country") != col("before.country"))
        )
        .select(
            "transaction_id",
            col("before.transaction_id").alias("previous_transaction_id"),
            "customer_id",
            col("before.country").alias("from_country"),
            col("country").alias("to_country"),
            _gap_seconds(),
        )
    )


def detect_card_testing(payments: DataFrame) -> DataFrame:
    """Detect completed payments that directly follow a run of rapid failures on one account."""
    is_failed = has_status("failed")
    attempts = payments.filter(is_non_empty("account_id")).select(
        "account_id", *_ORDER_COLUMNS, "merchant_id", "amount", "status"
    )
    with_previous = with_window_measures(
        attempts,
        ["account_id"],
        _ORDER_COLUMNS,
        before=Lag(struct("paid_at", "status")),
    )
    continues_run = col("before.status").eqNullSafe("failed") & _follows_within(
        CARD_TESTING_WINDOW
    )
    # A run is keyed by the ID of its first failure and includes the success that ends it.
    run_attempts = (
        with_previous.filter(is_failed | (has_status("completed") & continues_run))
        .withColumn("opens", when(~continues_run, col("transaction_id")))
        .drop("before")
    )
    success = when(
        ~is_failed, struct("transaction_id", "account_id", "amount", "paid_at")
    )
    return (
        with_window_measures(
            run_attempts, ["account_id"], _ORDER_COLUMNS, run=LastNonNull("opens")
        )
        .groupBy("account_id", "run")
        .agg(
            F.max(success).alias("success"),
            count_if(is_failed).alias("failed_count"),
            F.min("paid_at").alias("run_start"),
            count_distinct(when(is_failed, col("merchant_id"))).alias("merchant_count"),
        )
        .filter(
            isnotnull("success") & (col("failed_count") >= MIN_CARD_TESTING_ATTEMPTS)
        )
        .select("success.*", "failed_count", "run_start", "merchant_count")
    )
