"""Risk jobs that run on the tables in a data directory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from strongroom.analytics.payments import read_payments, read_payments_with_disputes
from strongroom.risk import disputes, names, outliers, sequences, velocity
from strongroom.vault.jobs import customer_current

AMOUNT_LIMITS = (100, 250, 500, 1000, 2500, 5000, 10000)


def duplicate_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect purchases that were charged again within two minutes."""
    return sequences.detect_double_charges(read_payments(spark, data_dir))


def country_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect customers who pay from two countries within an hour."""
    return sequences.detect_impossible_travel(read_payments(spark, data_dir))


def card_testing_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect accounts with repeated failed attempts followed by a successful payment."""
    return sequences.detect_card_testing(read_payments(spark, data_dir))


def payment_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute account velocity features for each payment, as input for risk rules."""
    return velocity.account_velocity(read_payments(spark, data_dir))


def customer_amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect payments that are unusually large for the customer, even if below all fixed limits."""
    return outliers.detect_amount_outliers(read_payments(spark, data_dir))


def merchant_failure_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily failures per merchant and flag days when the failure rate more than tripled."""
    return outliers.detect_failure_spikes(read_payments(spark, data_dir))


def merchant_chargeback_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the chargeback rate per merchant and month of sale."""
    return disputes.chargeback_rates(read_payments_with_disputes(spark, data_dir))


def anomaly_rule_backtest(
    spark: SparkSession, data_dir: str, limits: Sequence[int] = AMOUNT_LIMITS
) -> DataFrame:
    """Measure how much confirmed fraud the anomaly rule would have caught at each amount limit."""
    return disputes.backtest(read_payments_with_disputes(spark, data_dir), limits)


def customer_name_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of current customers whose names suggest a duplicate registration."""
    return names.find_similar_names(customer_current(spark, data_dir))
