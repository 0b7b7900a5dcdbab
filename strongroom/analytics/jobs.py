"""Reporting jobs that run on the tables in a data folder."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from strongroom.analytics import affinity, customers, dashboards, finance
from strongroom.analytics.payments import read_payments, read_payments_with_disputes
from strongroom.ingest.raw import read_raw
from strongroom.sources.datasets import read_dataset
from strongroom.vault.model import SAT_TRANSACTION


def transaction_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact table used by the other reports, with one row per transaction."""
    return read_payments(spark, data_dir)


def category_spend_eur(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly spend per category in euros, with a count of unconverted payments."""
    fx_rates = read_dataset(spark, data_dir, "fx_rates")
    return finance.compute_monthly_spend_in_euros(
        read_payments(spark, data_dir), fx_rates
    )


def merchant_daily_settlement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily sales, chargebacks and running balance per merchant and currency, to the cent."""
    return finance.compute_daily_settlement(
        read_payments_with_disputes(spark, data_dir)
    )


def category_spend_restatement(
    spark: SparkSession, data_dir: str, close: datetime = datetime(2025, 4, 1)
) -> DataFrame:
    """Show how late-arriving rows and corrections changed the spend reported at a period close."""
    return finance.compute_restatement(read_raw(spark, data_dir), close)


def audit_sample(spark: SparkSession, data_dir: str, percent: int = 2) -> DataFrame:
    """Draw a reproducible, weighted sample of payments covering every category and status."""
    return finance.stratified_sample(read_payments(spark, data_dir), percent)


def top_merchants_per_category(
    spark: SparkSession, data_dir: str, count: int = 5
) -> DataFrame:
    """Return the top merchants by spend for each month and category."""
    return dashboards.get_top_merchants_by_category(
        read_payments(spark, data_dir), count
    )


def spend_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate payments by category, country and status, including all subtotals."""
    return dashboards.build_spending_cube(read_payments(spark, data_dir))


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the status transitions recorded in the transaction satellite."""
    return dashboards.compute_status_transitions(
        SAT_TRANSACTION.derive(read_raw(spark, data_dir))
    )


def customer_value_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each customer on recency, frequency and monetary value (RFM) relative to all others."""
    return customers.compute_rfm_scores(read_payments(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention for each monthly cohort of new customers."""
    return customers.compute_cohort_retention(read_payments(spark, data_dir))


def recurring_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payment series that look like monthly subscriptions."""
    return customers.detect_subscriptions(read_payments(spark, data_dir))


def merchant_affinity(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Find each merchant's top matches by the Jaccard similarity of their customer sets."""
    return affinity.get_similar_merchants(read_raw(spark, data_dir), count)
