"""Machine learning jobs that run on the tables in a data directory."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from strongroom.analytics.payments import completed, read_payments, with_disputes
from strongroom.functions.time import in_range
from strongroom.ingest.raw import read_raw
from strongroom.learning.categories import predict_categories
from strongroom.learning.forecast import forecast_volumes
from strongroom.learning.fraud import FraudModel, to_observations, with_payer_history
from strongroom.learning.golden import build_golden_records
from strongroom.learning.segments import segment_customers
from strongroom.learning.unusual import score_payment_anomalies
from strongroom.sources.datasets import read_dataset
from strongroom.sources.scratch import scratch_path
from strongroom.vault.model import HUB_MERCHANT


def fraud_scoring(
    spark: SparkSession, data_dir: str, cutoff: datetime = datetime(2025, 5, 1)
) -> DataFrame:
    """Train and save a model on data before `cutoff`, then score subsequent completed payments.

    `is_fraud` is the ground-truth label from chargebacks, included for evaluating the scores.
    """
    chargebacks = read_dataset(spark, data_dir, "chargebacks")
    observations = with_payer_history(to_observations(read_payments(spark, data_dir)))
    model_path = scratch_path(spark, "fraud-model")
    FraudModel.train(observations, chargebacks, cutoff).save(model_path)
    holdout = completed(observations).filter(in_range("paid_at", since=cutoff))
    scored = FraudModel.load(spark, model_path).score(holdout)
    return with_disputes(scored, chargebacks).select(
        "transaction_id", "is_fraud", "fraud_score"
    )


def unusual_payment_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for each payment and rank those not flagged by any rule."""
    return score_payment_anomalies(read_payments(spark, data_dir))


def customer_golden_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each customer to a golden record with the surviving name, email and country."""
    return build_golden_records(read_raw(spark, data_dir))


def merchant_category_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a predicted category for every merchant, alongside its hub category if it has one."""
    raw = read_raw(spark, data_dir)
    return predict_categories(HUB_MERCHANT.derive(raw), raw)


def customer_segments(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Cluster customers into `count` segments by their payment category mix."""
    return segment_customers(read_payments(spark, data_dir), count)


def category_volume_forecast(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2025, 6, 2),
    days: int = 28,
) -> DataFrame:
    """Forecast daily payment counts per category from data before `first_day`, with actuals."""
    return forecast_volumes(read_payments(spark, data_dir), first_day, days)
