"""Build the payment fact table and enrich it with disputes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from strongroom.functions.rules import has_status
from strongroom.functions.time import parse_event_time, to_epoch_micros
from strongroom.ingest.raw import read_raw
from strongroom.operators.pick import first_per_key
from strongroom.sources.datasets import read_dataset

# Listed in tie-break order for records with identical timestamps.
PAYMENT_ATTRIBUTES = (
    "customer_id",
    "account_id",
    "merchant_id",
    "amount",
    "currency",
    "status",
    "category",
    "is_suspicious",
    "customer_country",
)


def get_latest_payments(raw: DataFrame) -> DataFrame:
    """Return each transaction's latest state and its first (`paid_at`) and last (`updated_at`) event times.

    Records are ordered by event time, so a late or replayed old record never replaces a newer one.
    An unparseable event time falls back to the load time.
    """
    events = raw.withColumn(
        "occurred", coalesce(parse_event_time(), "load_date")
    ).select(
        "transaction_id",
        *PAYMENT_ATTRIBUTES,
        col("occurred").alias("updated_at"),
        (-to_epoch_micros("occurred")).alias("event_age"),
        (-to_epoch_micros("load_date")).alias("load_age"),
    )
    latest = first_per_key(
        events,
        ["transaction_id"],
        ["event_age", "load_age"],
        paid_at=F.min("updated_at"),
    )
    return latest.select("transaction_id", *PAYMENT_ATTRIBUTES, "paid_at", "updated_at")


def completed(payments: DataFrame) -> DataFrame:
    """Filter to completed payments."""
    return payments.filter(has_status("completed"))


def with_disputes(payments: DataFrame, chargebacks: DataFrame) -> DataFrame:
    """Add each payment's first dispute time, if any, and whether any dispute cited fraud."""
    disputes = chargebacks.groupBy("transaction_id").agg(
        F.min("filed_at").alias("disputed_at"),
        F.max(col("reason") == "fraud").alias("is_fraud"),
    )
    return payments.join(disputes, "transaction_id", "left").fillna({"is_fraud": False})


def read_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the latest state of each transaction from the raw table in a data folder."""
    return get_latest_payments(read_raw(spark, data_dir))


def read_payments_with_disputes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all payments in a data folder and add the dispute columns from `with_disputes`."""
    chargebacks = read_dataset(spark, data_dir, "chargebacks")
    return with_disputes(read_payments(spark, data_dir), chargebacks)
