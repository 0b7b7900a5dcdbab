"""Large, failed and flagged transaction versions, enriched with customer details."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from strongroom.functions.rules import anomaly_reason, is_anomaly
from strongroom.functions.time import day_of
from strongroom.operators.asof import asof_join
from strongroom.operators.fanout import fan_out_join
from strongroom.operators.joins import prefilter_by_keys, skew_join
from strongroom.operators.size import is_broadcastable, materialize_if_large
from strongroom.schema import PII_COLUMNS, typed_columns
from strongroom.sources.scratch import materialize
from strongroom.sources.table import LOAD_MONTH, TableSpec

_FACT_COLUMNS = ("amount", "currency", "status", "category")
_CUSTOMER_KEY = "customer_hash_key"

ANOMALY_TRANSACTIONS = TableSpec(
    name="anomaly_transactions",
    layer="gold",
    columns=typed_columns(
        "transaction_id",
        "link_hash_key",
        "customer_id",
        *PII_COLUMNS,
        *_FACT_COLUMNS,
        anomaly_reason="string",
        load_date="timestamp_ntz",
    ),
    key=("link_hash_key", "load_date", *PII_COLUMNS),
    order=("transaction_id",),
    split=LOAD_MONTH,
)


def _filter_anomalies(transaction_sat: DataFrame) -> DataFrame:
    return transaction_sat.filter(is_anomaly()).select(
        "link_hash_key",
        *_FACT_COLUMNS,
        anomaly_reason().alias("anomaly_reason"),
        "load_date",
    )


def _with_customer_key(anomalies: DataFrame, link: DataFrame) -> DataFrame:
    link_keys = link.select("link_hash_key", "transaction_id", _CUSTOMER_KEY)
    if not is_broadcastable(link_keys):
        link_keys = prefilter_by_keys(link_keys, anomalies.select("link_hash_key"))
    return skew_join(anomalies, link_keys, ["link_hash_key"])


def owned_anomalies(link: DataFrame, transaction_sat: DataFrame) -> DataFrame:
    """Return the anomalous stored versions with their transaction ID and customer key."""
    # Preparing the join reads the anomalies four times, so avoid rescanning the whole satellite.
    return _with_customer_key(
        materialize_if_large(_filter_anomalies(transaction_sat)), link
    )


def join_customer_versions(
    anomalies: DataFrame,
    customer_hub: DataFrame,
    customer_sat: DataFrame,
    like: DataFrame,
) -> DataFrame:
    """Build the mart by joining each `owned_anomalies` row to every version of its customer.

    `like` is a materialized DataFrame with the same hot customer keys, used to detect skew.
    """
    with_customer_id = skew_join(
        anomalies,
        customer_hub.select(_CUSTOMER_KEY, "customer_id"),
        [_CUSTOMER_KEY],
        like=like,
    )
    mart = fan_out_join(
        with_customer_id,
        customer_sat.select(_CUSTOMER_KEY, *PII_COLUMNS),
        [_CUSTOMER_KEY],
        like=like,
    )
    return mart.select(*ANOMALY_TRANSACTIONS.columns)


def get_anomalies_as_of_load(
    link: DataFrame,
    transaction_sat: DataFrame,
    customer_hub: DataFrame,
    customer_sat: DataFrame,
) -> DataFrame:
    """Return one row per anomaly, with the customer version in effect at its load date."""
    anomalies = _with_customer_key(
        materialize(_filter_anomalies(transaction_sat)), link
    )
    customer_history = customer_sat.selectExpr(
        _CUSTOMER_KEY, "load_date", *PII_COLUMNS, "load_date as customer_load_date"
    )
    versions = skew_join(
        materialize(customer_history),
        customer_hub.select(_CUSTOMER_KEY, "customer_id"),
        [_CUSTOMER_KEY],
    )
    return asof_join(anomalies, versions, [_CUSTOMER_KEY], "load_date").select(
        *ANOMALY_TRANSACTIONS.columns, "customer_load_date"
    )


def aggregate_daily_reasons(transaction_sat: DataFrame) -> DataFrame:
    """Compute the version count, total amount and daily share by load day and anomaly reason."""
    volumes = transaction_sat.groupBy(
        day_of("load_date").alias("load_day"), anomaly_reason().alias("anomaly_reason")
    ).agg(count("*").alias("version_count"), F.sum("amount").alias("total_amount"))
    daily_count = F.sum("version_count").over(Window.partitionBy("load_day"))
    return volumes.withColumn("day_share", col("version_count") / daily_count)
