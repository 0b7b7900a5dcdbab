"""Streaming alerts for anomalous payments and accounts with high transaction velocity."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_distinct, explode
from pyspark.sql.streaming import StreamingQuery

from strongroom.functions.hashing import hash_key
from strongroom.functions.rules import anomaly_reason, is_anomaly
from strongroom.functions.text import is_non_empty
from strongroom.functions.time import floor_to_interval
from strongroom.operators.joins import prefilter_by_keys, narrowing, skew_join
from strongroom.operators.merge import upsert
from strongroom.schema import POSITION_COLUMNS, typed_columns
from strongroom.sources.scratch import materialize
from strongroom.sources.table import TimePartitioning, TableSpec
from strongroom.sources.topic import Topic
from strongroom.sources.warehouse import Warehouse
from strongroom.streaming.lifecycle import (
    DEFAULT_INTERVAL,
    make_append_handler,
    read_payment_stream,
    start_stream,
)
from strongroom.streaming.state import StateLog
from strongroom.vault.history import current_customers
from strongroom.vault.model import HUB_CUSTOMER, SAT_CUSTOMER

BURST_WINDOW = timedelta(minutes=10)
BURST_SLIDE = timedelta(minutes=5)
MIN_BURST_TRANSACTIONS = 5

ANOMALY_ALERTS = TableSpec(
    name="anomaly_alerts",
    layer="live",
    columns=typed_columns(
        *POSITION_COLUMNS,
        "transaction_id",
        "customer_id",
        "amount",
        anomaly_reason="string",
        known_customer="boolean",
        vault_email="string",
        vault_country="string",
        country_differs="boolean",
    ),
    key=tuple(POSITION_COLUMNS),
    order=tuple(POSITION_COLUMNS),
)

VELOCITY_ALERTS = TableSpec(
    name="velocity_alerts",
    layer="live",
    columns=typed_columns(
        "account_id",
        window_start="timestamp_ntz",
        transaction_count="bigint",
        merchant_count="bigint",
        max_amount="double",
    ),
    key=("account_id", "window_start"),
    order=("window_start", "account_id"),
    split=TimePartitioning("window_day", "window_start", daily=True),
)

# Transaction activity per account and slide interval.
ACCOUNT_ACTIVITY = TableSpec(
    name="account_activity",
    layer="live",
    columns=typed_columns(
        *("account_id", "transaction_id", "merchant_id", "amount"),
        slot="timestamp_ntz",
        revision="bigint",
    ),
    order=("slot", "account_id"),
    split=TimePartitioning("msg_day", "slot", daily=True),
)


def start_anomaly_alerts(
    topic: Topic, warehouse: Warehouse, every: timedelta | None = DEFAULT_INTERVAL
) -> StreamingQuery:
    """Append anomalous messages to `ANOMALY_ALERTS`, enriched with current vault customer data."""
    append_batch = make_append_handler(warehouse.batch_table(ANOMALY_ALERTS))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        anomalies = materialize(batch_df)
        if anomalies.isEmpty():
            return
        alerts = (
            skew_join(
                anomalies,
                _lookup_vault_customers(warehouse, anomalies),
                ["customer_id"],
                "left",
            )
            .withColumn("anomaly_reason", anomaly_reason())
            .withColumn(
                "country_differs", col("vault_country") != col("customer_country")
            )
            .fillna(False, ["known_customer", "country_differs"])
        )
        append_batch(alerts, batch_id)

    messages, checkpoint_path = read_payment_stream(topic, warehouse, ANOMALY_ALERTS)
    return start_stream(
        messages.filter(is_anomaly()), process_batch, checkpoint_path, every
    )


def _lookup_vault_customers(warehouse: Warehouse, messages: DataFrame) -> DataFrame:
    prefilter_customers = narrowing(
        messages.select(hash_key("customer_id").alias("customer_hash_key"))
    )
    hub, satellite = (
        prefilter_customers(warehouse.read(spec))
        for spec in (HUB_CUSTOMER, SAT_CUSTOMER)
    )
    return materialize(
        current_customers(hub, satellite).selectExpr(
            "customer_id",
            "true as known_customer",
            "customer_email as vault_email",
            "customer_country as vault_country",
        )
    )


def start_velocity_alerts(
    topic: Topic, warehouse: Warehouse, every: timedelta | None = DEFAULT_INTERVAL
) -> StreamingQuery:
    """Upsert bursts into `VELOCITY_ALERTS` on detection and as more transactions arrive.

    A burst is a sliding `msg_time` window with at least `MIN_BURST_TRANSACTIONS` distinct
    transactions for one account. Each batch recomputes the affected windows, regardless of age.
    """
    window_key = list(VELOCITY_ALERTS.key)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        activity_log = StateLog.open(warehouse.table(ACCOUNT_ACTIVITY), batch_id)
        slot = floor_to_interval("msg_time", BURST_SLIDE).alias("slot")
        grouped = batch_df.groupBy("account_id", "transaction_id", "merchant_id", slot)
        new_activity = materialize(grouped.agg(F.max("amount").alias("amount")))
        min_slot, max_slot = new_activity.agg(F.min("slot"), F.max("slot")).first()
        if min_slot is None:
            return
        prior_activity = activity_log.earlier(
            min_slot - BURST_WINDOW, max_slot + BURST_WINDOW
        ).drop("revision")
        bursts = _detect_bursts(
            prefilter_by_keys(
                prior_activity, new_activity.select("account_id")
            ).unionByName(new_activity)
        )
        affected_windows = _assign_windows(new_activity).select(*window_key).distinct()
        upsert(
            warehouse.table(VELOCITY_ALERTS),
            materialize(bursts.join(affected_windows, window_key)),
        )
        activity_log.add(new_activity)

    messages, checkpoint_path = read_payment_stream(topic, warehouse, VELOCITY_ALERTS)
    return start_stream(
        messages.filter(is_non_empty("account_id")),
        process_batch,
        checkpoint_path,
        every,
    )


def _assign_windows(activity: DataFrame) -> DataFrame:
    window_starts = (
        col("slot") - i * BURST_SLIDE for i in range(BURST_WINDOW // BURST_SLIDE)
    )
    return activity.withColumn("window_start", explode(array(*window_starts)))


def _detect_bursts(activity: DataFrame) -> DataFrame:
    return (
        _assign_windows(activity)
        .groupBy(*VELOCITY_ALERTS.key)
        .agg(
            count_distinct("transaction_id").alias("transaction_count"),
            count_distinct("merchant_id").alias("merchant_count"),
            F.max("amount").alias("max_amount"),
        )
        .filter(col("transaction_count") >= MIN_BURST_TRANSACTIONS)
    )
