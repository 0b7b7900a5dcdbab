"""Temporal views of the vault: current records, validity periods and snapshots."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    date_sub,
    explode,
    expr,
    isnotnull,
    isnull,
    lead,
    lit,
    next_day,
    sequence,
    struct,
)

from strongroom.functions.time import day_of
from strongroom.operators.joins import skew_join
from strongroom.operators.ordered import Lead, Lag, row_number, with_window_measures
from strongroom.operators.pick import first_per_key, last_per_key, flag_duplicates
from strongroom.schema import HASH_KEYS, LOAD_COLUMNS, PII_COLUMNS, typed_columns
from strongroom.sources.scratch import materialize
from strongroom.sources.table import LOAD_MONTH, TimePartitioning, TableSpec
from strongroom.vault.model import HUBS, PARTY_KEYS

RECORD_TRACKING = TableSpec(
    name="sat_record_tracking",
    layer="vault",
    columns={
        "hub_name": "string",
        "hash_key": "string",
        "business_key": "string",
        **LOAD_COLUMNS,
    },
    key=("hub_name", "hash_key", *LOAD_COLUMNS),
    order=("hub_name", "hash_key", "load_date"),
    split=LOAD_MONTH,
)

LINK_EFFECTIVITY = TableSpec(
    name="sat_link_effectivity",
    layer="vault",
    columns={
        **typed_columns("link_hash_key", version_no="bigint"),
        **typed_columns(
            *PARTY_KEYS, valid_from="timestamp_ntz", valid_to="timestamp_ntz"
        ),
    },
    key=("link_hash_key", "version_no"),
    order=("link_hash_key", "version_no"),
)

POINT_IN_TIME = TableSpec(
    name="pit_customer",
    layer="vault",
    columns=typed_columns(
        "customer_hash_key",
        snapshot_at="timestamp_ntz",
        sat_load_date="timestamp_ntz",
        hashdiff="string",
    ),
    key=("customer_hash_key", "snapshot_at"),
    order=("snapshot_at", "customer_hash_key"),
    split=TimePartitioning("snapshot_month", "snapshot_at"),
)


def transaction_periods(link_df: DataFrame, satellite_df: DataFrame) -> DataFrame:
    """Return every transaction version with its parties and validity period."""
    attributes = ("amount", "currency", "status", "is_suspicious")
    link_cols = ("transaction_id", "customer_hash_key", "merchant_hash_key")
    key_cols = ["link_hash_key"]
    order_cols = ["valid_from"]
    versions_df = materialize(
        satellite_df.selectExpr(*key_cols, *attributes, "load_date as valid_from")
    )
    periods_df = with_window_measures(
        versions_df,
        key_cols,
        order_cols,
        stored=True,
        version_no=row_number(),
        valid_to=Lead("valid_from"),
    )
    return skew_join(
        periods_df, link_df.select(*key_cols, *link_cols), key_cols, like=versions_df
    ).select(
        *key_cols,
        "version_no",
        *link_cols,
        *attributes,
        "valid_from",
        "valid_to",
        isnull("valid_to").alias("is_current"),
    )


def current_customers(hub_df: DataFrame, satellite_df: DataFrame) -> DataFrame:
    """Join each customer in the hub to its latest satellite version."""
    latest_df = last_per_key(
        satellite_df.selectExpr(
            "customer_hash_key", *PII_COLUMNS, "load_date as version_load_date"
        ),
        key=["customer_hash_key"],
        order=["version_load_date"],
        version_count=count("*"),
    )
    customers_df = hub_df.selectExpr(
        "customer_hash_key", "customer_id", "load_date as first_seen"
    )
    return customers_df.join(latest_df, "customer_hash_key")


def build_scd2(df: DataFrame, key_col: str, attributes: Sequence[str]) -> DataFrame:
    """Build an SCD Type 2 dimension with a numbered validity period for each state change.

    Unlike a satellite, this records reversions to a previous state. If a key has several states
    loaded in the same second, the one that sorts first is kept.
    """
    order_cols = ["valid_from"]
    state = struct(*attributes)
    records_df = df.selectExpr(key_col, *attributes, "load_date as valid_from")
    changes_df = (
        with_window_measures(
            first_per_key(records_df, [key_col, *order_cols], attributes),
            [key_col],
            order_cols,
            was=Lag(state),
        )
        .filter(~state.eqNullSafe(col("was")))
        .drop("was")
    )
    periods_df = with_window_measures(
        changes_df,
        [key_col],
        order_cols,
        version_no=row_number(),
        valid_to=Lead("valid_from"),
    )
    return periods_df.select(
        key_col, "version_no", *attributes, "valid_from", "valid_to"
    )


def build_record_tracking(raw_df: DataFrame) -> DataFrame:
    """Return every load date and record source per hub key. The hub keeps only the first."""
    stack_args = ", ".join(
        f"'{hub.name}', {hub.hash_key}, {HASH_KEYS[hub.hash_key]}" for hub in HUBS
    )
    stack_expr = (
        f"stack({len(HUBS)}, {stack_args}) as (hub_name, hash_key, business_key)"
    )
    return (
        raw_df.selectExpr(stack_expr, *LOAD_COLUMNS)
        .filter(isnotnull("hash_key"))
        .distinct()
    )


def _monday_on_or_after(timestamp_col: str) -> Column:
    return next_day(day_of(expr(f"{timestamp_col} - interval 1 microsecond")), "Monday")


def build_weekly_snapshots(satellite_df: DataFrame, until: datetime) -> DataFrame:
    """Return each customer's effective version at the start of every Monday up to `until`."""
    last_monday = until.date() - timedelta(days=until.weekday())
    versions_df = satellite_df.select(
        "customer_hash_key",
        _monday_on_or_after("load_date").alias("first_monday"),
        col("load_date").alias("sat_load_date"),
        "hashdiff",
    ).filter(col("first_monday") <= last_monday)
    weekly_df = last_per_key(
        versions_df, ["customer_hash_key", "first_monday"], ["sat_load_date"]
    )
    # Each customer now has at most one row per week, so every window partition is small.
    customer_window = Window.partitionBy("customer_hash_key").orderBy("first_monday")
    valid_through = coalesce(
        date_sub(lead("first_monday").over(customer_window), 7), lit(last_monday)
    )
    snapshot_dates = sequence("first_monday", "held_until", expr("interval 7 days"))
    return (
        weekly_df.withColumn("held_until", valid_through)
        .withColumn("snapshot_at", explode(snapshot_dates.cast("array<timestamp_ntz>")))
        .select(*POINT_IN_TIME.columns)
    )


def get_merchant_aliases(raw_df: DataFrame) -> DataFrame:
    """Return each merchant's name and category pairs, flagging the most frequently used."""
    aliases_df = raw_df.groupBy("merchant_id", "merchant_name", "category").agg(
        F.min("load_date").alias("first_load_date"),
        F.max("load_date").alias("last_load_date"),
        count_distinct("transaction_id").alias("transaction_count"),
    )
    ranked_df = flag_duplicates(
        aliases_df.withColumn("rarity", -col("transaction_count")),
        key=["merchant_id"],
        order=["rarity", "first_load_date", "merchant_name", "category"],
        flag="is_rarer",
    )
    return ranked_df.selectExpr(*aliases_df.columns, "not is_rarer as is_usual")
