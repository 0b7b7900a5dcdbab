"""Vault jobs that read tables from a data directory and target a scratch warehouse."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, when

from strongroom.functions.time import in_range
from strongroom.ingest.raw import read_raw
from strongroom.operators.joins import skew_join
from strongroom.operators.merge import upsert
from strongroom.schema import PII_COLUMNS
from strongroom.sources.datasets import read_dataset
from strongroom.sources.scratch import materialize
from strongroom.sources.warehouse import Warehouse
from strongroom.vault import history, relations
from strongroom.vault.load import compact, load_tables, merge
from strongroom.vault.model import (
    HUB_ACCOUNT,
    HUB_CUSTOMER,
    HUB_MERCHANT,
    HUBS,
    LINK_TRANSACTION,
    PARTY_KEYS,
    SAT_CUSTOMER,
    SAT_TRANSACTION,
    VaultSpec,
)

LoadRange = tuple[datetime | None, datetime | None]

# Load out of order: the newest range, the oldest, the gap between, then a replay of the newest.
BACKFILL_SLICES: Sequence[LoadRange] = (
    (datetime(2025, 5, 1), None),
    (None, datetime(2025, 3, 1)),
    (datetime(2025, 3, 1), datetime(2025, 5, 1)),
    (datetime(2025, 5, 1), None),
)


def build_scratch_warehouse(
    spark: SparkSession, data_dir: str, *specs: VaultSpec
) -> Warehouse:
    """Create a scratch warehouse and load the given vault tables from raw data in `data_dir`."""
    warehouse = Warehouse.scratch(spark)
    load_tables(warehouse, specs, read_raw(spark, data_dir))
    return warehouse


def hub_customer_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the customer hub with each customer's first load date and record source."""
    return build_scratch_warehouse(spark, data_dir, HUB_CUSTOMER).read(HUB_CUSTOMER)


def hub_account_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the account hub, skipping payments without an account."""
    return build_scratch_warehouse(spark, data_dir, HUB_ACCOUNT).read(HUB_ACCOUNT)


def hub_merchant_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the merchant hub with the name and category from each merchant's earliest row."""
    return build_scratch_warehouse(spark, data_dir, HUB_MERCHANT).read(HUB_MERCHANT)


def link_transaction_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the link between each transaction and the parties in its earliest row."""
    return build_scratch_warehouse(spark, data_dir, LINK_TRANSACTION).read(
        LINK_TRANSACTION
    )


def sat_transaction_details_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the history of each transaction's amount, currency, status, category and flag."""
    return build_scratch_warehouse(spark, data_dir, SAT_TRANSACTION).read(
        SAT_TRANSACTION
    )


def sat_customer_info_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the history of each customer's name, email address and country."""
    return build_scratch_warehouse(spark, data_dir, SAT_CUSTOMER).read(SAT_CUSTOMER)


def _with_presence_flags(
    stored_df: DataFrame, join_keys: Sequence[str], **lookup_dfs: DataFrame
) -> DataFrame:
    """Add a flag column per lookup table: true if it contains the row's join key, else null."""
    flagged_df = stored_df
    for flag_col, lookup_df in lookup_dfs.items():
        keys_df = (
            lookup_df.select(*join_keys).distinct().withColumn(flag_col, lit(True))
        )
        flagged_df = skew_join(flagged_df, keys_df, join_keys, "left", like=stored_df)
    return flagged_df


def _upsert_outcomes(
    spec: VaultSpec, prior_df: DataFrame, incoming_df: DataFrame
) -> DataFrame:
    """Upsert into a stored copy of `prior_df` and label each row kept, replaced or inserted."""
    table = Warehouse.scratch(prior_df.sparkSession).store(spec, prior_df)
    incoming_df = materialize(incoming_df)
    upsert(table, incoming_df)
    flagged_df = _with_presence_flags(
        table.read(), spec.key, came_in=incoming_df, was_held=prior_df
    )
    outcome = (
        when(isnull("came_in"), "kept")
        .when(col("was_held"), "replaced")
        .otherwise("inserted")
    )
    return flagged_df.select(*spec.columns, outcome.alias("outcome"))


def hub_upsert_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a full rescan of the raw table into a legacy feed's customer hub."""
    prior_df = read_dataset(spark, data_dir, "prior_hub_customer")
    return _upsert_outcomes(
        HUB_CUSTOMER, prior_df, HUB_CUSTOMER.derive(read_raw(spark, data_dir))
    )


def sat_upsert_composite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a full rescan into a legacy feed's customer satellite by hash key and load date."""
    prior_df = read_dataset(spark, data_dir, "prior_sat_customer_info")
    return _upsert_outcomes(
        SAT_CUSTOMER, prior_df, SAT_CUSTOMER.derive(read_raw(spark, data_dir))
    )


def link_upsert_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a full rescan into a legacy feed's transaction link."""
    prior_df = read_dataset(spark, data_dir, "prior_link_transaction")
    incoming_df = LINK_TRANSACTION.derive(read_raw(spark, data_dir))
    return _upsert_outcomes(LINK_TRANSACTION, prior_df, incoming_df)


def link_incremental_merge(
    spark: SparkSession, data_dir: str, since: datetime | None = datetime(2025, 1, 8)
) -> DataFrame:
    """Deduplicate a legacy feed's link and merge in the raw rows loaded at or after `since`.

    The `origin` column marks each row as 'stored' or 'new'.
    """
    spec = LINK_TRANSACTION
    prior_df = read_dataset(spark, data_dir, "prior_link_transaction")
    link_table = Warehouse.scratch(spark).store(spec, spec.converge(prior_df))
    merge(link_table, read_raw(spark, data_dir), since, stored_wins_ties=True)
    flagged_df = _with_presence_flags(
        link_table.read(), [*spec.key, "load_date"], was_held=prior_df
    )
    origin = when(col("was_held"), "stored").otherwise("new")
    return flagged_df.select(*spec.columns, origin.alias("origin"))


def sat_out_of_order_merge(
    spark: SparkSession, data_dir: str, slices: Sequence[LoadRange] = BACKFILL_SLICES
) -> DataFrame:
    """Backfill the transaction satellite by merging load date ranges in the given order."""
    satellite_table = Warehouse.scratch(spark).table(SAT_TRANSACTION)
    raw_df = read_raw(spark, data_dir)
    for since, until in slices:
        merge(satellite_table, raw_df.filter(in_range("load_date", since, until)))
    return satellite_table.read()


def link_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate a legacy feed's link to one row per transaction."""
    prior_df = read_dataset(spark, data_dir, "prior_link_transaction")
    return compact(Warehouse.scratch(spark).store(LINK_TRANSACTION, prior_df))


def transaction_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every transaction version with its version number and validity period."""
    raw_df = read_raw(spark, data_dir)
    return history.transaction_periods(
        LINK_TRANSACTION.derive(raw_df), SAT_TRANSACTION.derive(raw_df)
    )


def customer_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest details in the vault for each customer."""
    raw_df = read_raw(spark, data_dir)
    return history.current_customers(
        HUB_CUSTOMER.derive(raw_df), SAT_CUSTOMER.derive(raw_df)
    )


def customer_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD Type 2 history of each customer's details."""
    return history.build_scd2(read_raw(spark, data_dir), "customer_id", PII_COLUMNS)


def link_effectivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store each transaction's parties by validity period. The link keeps only the first set."""
    raw_df = read_raw(spark, data_dir).withColumnRenamed(
        "transaction_hash_key", "link_hash_key"
    )
    periods_df = history.build_scd2(raw_df, "link_hash_key", PARTY_KEYS)
    return Warehouse.scratch(spark).store(history.LINK_EFFECTIVITY, periods_df).read()


def hub_record_tracking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store every distinct load date and record source of each customer, account and merchant."""
    tracking_df = history.build_record_tracking(read_raw(spark, data_dir))
    return Warehouse.scratch(spark).store(history.RECORD_TRACKING, tracking_df).read()


def customer_point_in_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the weekly snapshots that turn an as-of lookup of a customer into an equi-join."""
    raw_df = read_raw(spark, data_dir)
    (max_load_date,) = raw_df.agg(F.max("load_date")).first()
    table = Warehouse.scratch(spark).table(history.POINT_IN_TIME)
    if max_load_date is not None:
        table.replace(
            history.build_weekly_snapshots(SAT_CUSTOMER.derive(raw_df), max_load_date)
        )
    return table.read()


def merchant_attribute_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all names and categories of each merchant. The hub keeps only the first."""
    return history.get_merchant_aliases(read_raw(spark, data_dir))


def bridge_customer_merchant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the customer-account-merchant bridge, so reports need not join the link and hubs."""
    raw_df = read_raw(spark, data_dir)
    hub_dfs = [hub.derive(raw_df) for hub in HUBS]
    bridge_df = relations.build_customer_merchant_bridge(
        LINK_TRANSACTION.derive(raw_df), hub_dfs
    )
    return Warehouse.scratch(spark).store(relations.BRIDGE, bridge_df).read()


def customer_same_as_link(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the same-as link that maps each customer ID variant to its master ID."""
    mapping_df = relations.map_master_customer_ids(read_raw(spark, data_dir))
    return Warehouse.scratch(spark).store(relations.SAME_AS_LINK, mapping_df).read()
