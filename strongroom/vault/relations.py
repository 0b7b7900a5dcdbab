"""Derived vault tables that relate keys to each other: the bridge and the same-as link."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct

from strongroom.functions.hashing import compact_key, hash_key, expand_key
from strongroom.functions.text import trimmed_lower
from strongroom.operators.joins import skew_join
from strongroom.operators.pick import first_per_key
from strongroom.operators.size import materialize_if_large
from strongroom.schema import HASH_KEYS, typed_columns
from strongroom.sources.scratch import materialize
from strongroom.sources.table import TableSpec
from strongroom.sources.warehouse import Warehouse
from strongroom.vault.model import (
    HUB_ACCOUNT,
    HUB_CUSTOMER,
    HUB_MERCHANT,
    LINK_TRANSACTION,
    PARTY_KEYS,
    SAT_CUSTOMER,
    SAT_TRANSACTION,
    Satellite,
    VaultSpec,
)

_BRIDGE_KEY = ("customer_hash_key", "account_hash_key", "merchant_hash_key")

BRIDGE = TableSpec(
    name="bridge_customer_merchant",
    layer="vault",
    columns=typed_columns(
        *_BRIDGE_KEY,
        "customer_id",
        "account_id",
        "merchant_id",
        transaction_count="bigint",
        first_load_date="timestamp_ntz",
        last_load_date="timestamp_ntz",
    ),
    key=_BRIDGE_KEY,
    order=_BRIDGE_KEY,
)

SAME_AS_LINK = TableSpec(
    name="link_customer_same_as",
    layer="vault",
    columns=typed_columns(
        "customer_id",
        master_customer_id="string",
        master_hash_key="string",
        spelling_count="bigint",
    ),
    key=("customer_id",),
    order=("customer_id",),
)


def build_customer_merchant_bridge(
    link_df: DataFrame, hub_dfs: Iterable[DataFrame]
) -> DataFrame:
    """Aggregate the link by customer, account and merchant, and join in their business keys."""
    bridge_df = combinations_df = materialize(
        link_df.groupBy(*_BRIDGE_KEY).agg(
            count("*").alias("transaction_count"),
            F.min("load_date").alias("first_load_date"),
            F.max("load_date").alias("last_load_date"),
        )
    )
    for hub_df in hub_dfs:
        (join_key,) = HASH_KEYS.keys() & hub_df.columns
        business_keys_df = hub_df.select(join_key, HASH_KEYS[join_key])
        bridge_df = skew_join(
            bridge_df, business_keys_df, [join_key], "left", like=combinations_df
        )
    return bridge_df.select(*BRIDGE.columns)


def build_link_overview(warehouse: Warehouse) -> DataFrame:
    """Enrich each stored link row with its party identifiers and satellite version counts."""

    def read_with_compact_key(spec: VaultSpec, *columns: Column | str) -> DataFrame:
        return warehouse.read(spec).select(compact_key(spec.hash_key), *columns)

    def count_versions(satellite: Satellite, count_col: str) -> DataFrame:
        return (
            read_with_compact_key(satellite)
            .groupBy(satellite.hash_key)
            .agg(count("*").alias(count_col))
        )

    # Link rows are shuffled at most once per join key, and each party key is pruned after its join.
    customers_df = read_with_compact_key(HUB_CUSTOMER, "customer_id").join(
        count_versions(SAT_CUSTOMER, "customer_versions"), "customer_hash_key", "full"
    )
    lookup_dfs = [
        read_with_compact_key(HUB_MERCHANT, "merchant_name"),
        materialize_if_large(customers_df),
        read_with_compact_key(HUB_ACCOUNT, "account_id"),
        count_versions(SAT_TRANSACTION, "transaction_versions"),
    ]
    enriched_df = link_df = read_with_compact_key(
        LINK_TRANSACTION, "transaction_id", *map(compact_key, PARTY_KEYS)
    )
    for lookup_df in lookup_dfs:
        enriched_df = skew_join(
            enriched_df, lookup_df, lookup_df.columns[:1], "left", like=link_df
        )
    return enriched_df.select(
        expand_key("link_hash_key"),
        *("transaction_id", "customer_id", "account_id", "merchant_name"),
        *("transaction_versions", "customer_versions"),
    )


def map_master_customer_ids(raw_df: DataFrame) -> DataFrame:
    """Map customer IDs differing only in case or surrounding spaces to the most used variant."""
    variants_df = materialize(
        raw_df.groupBy("customer_id")
        .agg((-count_distinct("transaction_id")).alias("rarity"))
        .withColumn("plain_id", trimmed_lower("customer_id"))
    )
    master_ids_df = first_per_key(
        variants_df.withColumnRenamed("customer_id", "master_customer_id"),
        key=["plain_id"],
        order=["rarity", "master_customer_id"],
        spelling_count=count("*"),
    )
    return (
        skew_join(variants_df, master_ids_df.drop("rarity"), ["plain_id"])
        .withColumn("master_hash_key", hash_key("master_customer_id"))
        .select(*SAME_AS_LINK.columns)
    )
