"""Update all marts incrementally, without rejoining the full link and transaction satellite.

Two extracts persist what the marts need from that join: subtotals per merchant, and anomalies with
their customer keys. A raw row can only affect versions and links loaded at or after its own load
date, so extract rows for older versions remain valid and only the later versions are joined.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from strongroom.functions.time import in_range, timestamp_literal
from strongroom.marts import spending
from strongroom.marts.anomalies import (
    ANOMALY_TRANSACTIONS,
    owned_anomalies,
    join_customer_versions,
)
from strongroom.marts.build import store_anomaly_mart, store_spending_marts
from strongroom.operators.consolidate import compact_small_folders
from strongroom.operators.joins import prefilter_by_keys, narrowing
from strongroom.operators.merge import revise
from strongroom.schema import typed_columns
from strongroom.session import run_concurrently
from strongroom.sources.scratch import materialize, scratch_scope
from strongroom.sources.table import LOAD_MONTH, Table, TableSpec
from strongroom.sources.warehouse import Warehouse
from strongroom.vault.model import (
    HUB_CUSTOMER,
    LINK_TRANSACTION,
    SAT_CUSTOMER,
    SAT_TRANSACTION,
)

# A batch is timestamped when its write starts, so it can land after another writer's newer batch.
SETTLING_TIME = timedelta(hours=1)

MERCHANT_SUBTOTALS = TableSpec(
    name="merchant_subtotals",
    layer="summaries",
    columns=typed_columns(
        "merchant_hash_key",
        "category",
        settled_until="timestamp_ntz",
        **spending.SUBTOTAL_COLUMNS,
    ),
    key=("merchant_hash_key", "category", "settled_until"),
)

OWNED_ANOMALIES = TableSpec(
    name="owned_anomalies",
    layer="summaries",
    columns=typed_columns(
        *("link_hash_key", "load_date", "transaction_id", "customer_hash_key"),
        *("amount", "currency", "status", "category"),
        anomaly_reason="string",
    ),
    key=("link_hash_key", "load_date"),
    split=LOAD_MONTH,
)


def update_marts(warehouse: Warehouse, merged_raw: DataFrame) -> None:
    """Update all marts, given the raw rows merged into the vault since the last call."""
    first, last = merged_raw.agg(F.min("load_date"), F.max("load_date")).first()
    if first is None:
        return
    updates = (
        lambda: _update_anomalies(warehouse, first),
        lambda: _update_spending(warehouse, first, last),
    )
    run_concurrently(warehouse.spark, lambda update: update(), updates)


def invalidate_extracts(warehouse: Warehouse) -> None:
    """Clear the extracts to force a full refresh when a vault load bypasses `update_marts`."""
    for spec in (OWNED_ANOMALIES, MERCHANT_SUBTOTALS):
        warehouse.table(spec).clear()


@scratch_scope()
def _update_anomalies(warehouse: Warehouse, first: datetime) -> None:
    """Write only changes: append new rows, and rewrite monthly partitions with deleted rows."""
    extract = warehouse.table(OWNED_ANOMALIES)
    transaction_sat = warehouse.table(SAT_TRANSACTION)
    link = warehouse.read(LINK_TRANSACTION)
    if extract.folders():
        revise(
            extract,
            extract.stored(first),
            owned_anomalies(link, transaction_sat.read(first)),
        )
        compact_small_folders(extract)
        _update_anomaly_mart(warehouse, first)
    else:
        anomalies = materialize(owned_anomalies(link, transaction_sat.read()))
        # Write the mart first: later updates assume it is complete if the extract is non-empty.
        store_anomaly_mart(warehouse, anomalies, like=anomalies)
        extract.replace(anomalies)


def _update_anomaly_mart(warehouse: Warehouse, first: datetime) -> None:
    """Recompute anomalies from `first` onward, and older ones whose customer has changed since."""
    extract = warehouse.table(OWNED_ANOMALIES)
    mart = warehouse.table(ANOMALY_TRANSACTIONS)
    changed_customers = (
        warehouse.table(SAT_CUSTOMER).stored(first).select("customer_hash_key")
    )
    stale_keys = prefilter_by_keys(
        extract.stored(until=first), changed_customers
    ).select("link_hash_key")
    filter_to_stale = narrowing(materialize(stale_keys.distinct()))

    def read_affected_rows(table: Table) -> DataFrame:
        return table.stored(first).unionByName(
            filter_to_stale(table.stored(until=first))
        )

    anomalies = materialize(read_affected_rows(extract))
    filter_to_customers = narrowing(anomalies.select("customer_hash_key"))
    customer_hub, customer_sat = (
        filter_to_customers(warehouse.read(spec))
        for spec in (HUB_CUSTOMER, SAT_CUSTOMER)
    )
    revise(
        mart,
        read_affected_rows(mart),
        join_customer_versions(
            anomalies, customer_hub, materialize(customer_sat), like=anomalies
        ),
    )
    compact_small_folders(mart)


def _update_spending(warehouse: Warehouse, first: datetime, last: datetime) -> None:
    """Update spending marts, reusing subtotals up to `settled_until` unless a merged row is older."""
    reusable = warehouse.read(MERCHANT_SUBTOTALS).filter(
        col("settled_until") <= timestamp_literal(first)
    )
    (previous_watermark,) = reusable.agg(F.max("settled_until")).first()
    transaction_sat = warehouse.table(SAT_TRANSACTION).read(previous_watermark)
    link = warehouse.read(LINK_TRANSACTION)
    watermark = last - SETTLING_TIME
    if previous_watermark is not None:
        link = prefilter_by_keys(link, transaction_sat.select("link_hash_key"))
        watermark = max(previous_watermark, watermark)

    is_settled = in_range("load_date", until=watermark)
    with_watermark = transaction_sat.withColumn(
        "settled_until", when(is_settled, timestamp_literal(watermark))
    )
    recent_subtotals = spending.merchant_subtotals(
        link, with_watermark, "settled_until"
    )
    carried_forward = reusable.withColumn("settled_until", timestamp_literal(watermark))
    subtotals = spending.combine_subtotals(
        carried_forward.unionByName(recent_subtotals), *MERCHANT_SUBTOTALS.key
    )
    store_spending_marts(
        warehouse, warehouse.store(MERCHANT_SUBTOTALS, subtotals).read()
    )
