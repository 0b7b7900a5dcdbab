"""Full refresh of the marts from the current state of the vault."""

from collections.abc import Collection

from pyspark.sql import DataFrame

from strongroom.marts import spending
from strongroom.marts.anomalies import (
    ANOMALY_TRANSACTIONS,
    owned_anomalies,
    join_customer_versions,
)
from strongroom.marts.spending import SPENDING_BY_CATEGORY, TOP_MERCHANTS
from strongroom.operators.size import materialize_if_large
from strongroom.session import run_concurrently
from strongroom.sources.scratch import materialize, scratch_scope
from strongroom.sources.table import TableSpec
from strongroom.sources.warehouse import Warehouse
from strongroom.vault.model import (
    HUB_CUSTOMER,
    HUB_MERCHANT,
    LINK_TRANSACTION,
    SAT_CUSTOMER,
    SAT_TRANSACTION,
)

SPENDING_MARTS = (SPENDING_BY_CATEGORY, TOP_MERCHANTS)
MARTS = (ANOMALY_TRANSACTIONS, *SPENDING_MARTS)
ANOMALY_INPUTS = (LINK_TRANSACTION, SAT_TRANSACTION, HUB_CUSTOMER, SAT_CUSTOMER)


@scratch_scope()
def store_anomaly_mart(warehouse: Warehouse, owned: DataFrame, like: DataFrame) -> None:
    """Overwrite the anomaly mart, given all `owned_anomalies` and stored rows with the same skew."""
    customer_hub = warehouse.read(HUB_CUSTOMER)
    customer_sat = warehouse.read(SAT_CUSTOMER)
    warehouse.store(
        ANOMALY_TRANSACTIONS,
        join_customer_versions(owned, customer_hub, customer_sat, like),
    )


def store_spending_marts(
    warehouse: Warehouse,
    subtotals: DataFrame,
    marts: Collection[TableSpec] = SPENDING_MARTS,
) -> None:
    """Overwrite the category mart, the merchant mart or both, given all `merchant_subtotals`."""

    def store_mart(mart: TableSpec) -> None:
        if mart is TOP_MERCHANTS:
            warehouse.store(
                mart, spending.top_merchants(subtotals, warehouse.read(HUB_MERCHANT))
            )
        else:
            warehouse.store(mart, spending.spending_by_category(subtotals))

    run_concurrently(warehouse.spark, store_mart, marts)


@scratch_scope()
def build_anomaly_mart(warehouse: Warehouse) -> None:
    """Rebuild the anomaly mart from the whole vault."""
    link = warehouse.read(LINK_TRANSACTION)
    transaction_sat = warehouse.read(SAT_TRANSACTION)
    anomalies = materialize_if_large(owned_anomalies(link, transaction_sat))
    store_anomaly_mart(warehouse, anomalies, like=anomalies)


@scratch_scope()
def build_spending_marts(
    warehouse: Warehouse, marts: Collection[TableSpec] = SPENDING_MARTS
) -> None:
    """Rebuild one or both spending marts in a single pass over the whole vault."""
    link = warehouse.read(LINK_TRANSACTION)
    transaction_sat = warehouse.read(SAT_TRANSACTION)
    aggregate = (
        spending.merchant_subtotals
        if TOP_MERCHANTS in marts
        else spending.category_subtotals
    )
    subtotals = aggregate(link, transaction_sat)
    store_spending_marts(
        warehouse, materialize(subtotals) if len(marts) > 1 else subtotals, marts
    )


def build_marts(warehouse: Warehouse) -> None:
    """Rebuild all marts from the whole vault."""
    builders = (build_anomaly_mart, build_spending_marts)
    run_concurrently(warehouse.spark, lambda build: build(warehouse), builders)


def read_sorted_mart(warehouse: Warehouse, mart: TableSpec) -> DataFrame:
    """Read a mart in display order, by descending amount."""
    sort_column = "total_amount" if "total_amount" in mart.columns else "amount"
    return warehouse.read(mart).orderBy(sort_column, ascending=False)
