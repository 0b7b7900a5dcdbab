"""Mart jobs. Each job first loads the vault tables it needs from the raw table in `data_dir`."""

from collections.abc import Sequence
from datetime import datetime
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

from strongroom.functions.time import in_range
from strongroom.ingest.raw import read_raw
from strongroom.marts import anomalies, build
from strongroom.marts.incremental import refresh_category_mart
from strongroom.marts.spending import SPENDING_BY_CATEGORY, TOP_MERCHANTS
from strongroom.sources.warehouse import Warehouse
from strongroom.vault.jobs import build_scratch_warehouse
from strongroom.vault.model import HUB_MERCHANT, LINK_TRANSACTION, SAT_TRANSACTION


def gold_anomaly_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the anomaly mart and return it sorted by amount, descending."""
    warehouse = build_scratch_warehouse(spark, data_dir, *build.ANOMALY_INPUTS)
    build.build_anomaly_mart(warehouse)
    return build.read_sorted_mart(warehouse, anomalies.ANOMALY_TRANSACTIONS)


def gold_spending_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the category mart and return it sorted by total amount, descending."""
    warehouse = build_scratch_warehouse(
        spark, data_dir, LINK_TRANSACTION, SAT_TRANSACTION
    )
    build.build_spending_marts(warehouse, [SPENDING_BY_CATEGORY])
    return build.read_sorted_mart(warehouse, SPENDING_BY_CATEGORY)


def gold_top_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the merchant mart and return all rows sorted by total amount, descending."""
    warehouse = build_scratch_warehouse(
        spark, data_dir, LINK_TRANSACTION, SAT_TRANSACTION, HUB_MERCHANT
    )
    build.build_spending_marts(warehouse, [TOP_MERCHANTS])
    return build.read_sorted_mart(warehouse, TOP_MERCHANTS)


def mart_incremental_refresh(
    spark: SparkSession,
    data_dir: str,
    refreshed_at: Sequence[datetime] = (datetime(2025, 6, 1), datetime(2025, 6, 24)),
) -> DataFrame:
    """Incrementally refresh the category mart at each load time, then load the remaining rows."""
    warehouse = Warehouse.scratch(spark)
    raw_df = read_raw(spark, data_dir)
    for since, until in pairwise([None, *refreshed_at, None]):
        mart_df = refresh_category_mart(
            warehouse, raw_df.filter(in_range("load_date", since, until))
        )
    return mart_df


def anomaly_customer_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each anomaly with point-in-time customer details, unaffected by later updates."""
    raw_df = read_raw(spark, data_dir)
    return anomalies.get_anomalies_as_of_load(
        *(spec.derive(raw_df) for spec in build.ANOMALY_INPUTS)
    )


def anomaly_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily volume per anomaly reason, with non-anomalous versions under 'unknown'."""
    return anomalies.aggregate_daily_reasons(
        SAT_TRANSACTION.derive(read_raw(spark, data_dir))
    )
