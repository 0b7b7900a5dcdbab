"""Refresh the category mart incrementally, so that cost scales with new rows rather than history.

The mart is the sum of stored subtotals per load day. A refresh recomputes the subtotals from the
earliest affected day onward. Because they are overwritten rather than incremented, a refresh is
idempotent and also handles late-arriving rows that supersede an existing version.
"""

from datetime import datetime, time

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from strongroom.functions.time import day_of
from strongroom.marts import spending
from strongroom.marts.spending import SPENDING_BY_CATEGORY
from strongroom.operators.joins import null_safe_join
from strongroom.operators.merge import revise
from strongroom.schema import typed_columns
from strongroom.sources.scratch import materialize
from strongroom.sources.table import TimePartitioning, TableSpec
from strongroom.sources.warehouse import Warehouse
from strongroom.vault.load import earliest_load, merge
from strongroom.vault.model import SAT_TRANSACTION

DAILY_CATEGORY_SUBTOTALS = TableSpec(
    name="daily_category_subtotals",
    layer="gold",
    columns=typed_columns(
        "category", load_day="timestamp_ntz", **spending.SUBTOTAL_COLUMNS
    ),
    key=("load_day", "category"),
    order=("load_day", "category"),
    split=TimePartitioning("load_month", "load_day"),
)


def refresh_category_mart(warehouse: Warehouse, new_raw: DataFrame) -> DataFrame:
    """Merge new raw rows into the transaction satellite and refresh the category mart.

    Return the mart with `versions_added`, the change in each category's count from this refresh.
    """
    merge(warehouse.table(SAT_TRANSACTION), new_raw)
    if (start := earliest_load(new_raw)) is not None:
        _refresh_subtotals(warehouse, datetime.combine(start.date(), time.min))

    previous = warehouse.read(SPENDING_BY_CATEGORY).selectExpr(
        "category", "transaction_count as former_count"
    )
    current = spending.spending_by_category(warehouse.read(DAILY_CATEGORY_SUBTOTALS))
    versions_added = col("transaction_count") - coalesce("former_count", lit(0))
    mart = materialize(
        null_safe_join(current, previous, ["category"], "left").select(
            *SPENDING_BY_CATEGORY.columns, versions_added.alias("versions_added")
        )
    )
    warehouse.store(SPENDING_BY_CATEGORY, mart)
    return mart


def _refresh_subtotals(warehouse: Warehouse, first_new_day: datetime) -> None:
    subtotals = warehouse.table(DAILY_CATEGORY_SUBTOTALS)
    # Other loads may have written to the satellite since the last aggregated day.
    last_aggregated_day = subtotals.latest()
    since = (
        None if last_aggregated_day is None else min(last_aggregated_day, first_new_day)
    )
    transaction_sat = warehouse.table(SAT_TRANSACTION).read(since)
    with_load_day = transaction_sat.withColumn(
        "load_day", day_of("load_date").cast("timestamp_ntz")
    )
    revise(
        subtotals,
        subtotals.read(since),
        spending.compute_subtotals(with_load_day, *subtotals.spec.key),
    )
