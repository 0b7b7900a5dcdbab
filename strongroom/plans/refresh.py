"""The scheduled refresh: staging, hubs, link, satellites, marts and data tests, in that order.

Each layer reads only persisted data and is idempotent, so a failed run can be recovered by running
its remaining layers or by waiting for the next run.
"""

import logging
from collections.abc import Callable, Collection
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strongroom.ingest.raw import read_raw_at
from strongroom.marts.build import MARTS, build_marts
from strongroom.marts.extracts import invalidate_extracts, update_marts
from strongroom.operators.size import estimated_bytes
from strongroom.quality.suites import check_warehouse
from strongroom.schema import RAW_COLUMNS
from strongroom.session import once, run_concurrently
from strongroom.sources.table import BatchTable, TableSpec
from strongroom.sources.warehouse import Warehouse
from strongroom.vault.load import LoadContext, load_tables
from strongroom.vault.model import HUBS, LINKS, SATELLITES

log = logging.getLogger(__name__)

# Snapshot of one run's input, so that all its loads see the same rows while ingestion continues.
STAGING = TableSpec(name="raw_transactions", layer="raw", columns=RAW_COLUMNS)

LAYER_TABLES = {
    "raw": (STAGING,),
    "hubs": HUBS,
    "links": LINKS,
    "satellites": SATELLITES,
    "gold": MARTS,
}
LAYERS = (*LAYER_TABLES, "tests")
ALL_TABLES = tuple(spec for specs in LAYER_TABLES.values() for spec in specs)


def refresh(
    warehouse: Warehouse, raw: DataFrame, layers: Collection[str] = LAYERS
) -> None:
    """Refresh the selected layers from the given raw rows, stopping at the first failure.

    The marts are rebuilt from the entire vault, and the data tests cover all rows.
    """
    if unknown := set(layers) - set(LAYERS):
        raise ValueError(
            f"unknown layers {sorted(unknown)}; choose from {list(LAYERS)}"
        )
    if not {"hubs", "links", "satellites"}.isdisjoint(layers):
        invalidate_extracts(warehouse)
    _run_layers(warehouse, raw, layers, incremental=False)


def _run_layers(
    warehouse: Warehouse, raw: DataFrame, layers: Collection[str], incremental: bool
) -> None:
    @once
    def get_load_context() -> LoadContext:
        staged_df = warehouse.read(STAGING)
        # Pre-filtering existing rows is not worthwhile when they are smaller than the new batch.
        return LoadContext(staged_df, narrow_above=estimated_bytes(staged_df))

    for layer in LAYERS:
        if layer in layers:
            _run_layer(warehouse, raw, layer, incremental, get_load_context)


def _run_layer(
    warehouse: Warehouse,
    raw: DataFrame,
    layer: str,
    incremental: bool,
    intake: Callable[[], LoadContext],
) -> None:
    log.info("refreshing layer %s of %s", layer, warehouse.root)
    if layer == "raw":
        warehouse.store(STAGING, raw)
    elif layer == "gold" and incremental:
        update_marts(warehouse, warehouse.read(STAGING))
    elif layer == "gold":
        build_marts(warehouse)
    elif layer == "tests" and incremental:
        staged_df = warehouse.read(STAGING)
        threshold = intake().narrow_above
        check_warehouse(
            warehouse, touched_by=staged_df, narrow_above=threshold
        ).raise_on_failure()
    elif layer == "tests":
        check_warehouse(warehouse).raise_on_failure()
    else:
        load_tables(warehouse, LAYER_TABLES[layer], warehouse.read(STAGING), intake())


def refresh_from(
    warehouse: Warehouse,
    source: str,
    layers: Collection[str] = LAYERS,
    since: datetime | None = None,
) -> None:
    """Refresh from the raw table at `source`, optionally using only rows loaded from `since` on."""
    refresh(warehouse, read_raw_at(warehouse.spark, source, since), layers)


def catch_up(warehouse: Warehouse, raw: BatchTable) -> None:
    """Refresh incrementally from any batches appended since the last successful call.

    Intended for scheduled runs. Progress is tracked by batch rather than by load time, so older raw
    files are not read and backdated rows from slow writers or backfills are not missed. The result
    matches `refresh`, but shuffle volume for marts and tests scales with the new rows rather than
    the full history.
    """

    def process_new_rows(df: DataFrame) -> None:
        _run_layers(warehouse, df, LAYERS, incremental=True)

    raw.hand_over_news(catch_up_checkpoint_path(warehouse), process_new_rows)


def catch_up_checkpoint_path(warehouse: Warehouse) -> str:
    """Return the checkpoint directory that tracks the raw batches processed by all layers."""
    return warehouse.path("progress", "catch_up")


def expose(warehouse: Warehouse, raw: BatchTable, prefix: str = "") -> None:
    """Register all tables in the raw, vault and gold SQL namespaces, each prefixed with `prefix`.

    The raw table name resolves to all ingested rows, not to the last run's staging table.
    """
    warehouse.expose(
        {spec: warehouse.table(spec) for spec in ALL_TABLES} | {STAGING: raw}, prefix
    )


def summarize_tables(warehouse: Warehouse) -> DataFrame:
    """Return the layer, row count, latest load date and total amount of each stored table."""
    layers = {spec: layer for layer, specs in LAYER_TABLES.items() for spec in specs}

    def summarize_table(spec: TableSpec) -> DataFrame:
        def resolve_column(*candidates: str) -> str:
            return next((name for name in candidates if name in spec.columns), "null")

        return warehouse.read(spec).selectExpr(
            f"'{spec.name}' as table_name",
            f"'{layers[spec]}' as layer",
            "count(*) as row_count",
            f"max(cast({resolve_column('load_date')} as timestamp_ntz)) as latest_load_date",
            f"sum(double({resolve_column('amount', 'total_amount')})) as amount_sum",
        )

    return reduce(
        DataFrame.unionByName,
        run_concurrently(warehouse.spark, summarize_table, layers),
    )
