"""Erase customer PII on request while retaining the transaction history."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, lit, when

from strongroom.functions.text import trimmed_lower
from strongroom.ingest.raw import open_withdrawn_table
from strongroom.marts.build import build_anomaly_mart
from strongroom.operators.joins import skew_join
from strongroom.operators.merge import revise
from strongroom.plans.refresh import STAGING
from strongroom.schema import PII_COLUMNS
from strongroom.sources.scratch import materialize, scratch_scope
from strongroom.sources.table import BatchTable, Table
from strongroom.sources.warehouse import Warehouse
from strongroom.streaming.alerts import ANOMALY_ALERTS
from strongroom.streaming.dedup import DEDUPLICATED_MESSAGES
from strongroom.streaming.windows import UNTIMELY_MESSAGES
from strongroom.vault.model import HUB_CUSTOMER, SAT_CUSTOMER

# Streaming sink tables that contain PII, mapped to their PII columns.
LIVE_PII_COLUMNS = {
    DEDUPLICATED_MESSAGES: PII_COLUMNS,
    UNTIMELY_MESSAGES: PII_COLUMNS,
    ANOMALY_ALERTS: ("vault_email", "vault_country"),
}


def mark_erased(df: DataFrame, requests: DataFrame) -> DataFrame:
    """Add an `erased` column that flags rows whose customer has an erasure request.

    Requests are entered manually, so IDs on both sides are matched ignoring surrounding spaces
    and ASCII case.
    """
    normalized_id = trimmed_lower("customer_id").alias("plain_id")
    requested_ids = requests.select(normalized_id, lit(True).alias("erased")).distinct()
    joined_df = skew_join(
        df.select("*", normalized_id), requested_ids, ["plain_id"], "left"
    )
    return joined_df.select(*df.columns, isnotnull("erased").alias("erased"))


@scratch_scope()
def erase_customers(
    raw: BatchTable,
    warehouse: Warehouse,
    requests: DataFrame,
    archive: Table | None = None,
) -> list[str]:
    """Null out the requested customers' PII in all tables and rebuild the data derived from it.

    Superseded table versions still contain the PII, so they are cleaned up with no grace period.
    Returns the superseded paths written by earlier applications, which the operator must delete
    to complete the erasure. Idempotent: rerun it to finish an interrupted erasure.
    """
    external_tables = [raw, archive] if archive else [raw]
    for table in (
        *external_tables,
        open_withdrawn_table(warehouse, raw),
        warehouse.table(STAGING),
    ):
        _erase_pii(table, requests)
    for spec, pii_columns in LIVE_PII_COLUMNS.items():
        _erase_pii(warehouse.batch_table(spec), requests, pii_columns)
    _collapse_histories(warehouse, requests)
    build_anomaly_mart(warehouse)
    stale_paths = (
        path for table in external_tables for path in table.versions.tidy(timedelta())
    )
    return sorted({*stale_paths, *warehouse.tidy(timedelta())})


def _erase_pii(
    table: Table, requests: DataFrame, pii_columns: Sequence[str] = PII_COLUMNS
) -> None:
    """Null out the requested customers' PII, rewriting only partitions that still contain it."""
    if not table.folders():
        return
    needs_erasure = col("erased") & coalesce(*pii_columns).isNotNull()
    if folders := table.folders_holding(
        mark_erased(table.stored(), requests).filter(needs_erasure)
    ):
        redacted_columns = {
            name: when(~col("erased"), col(name)) for name in pii_columns
        }
        df = mark_erased(table.read_folders(folders), requests).withColumns(
            redacted_columns
        )
        table.replace(df, folders)


def _collapse_histories(warehouse: Warehouse, requests: DataFrame) -> None:
    """Collapse each erased customer's history into one null-PII row at its earliest load date."""
    join_key = ["customer_hash_key"]
    hub_df = mark_erased(warehouse.read(HUB_CUSTOMER), requests)
    satellite = warehouse.table(SAT_CUSTOMER)
    erased_keys = materialize(hub_df.filter("erased").select(*join_key))
    history_df = materialize(
        skew_join(satellite.stored(), erased_keys, join_key, "left_semi")
    )
    redacted_df = history_df.withColumns(
        dict.fromkeys(PII_COLUMNS, lit(None).cast("string"))
    )
    revise(
        satellite, history_df, SAT_CUSTOMER.to_stored(SAT_CUSTOMER.states(redacted_df))
    )
