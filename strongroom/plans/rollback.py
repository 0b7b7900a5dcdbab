"""Roll back data from a faulty source, leaving all tables as if it had never been ingested."""

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, xxhash64

from strongroom.functions.hashing import fingerprint
from strongroom.functions.time import in_range
from strongroom.ingest.raw import move_rows, open_withdrawn_table
from strongroom.marts.build import build_marts
from strongroom.marts.extracts import invalidate_extracts
from strongroom.operators.joins import narrowing, skew_join
from strongroom.operators.merge import revise
from strongroom.operators.size import is_broadcastable
from strongroom.plans.refresh import STAGING
from strongroom.session import run_concurrently
from strongroom.sources.scratch import materialize, scratch_scope
from strongroom.sources.table import BatchTable, Table
from strongroom.sources.warehouse import Warehouse
from strongroom.vault.model import VAULT_TABLES, VaultSpec


def roll_back_source(
    warehouse: Warehouse, raw: BatchTable, source: str, since: datetime, until: datetime
) -> None:
    """Quarantine a source's raw rows in a load time range, then correct the vault and marts.

    Corrections are derived from the quarantined rows, so a failed run can be retried. The raw
    table must still contain all months from `since` on.
    """
    is_faulty = col("record_source").eqNullSafe(source) & in_range(
        "load_date", since, until
    )
    withdrawn_table = open_withdrawn_table(warehouse, raw)
    move_rows(raw, withdrawn_table, raw.folders(since, until), is_faulty)
    if not (staged_df := warehouse.read(STAGING)).filter(is_faulty).isEmpty():
        warehouse.store(STAGING, staged_df.filter(~is_faulty))

    invalidate_extracts(warehouse)
    withdrawn = withdrawn_table.read(since, until).filter(is_faulty)
    remaining = raw.read(since)
    run_concurrently(
        warehouse.spark,
        lambda spec: _recompute_withdrawn_keys(
            warehouse.table(spec), withdrawn, remaining, since
        ),
        VAULT_TABLES,
    )
    build_marts(warehouse)


@scratch_scope()
def _recompute_withdrawn_keys(
    table: Table, withdrawn: DataFrame, remaining: DataFrame, since: datetime
) -> None:
    """Recompute only the withdrawn keys. Records first seen before `since` cannot be affected."""
    spec: VaultSpec = table.spec
    withdrawn_keys = materialize(spec.hash_keys_in(withdrawn).distinct())

    def filter_to_withdrawn_keys(df: DataFrame) -> DataFrame:
        return skew_join(
            spec.keyed(df), withdrawn_keys, withdrawn_keys.columns, "left_semi"
        )

    unaffected_df = filter_to_withdrawn_keys(table.stored(until=since))
    earliest_df = spec.converge(spec.sightings(filter_to_withdrawn_keys(remaining)))
    corrected_df = spec.to_stored(
        earliest_df.join(unaffected_df, list(spec.identity), "left_anti")
    )
    revise(table, filter_to_withdrawn_keys(table.stored(since)), corrected_df)


def diff_vault(snapshot: dict[VaultSpec, list[str]], warehouse: Warehouse) -> DataFrame:
    """Return the rows 'removed', 'added' or 'changed' since a snapshot of each table's `folders`.

    Folders are immutable, so those in both the snapshot and the current table are not read.
    """

    def diff_table(spec: VaultSpec) -> DataFrame:
        table = warehouse.table(spec)
        old_folders = set(snapshot[spec])
        new_folders = set(table.folders())
        sides = (
            table.read_folders(sorted(folders))
            .filter(spec.visibility)
            .select(*spec.columns)
            for folders in (old_folders - new_folders, new_folders - old_folders)
        )
        old, new = (
            df.selectExpr(
                f"{spec.hash_key} as hash_key", "load_date", f"struct(*) as {name}"
            )
            for name, df in zip(
                ("old", "new"), _filter_to_changed_keys(spec, *sides), strict=True
            )
        )
        change_expr = (
            "if(new is null, 'removed', if(old is null, 'added', 'changed')) as change"
        )
        return (
            old.join(new, ["hash_key", "load_date"], "full")
            .filter("old is distinct from new")
            .selectExpr(
                f"'{spec.name}' as table_name", "hash_key", "load_date", change_expr
            )
        )

    return reduce(
        DataFrame.union, run_concurrently(warehouse.spark, diff_table, snapshot)
    )


def _filter_to_changed_keys(
    spec: VaultSpec, old: DataFrame, new: DataFrame
) -> list[DataFrame]:
    """Filter both sides to a superset of the changed keys, shuffling only fingerprints."""
    if is_broadcastable(old.union(new)):
        return [old, new]
    key = xxhash64(spec.hash_key).alias("_key")
    row_hash = fingerprint(*spec.columns).alias("_row")
    signed_df = old.select(key, row_hash, lit(-1).alias("sign")).union(
        new.select(key, row_hash, lit(1))
    )
    net_counts = signed_df.groupBy("_key", "_row").agg(F.sum("sign").alias("balance"))
    prefilter = narrowing(materialize(net_counts.filter("balance != 0").select("_key")))
    return [prefilter(df.select("*", key)).drop("_key") for df in (old, new)]
