"""Incremental merges of raw rows into the vault tables.

A stored row can only be replaced by one with the same or an earlier load date. A load therefore
reads only the keys of stored rows that predate the incoming batch, and an in-order load is a plain
append. Monthly partitions are rewritten only for late-arriving data or small-file compaction. On a
rescan, full rows are shuffled only for new or changed keys.
"""

from collections.abc import Iterable
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, isnotnull, isnull, lit, struct

from strongroom.functions.hashing import compact_key, fingerprint, expand_key
from strongroom.functions.time import in_range
from strongroom.operators.consolidate import compact_small_folders
from strongroom.operators.joins import narrowing, skew_join
from strongroom.operators.merge import exchange
from strongroom.operators.pick import first_per_key
from strongroom.operators.size import estimated_bytes, is_broadcastable
from strongroom.operators.skew import apply_partitioned_by_key
from strongroom.session import once, run_concurrently
from strongroom.sources.scratch import materialize, scratch_scope
from strongroom.sources.table import Table
from strongroom.sources.warehouse import Warehouse
from strongroom.vault.model import HUBS, LINKS, SATELLITES, Satellite, VaultSpec


def earliest_load(rows: DataFrame) -> datetime | None:
    """Return the minimum `load_date`, or None if there are no rows."""
    return rows.agg(F.min("load_date")).first()[0]


class LoadContext:
    """Context shared by merges of the same raw rows. `start` memoizes their earliest load date.

    Tables of at most `narrow_above` bytes skip key filtering when it is unlikely to be selective,
    which is the case for recurring keys and rescans.
    """

    def __init__(self, raw: DataFrame, narrow_above: int = 0):
        self.start = once(partial(earliest_load, raw))
        self.narrow_above = narrow_above


@scratch_scope()
def merge(
    table: Table,
    raw: DataFrame,
    since: datetime | None = None,
    stored_wins_ties: bool = False,
    intake: LoadContext | None = None,
) -> None:
    """Merge all raw rows, or those loaded at or after `since`, into a hub, link or satellite.

    A table migrated from another feed must be deduplicated with `compact` first. For such tables,
    consider `stored_wins_ties`, which prevents a stored row from being replaced by one loaded in
    the same second, but makes the result depend on load order.
    """
    spec: VaultSpec = table.spec
    raw = raw.filter(in_range("load_date", since))
    if not table.folders():
        table.append(spec.first_load(raw))
        return
    intake = intake or LoadContext(raw)
    if (min_load_date := intake.start()) is None:
        return

    recent_df = table.stored(since=min_load_date)
    is_append_only = recent_df.isEmpty()
    expects_new_keys = is_append_only and not spec.recurs
    should_filter = (
        expects_new_keys or estimated_bytes(table.stored()) > intake.narrow_above
    )
    filter_by_keys = (
        narrowing(spec.hash_keys_in(raw)) if should_filter else lambda rows: rows
    )
    if not (is_append_only or spec.recurs or is_broadcastable(raw)):
        filter_by_keys = narrowing(
            _find_changed_keys(spec, filter_by_keys(recent_df), spec.sightings(raw))
        )
        raw = filter_by_keys(spec.keyed(raw))

    incoming_df = spec.sightings(raw).withColumn("is_new", lit(True))
    # Finalized rows have a null `is_new` and serve only to exclude rows with the same identity.
    finalized_df = filter_by_keys(table.stored(until=min_load_date)).select(
        *spec.identity
    )
    replaceable_df = (
        recent_df.limit(0) if is_append_only else filter_by_keys(recent_df)
    ).select(
        *spec.columns,
        lit(False).alias("is_new"),
        _storage_state(spec).alias("standing"),
    )
    union_by_name = partial(DataFrame.unionByName, allowMissingColumns=True)
    stored_df = union_by_name(finalized_df, replaceable_df)
    resolve_conflicts = partial(
        _resolve_conflicts, spec, stored_wins_ties=stored_wins_ties
    )
    if isinstance(spec, Satellite) and not is_broadcastable(raw):
        # Hot key detection also reads the candidates, so materialize anything but a plain scan.
        if expects_new_keys:
            candidates_df = union_by_name(incoming_df, materialize(stored_df))
        else:
            candidates_df = materialize(union_by_name(incoming_df, stored_df))
        resolved_df = apply_partitioned_by_key(
            candidates_df,
            [spec.hash_key],
            resolve_conflicts,
            candidates_df.select(spec.hash_key),
        )
    else:
        resolved_df = resolve_conflicts(union_by_name(incoming_df, stored_df))
    if is_append_only:
        table.append(resolved_df)
    else:
        _store_changes(table, resolved_df)
    compact_small_folders(table)


def _find_changed_keys(
    spec: VaultSpec, stored_df: DataFrame, incoming_df: DataFrame
) -> DataFrame:
    """Return the hash keys of incoming rows that have no identical or earlier stored match."""

    def select_fingerprints(rows: DataFrame, prefix: str) -> DataFrame:
        return rows.select(
            *map(compact_key, spec.identity),
            col("load_date").alias(f"{prefix}_date"),
            fingerprint(*spec.columns).alias(f"{prefix}_row"),
        )

    joined_df = skew_join(
        select_fingerprints(incoming_df, "new"),
        select_fingerprints(stored_df, "old"),
        spec.identity,
        "left",
    )
    changed_df = joined_df.filter(
        "(old_date < new_date or old_row = new_row) is not true"
    )
    return materialize(changed_df.select(expand_key(spec.hash_key)))


def _storage_state(spec: VaultSpec) -> Column:
    """Return a struct of a retained row's only mutable fields: load date and storage metadata."""
    return struct("load_date", *(spec.file_columns.keys() - spec.columns.keys()))


def _resolve_conflicts(
    spec: VaultSpec, rivals: DataFrame, stored_wins_ties: bool
) -> DataFrame:
    """Return the earliest row per non-finalized identity, with `is_new` and its `former` state."""
    tie_breakers = (
        ["is_new", *spec.ties] if stored_wins_ties else [*spec.ties, "is_new"]
    )
    earliest_df = first_per_key(
        rivals,
        key=spec.identity,
        order=["load_date", *tie_breakers],
        former=F.min("standing"),
        is_settled=bool_or(isnull("is_new")),
    )
    return spec.to_stored(
        earliest_df.filter("not is_settled").drop("standing", "is_settled")
    )


@scratch_scope()
def _store_changes(table: Table, winners: DataFrame) -> None:
    spec: VaultSpec = table.spec
    changed_df = materialize(
        winners.filter(col("is_new") | (_storage_state(spec) != col("former")))
    )
    superseded_df = changed_df.filter(isnotnull("former")).select(
        *spec.identity, "former.load_date"
    )
    exchange(table, superseded_df, changed_df)


def load_tables(
    warehouse: Warehouse,
    specs: Iterable[VaultSpec],
    raw: DataFrame,
    intake: LoadContext | None = None,
) -> None:
    """Merge raw rows into the given vault tables concurrently, creating any that are missing."""
    tables = map(warehouse.table, specs)
    run_concurrently(
        warehouse.spark, lambda table: merge(table, raw, intake=intake), tables
    )


def load_vault(warehouse: Warehouse, raw: DataFrame) -> None:
    """Merge raw rows into all vault tables, parents first to preserve referential integrity."""
    for specs in (HUBS, LINKS, SATELLITES):
        load_tables(warehouse, specs, raw)


def compact(table: Table) -> DataFrame:
    """Deduplicate a table to the earliest row per identity and return those with `rows_removed`."""
    spec: VaultSpec = table.spec
    deduplicated_df = materialize(
        spec.converge(table.stored(), rows_removed=count("*") - 1)
    )
    table.replace(spec.to_stored(deduplicated_df))
    return deduplicated_df
