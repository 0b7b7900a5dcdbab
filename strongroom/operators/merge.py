"""Row-level deletes and upserts for Parquet tables, which do not support `MERGE INTO`."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, xxhash64

from strongroom.operators.joins import (
    null_safe_semi_join,
    null_safe_anti_join,
    split_by_key_filter,
)
from strongroom.operators.size import is_broadcastable, materialize_if_large
from strongroom.sources.scratch import materialize, scratch_scope
from strongroom.sources.table import Table


@scratch_scope()
def exchange(table: Table, outgoing: DataFrame, incoming: DataFrame) -> None:
    """Delete the rows that match `outgoing` on all of its columns, and insert `incoming`.

    Insert-only changes are appended. Otherwise the partitions with deletes are rewritten in the
    same commit. `outgoing` is read several times and must include the table's partition column.
    """
    if affected_folders := table.folders_holding(outgoing):
        retained_df = _exclude_rows(
            table.read_folders(affected_folders), materialize_if_large(outgoing)
        )
        table.replace(
            retained_df.unionByName(table.conform(incoming)), affected_folders
        )
    else:
        table.append(incoming)


def _exclude_rows(stored: DataFrame, outgoing: DataFrame) -> DataFrame:
    """Apply `null_safe_anti_join` while shuffling very few of the retained rows."""
    if is_broadcastable(outgoing):
        return null_safe_anti_join(stored, outgoing, outgoing.columns)
    dtypes = dict(stored.dtypes)
    row_hash = xxhash64(
        *(col(name).cast(dtypes[name]) for name in outgoing.columns)
    ).alias("_mark")
    candidates_df, unmatched_df = split_by_key_filter(
        stored.select("*", row_hash), outgoing.select(row_hash)
    )
    return unmatched_df.unionByName(
        null_safe_anti_join(candidates_df, outgoing, outgoing.columns)
    ).drop("_mark")


@scratch_scope()
def revise(table: Table, stored: DataFrame, wanted: DataFrame) -> None:
    """Replace `stored`, a subset of the table's rows, with the distinct rows of `wanted`.

    Only the diff is applied, so no files are rewritten if the two sides are equal.
    """
    columns = stored.columns
    tagged_df = stored.withColumn("is_stored", lit(True)).unionByName(
        table.conform(wanted).withColumn("is_stored", lit(False))
    )
    changes_df = materialize(
        tagged_df.groupBy(*columns)
        .agg(
            expr("count_if(is_stored) as held"),
            expr("max(int(not is_stored)) as wanted"),
        )
        .filter("held != wanted")
    )
    exchange(
        table,
        changes_df.filter("held > 0").select(*columns),
        changes_df.filter("wanted > 0"),
    )


def upsert(table: Table, incoming: DataFrame, key: Sequence[str] | None = None) -> None:
    """Insert `incoming`, replacing existing rows with the same `key` (default: the table's key).

    `incoming` must be distinct and is read several times. It overwrites existing rows even if they
    are older, so for a first-seen table it must come from a full rescan.
    """
    key = key or table.spec.key
    is_partitioned_by_key = table.spec.split.column in key
    if folders := (
        table.folders_holding(incoming) if is_partitioned_by_key else table.folders()
    ):
        revise(
            table,
            null_safe_semi_join(table.read_folders(folders), incoming, key),
            incoming,
        )
    else:
        table.append(incoming)


@scratch_scope()
def accumulate(table: Table, terms: DataFrame, batch: str, count: str) -> None:
    """Idempotently add a batch to the stored totals per key, deleting rows whose `count` is 0.

    The table must be partitioned by a key column. Only the affected partitions are rewritten.
    """
    if table.has_landed(batch):
        return
    spec = table.spec
    sums = [F.sum(name).alias(name) for name in spec.columns if name not in spec.key]
    deltas_df = materialize(table.conform(terms.groupBy(*spec.key).agg(*sums)))
    affected_folders = table.folders_holding(deltas_df)
    totals_df = (
        table.read_folders(affected_folders)
        .unionByName(deltas_df)
        .groupBy(*spec.key)
        .agg(*sums)
    )
    table.replace(totals_df.filter(col(count) != 0), affected_folders, batch)
