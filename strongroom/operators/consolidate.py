"""Small-file compaction for tables with frequent appends."""

from collections.abc import Callable
from contextlib import suppress
from datetime import datetime

from pyspark.sql import DataFrame

from strongroom.operators.size import estimated_bytes
from strongroom.session import run_concurrently
from strongroom.sources import files
from strongroom.sources.table import Table, group_by_partition
from strongroom.sources.versions import ConcurrentChangeError

# Compact a partition (period or shard) once it has this many writes smaller than LARGE_FILE_BYTES.
CROWDED_WRITES = 50
LARGE_FILE_BYTES = 256 << 20

# One task sorts each sealed file, and rows in memory are several times their compressed disk size.
SEALED_FILE_ROWS = 1_000_000

_SEALED = "sealed"

RowFilter = Callable[[DataFrame], DataFrame]


def compact_small_folders(table: Table, row_filter: RowFilter = lambda df: df) -> None:
    """Compact the small folders of each partition that has too many, applying `row_filter`.

    Large folders are not rewritten, so the cost scales with the appended data, not the table size.
    """

    def is_small(folder: str) -> bool:
        return (
            files.get_folder_size(table.spark, f"{table.versions.data}/{folder}")
            < LARGE_FILE_BYTES
        )

    for folders in group_by_partition(table.folders()):
        small_folders = (
            list(filter(is_small, folders)) if len(folders) >= CROWDED_WRITES else []
        )
        if len(small_folders) >= CROWDED_WRITES:
            # A concurrent writer that rewrote these folders has already compacted them.
            with suppress(ConcurrentChangeError):
                table.replace(
                    row_filter(table.read_folders(small_folders)).hint("rebalance"),
                    small_folders,
                )


def compact_periodically(
    table: Table, batch_id: int, row_filter: RowFilter = lambda df: df
) -> None:
    """Run `compact_small_folders` once every `CROWDED_WRITES` streaming micro-batches."""
    if batch_id and batch_id % CROWDED_WRITES == 0:
        compact_small_folders(table, row_filter)


def seal(table: Table, now: datetime) -> None:
    """Rewrite each closed period as large files in the table's sort order, unless already sealed.

    Each period is committed separately. Late-arriving rows are read alongside the sealed files and
    merged into them on the next run.
    """

    def rewrite_partition(folders: list[str]) -> None:
        df = table.read_folders(folders)
        full_file_count = max(
            estimated_bytes(df) // LARGE_FILE_BYTES, df.count() // SEALED_FILE_ROWS
        )
        repartitioned_df = df.repartitionByRange(full_file_count + 1, *table.spec.order)
        table.replace(repartitioned_df, folders, label=_SEALED)

    closed_partitions = group_by_partition(table.closed_folders(now))
    run_concurrently(
        table.spark,
        rewrite_partition,
        [p for p in closed_partitions if not all(map(is_sealed, p))],
    )


def is_sealed(folder: str) -> bool:
    """Return whether the folder was written by `seal`."""
    return folder.startswith(f"write={_SEALED}-")
