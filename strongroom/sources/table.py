"""Partitioned Parquet tables with a declared schema and sort order.

Every change is committed atomically, as described in `strongroom.sources.versions`. A table can
therefore be rewritten from its own rows while it is being read or appended to.
"""

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from datetime import datetime, timedelta
from itertools import groupby

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import create_map, lit, nvl, pmod, xxhash64

from strongroom.functions.time import MICROSECOND, day_number, in_range, month_number
from strongroom.schema import Columns, to_ddl
from strongroom.sources import files
from strongroom.sources.versions import GRACE, SCHEMA_WRITE, Marks, Versions, beyond

BATCH_COLUMNS: Columns = {"batch_writer": "string", "batch_number": "bigint"}

_HIGH_CARDINALITY_COLUMNS = (
    "transaction_hash_key",
    "link_hash_key",
    "transaction_id",
    "event_timestamp",
)

# Most of the data is hex digits, which Zstandard compresses by half and Snappy cannot compress.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    **{
        f"parquet.enable.dictionary#{name}": "false"
        for name in _HIGH_CARDINALITY_COLUMNS
    },
}


@dataclass(frozen=True)
class TimePartitioning:
    """Partitions a table by the calendar month or day of a time column."""

    name: str
    column: str
    daily: bool = False

    def number(self) -> Column:
        """Return an expression for each row's partition number."""
        return day_number(self.column) if self.daily else month_number(self.column)

    def number_of(self, timestamp: datetime) -> int:
        """Return the partition number for a timestamp, as yyyyMM or yyyyMMdd."""
        month = timestamp.year * 100 + timestamp.month
        return month * 100 + timestamp.day if self.daily else month


LOAD_MONTH = TimePartitioning("load_month", "load_date")


@dataclass(frozen=True)
class HashPartitioning:
    """Partitions a table by the hash of a column, so key lookups scan only the matching shards."""

    column: str | None
    count: int = 16
    name: str = "shard"

    def number(self) -> Column:
        """Return an expression for each row's shard number."""
        return pmod(xxhash64(self.column), lit(self.count)) if self.column else lit(0)


UNPARTITIONED = HashPartitioning(None, 1)


@dataclass(frozen=True, kw_only=True, eq=False)
class TableSpec:
    """A table's schema and layout: `key` identifies a row and `order` is the per-file sort order.

    `hidden_flag` names an extra stored column that is true for rows needed only by later loads.
    """

    name: str
    layer: str
    columns: Columns
    key: tuple[str, ...] = ()
    order: tuple[str, ...] = ()
    split: TimePartitioning | HashPartitioning = UNPARTITIONED
    hidden_flag: str | None = None

    @property
    def file_columns(self) -> Columns:
        """The columns stored in the table's files."""
        return (
            {**self.columns, self.hidden_flag: "boolean"}
            if self.hidden_flag
            else self.columns
        )

    @property
    def visibility(self) -> str:
        """The SQL predicate that selects the rows visible to readers."""
        return f"not {self.hidden_flag}" if self.hidden_flag else "true"


def _parse_partition_number(folder: str) -> int:
    return int(folder.rpartition("=")[2])


def group_by_partition(folders: Iterable[str]) -> list[list[str]]:
    """Group folders by partition number, in ascending order."""
    sorted_folders = sorted(folders, key=_parse_partition_number)
    return [
        list(group) for _, group in groupby(sorted_folders, _parse_partition_number)
    ]


def _parse_batch_marks(batch: str | None) -> Marks:
    if batch is None:
        return {}
    writer, _, number = batch.rpartition("-")
    return {writer: int(number)} if writer and number.isdecimal() else {batch: 0}


class Table:
    """A `TableSpec` stored at a path. A table that was never written reads as empty.

    A commit can carry a batch ID so that replays can be detected. A writer of multiple batches
    uses IDs of the form `<writer>-<number>`, with increasing numbers.
    """

    def __init__(
        self, spark: SparkSession, path: str, spec: TableSpec, grace: timedelta = GRACE
    ):
        self.spark = spark
        self.path = path
        self.spec = spec
        self.versions = Versions(spark, path, grace)

    def create(self) -> None:
        """Create the table if it does not exist, with a zero-row file for schema inference."""
        folder = f"{self.versions.data}/{SCHEMA_WRITE}/{self.spec.split.name}=0"
        self._no_rows(self.spec.file_columns).write.mode("ignore").parquet(folder)
        if not self.versions.current().number:
            self.versions.publish([], [], {})

    def has_landed(self, batch: str) -> bool:
        """Return whether the batch has been committed."""
        return not beyond(_parse_batch_marks(batch), self.versions.current().marks)

    def folders(
        self, since: datetime | None = None, until: datetime | None = None
    ) -> list[str]:
        """List the current partition folders, optionally pruned to a time range."""
        folders = list(self.versions.current().folders)
        if since is not None:
            first_partition = self.spec.split.number_of(since)
            folders = [
                name
                for name in folders
                if _parse_partition_number(name) >= first_partition
            ]
        if until is not None:
            last_partition = self.spec.split.number_of(until - MICROSECOND)
            folders = [
                name
                for name in folders
                if _parse_partition_number(name) <= last_partition
            ]
        return folders

    def closed_folders(self, now: datetime) -> list[str]:
        """List the current folders of partitions whose time period has ended."""
        current_partition = self.spec.split.number_of(now)
        return [
            name
            for name in self.folders()
            if _parse_partition_number(name) < current_partition
        ]

    def folders_holding(self, df: DataFrame) -> list[str]:
        """List the current folders of the partitions that occur in `df`."""
        if not (folders := self.folders()):
            return []
        partitions_df = df.select(self.spec.split.number()).distinct()
        partition_numbers = {number for (number,) in partitions_df.collect()}
        return [
            name
            for name in folders
            if _parse_partition_number(name) in partition_numbers
        ]

    def latest(self, condition: str = "true") -> datetime | None:
        """Return the latest time among rows matching a SQL condition, skipping older partitions."""
        for folders in reversed(group_by_partition(self.folders())):
            df = self.read_folders(folders).filter(condition)
            (max_timestamp,) = df.agg(F.max(self.spec.split.column)).first()
            if max_timestamp is not None:
                return max_timestamp
        return None

    def read(
        self, since: datetime | None = None, until: datetime | None = None
    ) -> DataFrame:
        """Read the visible rows in [`since`, `until`) without listing folders outside the range."""
        return (
            self.stored(since, until)
            .filter(self.spec.visibility)
            .selectExpr(*self.spec.columns)
        )

    def stored(
        self, since: datetime | None = None, until: datetime | None = None
    ) -> DataFrame:
        """Like `read`, but include hidden rows and use the storage schema `replace` expects."""
        df = self.read_folders(self.folders(since, until))
        if since is None and until is None:
            return df
        return df.filter(in_range(self.spec.split.column, since, until))

    def read_folders(self, folders: Iterable[str]) -> DataFrame:
        """Read the given folders with the storage schema, including hidden rows."""
        paths = [f"{self.versions.data}/{folder}" for folder in folders]
        columns = self._written_columns()
        if not paths:
            return self._no_rows(columns)
        return self.spark.read.schema(to_ddl(columns)).parquet(*paths)

    def view_text(self) -> str:
        """Return a SQL view definition that resolves the current table version on every query."""
        data_path = files.qualify_path(self.spark, self.versions.data)
        pointers_path = files.qualify_path(self.spark, self.versions.pointers)
        current_version_expr = (
            "max_by(value, bigint(get_json_object(value, '$.number')))"
        )
        folders_expr = (
            f"json_object_keys(get_json_object({current_version_expr}, '$.folders'))"
        )
        partition_column = self.spec.split.name
        return f"""
            select {", ".join(self.spec.columns)} from parquet.`{data_path}`
            where {self.spec.visibility} and array_contains(
                (select {folders_expr} from text.`{pointers_path}`),
                concat('write=', write, '/{partition_column}=', string({partition_column}))
            )"""

    def conform(self, df: DataFrame) -> DataFrame:
        """Select and cast columns to the storage schema. Rows are visible unless marked hidden."""
        hidden_flag = self.spec.hidden_flag
        if hidden_flag and hidden_flag not in df.columns:
            df = df.withColumn(hidden_flag, lit(False))
        column_types = self._written_columns().items()
        return df.selectExpr(
            *(f"cast({name} as {dtype}) {name}" for name, dtype in column_types)
        )

    def append(self, df: DataFrame) -> None:
        """Append rows by writing them to new folders."""
        self._commit(df, [])

    def replace(
        self,
        df: DataFrame,
        folders: Iterable[str] | None = None,
        batch: str | None = None,
        label: str = "rows",
    ) -> None:
        """Overwrite the whole table or the given folders with `df`. `label` names the write."""
        self._commit(
            df, self.folders() if folders is None else list(folders), batch, label
        )

    def clear(self) -> None:
        """Truncate the table."""
        if folders := self.folders():
            self.versions.publish(folders, [], {})

    def _commit(
        self,
        df: DataFrame,
        removed_folders: list[str],
        batch: str | None = None,
        label: str = "rows",
    ) -> None:
        with self.versions.new_write(label) as write_folder:
            self._writer(df).parquet(f"{self.versions.data}/{write_folder}")
            if (
                (added_folders := self.versions.folders_of(write_folder))
                or removed_folders
                or batch
            ):
                self.versions.publish(
                    removed_folders, added_folders, _parse_batch_marks(batch)
                )

    def _written_columns(self) -> Columns:
        return self.spec.file_columns

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        partitioning = self.spec.split
        with_partition = self.conform(df).withColumn(
            partitioning.name, partitioning.number()
        )
        if isinstance(partitioning, HashPartitioning) and partitioning.count > 1:
            # Rebalance to avoid every task writing a file to every shard.
            with_partition = with_partition.hint("rebalance", partitioning.name)
        sorted_df = with_partition.sortWithinPartitions(
            partitioning.name, *self.spec.order
        )
        return sorted_df.write.options(**_PARQUET_OPTIONS).partitionBy(
            partitioning.name
        )

    def _no_rows(self, columns: Columns) -> DataFrame:
        null_columns = ", ".join(
            f"cast(null as {dtype}) {name}" for name, dtype in columns.items()
        )
        return self.spark.sql(f"select {null_columns} limit 0")


class BatchTable(Table):
    """A table appended to in batches, each committed atomically and exactly once.

    Every row keeps its batch ID through later rewrites, so a consumer can always identify the
    rows it has not yet processed.
    """

    _MANUAL_WRITER = "manual"

    def land(self, df: DataFrame, batch: str) -> None:
        """Append rows under a batch ID, unless that batch is already committed."""
        if not self.has_landed(batch):
            (mark,) = _parse_batch_marks(batch).items()
            batch_df = df.withColumns(
                dict(zip(BATCH_COLUMNS, map(lit, mark), strict=True))
            )
            self._commit(batch_df, [], batch)

    def append(self, df: DataFrame) -> None:
        last_batch_number = self.versions.current().marks.get(self._MANUAL_WRITER, 0)
        self.land(df, f"{self._MANUAL_WRITER}-{last_batch_number + 1}")

    def news(self, checkpoint_path: str) -> tuple[DataFrame, Marks]:
        """Return the rows added since a consumer's checkpoint and their batch high-water marks."""
        consumed_marks = Versions(self.spark, checkpoint_path).current().marks
        version = self.versions.current()
        df = self.read_folders(
            folder
            for folder, marks in version.folders.items()
            if beyond(marks, consumed_marks)
        )
        if consumed_marks:
            last_consumed = create_map(
                *(lit(part) for mark in consumed_marks.items() for part in mark)
            )
            df = df.filter(
                df.batch_number > nvl(last_consumed[df.batch_writer], lit(-1))
            )
        return df.select(*self.spec.columns), beyond(version.marks, consumed_marks)

    def hand_over_news(
        self, checkpoint_path: str, consume: Callable[[DataFrame], None]
    ) -> None:
        """Pass any unprocessed batches to `consume` and advance the checkpoint after it returns."""
        df, new_marks = self.news(checkpoint_path)
        if new_marks:
            consume(df)
            Versions(self.spark, checkpoint_path).publish([], [], new_marks)

    def _written_columns(self) -> Columns:
        return {**self.spec.file_columns, **BATCH_COLUMNS}
