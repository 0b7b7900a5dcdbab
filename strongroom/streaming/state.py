"""Table-backed state for streaming logic that Spark's built-in stateful operators cannot express.

A Python state function would cost milliseconds per key and route a hot key to a single task, so
these streams keep state in a table and process it with joins and aggregations. Each batch appends
its changes and reads only those of earlier batches. A replay therefore produces the same rows, and
readers only need to tolerate duplicates.
"""

from dataclasses import dataclass
from datetime import datetime
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from strongroom.operators.consolidate import RowFilter, compact_periodically
from strongroom.operators.joins import prefilter_by_keys
from strongroom.sources.table import Table


@dataclass(frozen=True)
class StateLog:
    """A state table as seen by batch `number`. `revision` holds the batch ID that wrote a row."""

    table: Table
    number: int

    @classmethod
    def open(
        cls, table: Table, batch_id: int, keep_current: RowFilter = lambda df: df
    ) -> Self:
        """Open the log for a batch, periodically compacting small partitions via `keep_current`."""
        log = cls(table, batch_id)
        compact_periodically(
            table, batch_id, lambda df: keep_current(df.filter(log._is_earlier))
        )
        return log

    def earlier(
        self, since: datetime | None = None, until: datetime | None = None
    ) -> DataFrame:
        """Return rows written by earlier batches, optionally limited to a time range."""
        return self.table.read(since, until).filter(self._is_earlier)

    def about(self, keys: DataFrame) -> DataFrame:
        """Return earlier batches' rows for `keys`, reading only the matching partitions.

        The result may also include rows for a few other keys.
        """
        df = self.table.read_folders(self.table.folders_holding(keys))
        return prefilter_by_keys(df.filter(self._is_earlier), keys)

    def reached(self) -> datetime | None:
        """Return the maximum timestamp written by earlier batches."""
        return self.table.latest(self._is_earlier)

    def add(self, df: DataFrame) -> None:
        """Append rows with `revision` set to the current batch ID."""
        self.table.append(df.withColumn("revision", lit(self.number)))

    @property
    def _is_earlier(self) -> str:
        return f"revision < {self.number}"
