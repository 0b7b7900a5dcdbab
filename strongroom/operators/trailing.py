"""Rolling sums over a trailing time window, per key.

In Spark, the cost of a sliding window frame is quadratic in its size. This module instead computes
each sum as the difference of two running totals: values that entered the window minus values that
have left it.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from strongroom.functions.time import MICROSECOND, to_epoch_micros
from strongroom.operators.ordered import RunningSum, with_window_measures
from strongroom.operators.skew import HotKeys


@dataclass(frozen=True)
class TrailingSum:
    """A sum where a row adds `enters` just after its timestamp and subtracts `leaves` `span` later.

    Both are non-nullable SQL expressions. `leaves` defaults to `enters`.
    """

    span: timedelta
    enters: str
    leaves: str | None = None

    def change_after(self, offset: timedelta) -> str:
        """Return the SQL for the delta that a row applies exactly `offset` after its timestamp."""
        if not offset:
            return self.enters
        return f"-({self.leaves or self.enters})" if offset == self.span else "0"


def trailing_sums(
    df: DataFrame, id_column: str, key: str, time_column: str, **sums: TrailingSum
) -> DataFrame:
    """Return `id_column`, `key`, `time_column` and the trailing sums for a file-backed DataFrame.

    `id_column` must uniquely identify a row. Windows include their start and exclude their end, so
    rows with the same timestamp do not count toward each other's sums.
    """
    df = df.withColumn("_at", to_epoch_micros(time_column))
    if not (hot_keys := HotKeys.among(df, [key])):
        return _sum_by_window(df, id_column, key, time_column, sums)
    return _sum_by_window(
        df.filter(~hot_keys.is_hot()), id_column, key, time_column, sums
    ).unionByName(
        _sum_by_events(df.filter(hot_keys.is_hot()), id_column, key, time_column, sums)
    )


def _sum_by_window(
    df: DataFrame,
    id_column: str,
    key: str,
    time_column: str,
    sums: Mapping[str, TrailingSum],
) -> DataFrame:
    """Compute the sums for keys that fit in one task, using one sort and expanding frames."""

    def running_total_sql(spec: TrailingSum, offset: timedelta) -> str:
        frame = f"range between unbounded preceding and {offset // MICROSECOND + 1} preceding"
        window = f"partition by {key} order by _at {frame}"
        return f"coalesce(sum({spec.change_after(offset)}) over ({window}), 0)"

    sum_exprs = (
        f"{running_total_sql(spec, timedelta())} + {running_total_sql(spec, spec.span)} as {column}"
        for column, spec in sums.items()
    )
    return df.selectExpr(id_column, key, time_column, *sum_exprs)


def _sum_by_events(
    df: DataFrame,
    id_column: str,
    key: str,
    time_column: str,
    sums: Mapping[str, TrailingSum],
) -> DataFrame:
    """Compute the sums for keys of any size, as sliced running sums over query and delta events."""

    def delta_event_sql(offset: timedelta) -> str:
        deltas = ", ".join(spec.change_after(offset) for spec in sums.values())
        return f"struct(_at + {offset // MICROSECOND}, true, {deltas})"

    dtypes = df.selectExpr(*(spec.enters for spec in sums.values())).dtypes
    fields = ", ".join(
        f"{column}: {dtype}" for column, (_, dtype) in zip(sums, dtypes, strict=True)
    )
    query_event = f"struct(_at, false{', 0' * len(sums)})"
    offsets = sorted({timedelta(), *(spec.span for spec in sums.values())})
    events = ", ".join(
        f"cast({event} as struct<_at: bigint, _is_change: boolean, {fields}>)"
        for event in (query_event, *map(delta_event_sql, offsets))
    )
    totals_df = with_window_measures(
        df.selectExpr(id_column, key, time_column, f"inline(array({events}))"),
        key=[key],
        order=["_at", "_is_change", id_column],
        **{column: RunningSum(column) for column in sums},
    )
    return totals_df.filter(~col("_is_change")).select(
        id_column, key, time_column, *sums
    )
