"""Window functions for skewed keys that are too large for one task.

`Window.partitionBy(key)` sends all rows of a key to one task. `with_window_measures` computes the
same results with a parallel prefix scan: it splits hot keys into contiguous slices, evaluates the
window within each slice, and applies the carryover from the key's other slices. Slice boundaries
come from a sample and only affect load balancing, never the result.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    broadcast,
    coalesce,
    col,
    collect_set,
    explode,
    isnotnull,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    struct,
    try_element_at,
    when,
)

from strongroom.operators.joins import null_safe_join
from strongroom.operators.size import is_broadcastable
from strongroom.operators.skew import SAMPLED_ROWS_PER_TASK, sample_per_task
from strongroom.sources.scratch import materialize

# Keep slices small enough that a task can process several in addition to its non-skewed keys.
SAMPLED_ROWS_PER_SLICE = SAMPLED_ROWS_PER_TASK // 2

_FRAME_TO_CURRENT = (Window.unboundedPreceding, Window.currentRow)
_FRAME_PRECEDING = (Window.unboundedPreceding, -1)
_FRAME_UNBOUNDED = (Window.unboundedPreceding, Window.unboundedFollowing)


@dataclass(frozen=True)
class WindowMeasure:
    """A window function over `value`, decomposed so that it can be evaluated slice by slice."""

    value: Column | str

    def within(self, window: WindowSpec) -> Column:
        """Evaluate the function over the ordered rows of one slice."""
        raise NotImplementedError

    def summary(self, sort_key: Column) -> Column:
        """Return the per-slice aggregate from which the carryover is computed."""
        raise NotImplementedError

    def carried(self, summary_column: str, summary_window: WindowSpec) -> Column:
        """Compute a slice's carryover from the summaries of the key's ordered slices."""
        raise NotImplementedError

    def combined(self, window: WindowSpec, carryover: Column) -> Column:
        """Evaluate the function over the whole key. `carryover` is null for an unsliced key."""
        return coalesce(self.within(window), carryover)


class Lag(WindowMeasure):
    """The previous row's value. Wrap nullable values in a struct."""

    def within(self, window):
        return lag(self.value).over(window)

    def summary(self, sort_key):
        return max_by(self.value, sort_key)

    def carried(self, summary_column, summary_window):
        return lag(summary_column).over(summary_window)


class Lead(WindowMeasure):
    """The next row's value. Wrap nullable values in a struct."""

    def within(self, window):
        return lead(self.value).over(window)

    def summary(self, sort_key):
        return min_by(self.value, sort_key)

    def carried(self, summary_column, summary_window):
        return lead(summary_column).over(summary_window)


class LastNonNull(WindowMeasure):
    """The last non-null value, up to and including the current row."""

    def within(self, window):
        return last(self.value, ignorenulls=True).over(
            window.rowsBetween(*_FRAME_TO_CURRENT)
        )

    def summary(self, sort_key):
        return max_by(self.value, when(isnotnull(self.value), sort_key))

    def carried(self, summary_column, summary_window):
        return last(summary_column, ignorenulls=True).over(
            summary_window.rowsBetween(*_FRAME_PRECEDING)
        )


class RunningSum(WindowMeasure):
    """The cumulative sum of a non-nullable value, up to and including the current row."""

    def within(self, window):
        return F.sum(self.value).over(window.rowsBetween(*_FRAME_TO_CURRENT))

    def summary(self, sort_key):
        return F.sum(self.value)

    def carried(self, summary_column, summary_window):
        return F.sum(summary_column).over(summary_window.rowsBetween(*_FRAME_PRECEDING))

    def combined(self, window, carryover):
        return self.within(window) + coalesce(carryover, lit(0))


class PartitionSum(WindowMeasure):
    """The sum over all rows of the key."""

    def within(self, window):
        return F.sum(self.value).over(window.rowsBetween(*_FRAME_UNBOUNDED))

    def summary(self, sort_key):
        return F.sum(self.value)

    def carried(self, summary_column, summary_window):
        return F.sum(summary_column).over(summary_window.rowsBetween(*_FRAME_UNBOUNDED))

    def combined(self, window, carryover):
        return coalesce(carryover, self.within(window))


def row_number() -> WindowMeasure:
    """Return a measure for the 1-based row number within each key."""
    return RunningSum(lit(1))


def with_window_measures(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    *,
    stored: bool = False,
    **measures: WindowMeasure,
) -> DataFrame:
    """Add one column per measure, partitioned by `key` and sorted ascending by `order`.

    Null is treated as a regular key. Rows that tie on key and order stay in one slice, so `order`
    should be unique within a key. Input that is too large to broadcast is read several times, so it
    is materialized unless `stored` indicates that it is read directly from files.
    """
    if is_broadcastable(df):
        return _apply_unsliced_window(df, key, order, measures)
    df = df if stored else materialize(df)
    boundaries_df, max_boundaries = _choose_slice_boundaries(df, key, order)
    if not max_boundaries:
        return _apply_unsliced_window(df, key, order, measures)

    def slice_rows(how: str) -> DataFrame:
        return _assign_slices(
            null_safe_join(df, broadcast(boundaries_df), key, how),
            order,
            max_boundaries,
        )

    # One row per slice of a hot key, so at most twice the number of boundaries.
    carryover_df = broadcast(
        _compute_carryover(slice_rows("inner"), key, order, measures)
    )
    window = Window.partitionBy(*key, "_slice").orderBy(*order)
    measure_columns = {
        name: measure.combined(window, col(f"_carried_{name}"))
        for name, measure in measures.items()
    }
    return (
        null_safe_join(slice_rows("left"), carryover_df, [*key, "_slice"], "left")
        .withColumns(measure_columns)
        .drop("_slice", *(f"_carried_{name}" for name in measures))
    )


def _apply_unsliced_window(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    measures: dict[str, WindowMeasure],
) -> DataFrame:
    window = Window.partitionBy(*key).orderBy(*order)
    return df.withColumns(
        {name: measure.within(window) for name, measure in measures.items()}
    )


def _choose_slice_boundaries(
    df: DataFrame, key: Sequence[str], order: Sequence[str]
) -> tuple[DataFrame, int]:
    """Return the slice boundaries for each key with more rows than fit in one slice.

    Also returns the maximum number of boundaries for any key. The sample size, and therefore the
    number of boundaries, depends only on the number of shuffle partitions.
    """
    spark = df.sparkSession
    sample_df = sample_per_task(df.select(*key, struct(*order).alias("_cut")))
    boundaries_df = (
        sample_df.withColumn(
            "_rank", F.row_number().over(Window.partitionBy(*key).orderBy("_cut"))
        )
        .filter(col("_rank") % SAMPLED_ROWS_PER_SLICE == 0)
        .groupBy(*key)
        .agg(array_sort(collect_set("_cut")).alias("_cuts"))
    )
    # Collect to the driver, since every downstream use must see the same boundaries.
    arrow_table = boundaries_df.toArrow()
    return spark.createDataFrame(arrow_table, boundaries_df.schema), max(
        map(len, arrow_table["_cuts"]), default=0
    )


def _assign_slices(
    df: DataFrame, order: Sequence[str], max_boundaries: int
) -> DataFrame:
    """Replace `_cuts` with `_slice`: the boundary count at or before the row, or null if unsliced."""
    sliced_df = df.withColumn("_slice", when(isnotnull("_cuts"), 0))
    # Binary search, unrolled so that it stays in whole-stage codegen.
    for bit in reversed(range(max_boundaries.bit_length())):
        probe_index = col("_slice") + (1 << bit)
        reached_boundary = try_element_at("_cuts", probe_index) <= struct(*order)
        sliced_df = sliced_df.withColumn(
            "_slice", when(reached_boundary, probe_index).otherwise(col("_slice"))
        )
    # `explode` acts as an optimizer barrier. Pushing a join key or filter down through the search
    # would build an expression that triples in size with every step.
    return sliced_df.drop("_cuts").withColumn("_slice", explode(array("_slice")))


def _compute_carryover(
    sliced_df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    measures: dict[str, WindowMeasure],
) -> DataFrame:
    """Compute the carryover that each slice of a hot key receives from the key's other slices."""
    sort_key = struct(*order)
    summaries_df = sliced_df.groupBy(*key, "_slice").agg(
        *(measure.summary(sort_key).alias(name) for name, measure in measures.items())
    )
    summary_window = Window.partitionBy(*key).orderBy("_slice")
    carryover_columns = (
        measure.carried(name, summary_window).alias(f"_carried_{name}")
        for name, measure in measures.items()
    )
    return summaries_df.select(*key, "_slice", *carryover_columns)
