"""As-of (point-in-time) join."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull, struct, xxhash64

from strongroom.operators.ordered import LastNonNull, with_window_measures


def asof_join(
    facts_df: DataFrame, versions_df: DataFrame, key: Sequence[str], time_column: str
) -> DataFrame:
    """Join each fact to the latest version of its key at or before the fact's timestamp.

    Both sides must have `key` and `time_column`, which together identify a version. Facts before
    the first version get nulls. The sides are unioned in time order and the versions are
    forward-filled, so each fact matches at most one version.
    """
    join_columns = [*key, time_column]
    fact_columns = [name for name in facts_df.columns if name not in join_columns]
    version_columns = [name for name in versions_df.columns if name not in join_columns]
    timeline_df = versions_df.select(
        *join_columns, struct(*version_columns).alias("_version")
    ).unionByName(
        # The tiebreaker `_turn` is null for versions, so they sort before facts with the same time.
        facts_df.withColumn("_turn", xxhash64(*facts_df.columns)),
        allowMissingColumns=True,
    )
    return (
        with_window_measures(
            timeline_df, key, [time_column, "_turn"], _held=LastNonNull("_version")
        )
        .filter(isnotnull("_turn"))
        .select(*join_columns, *fact_columns, "_held.*")
    )
