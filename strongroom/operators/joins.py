"""Joins that keep tasks balanced when the join key is skewed."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
)

from strongroom.operators import bloom
from strongroom.operators.size import are_keys_broadcastable, is_broadcastable
from strongroom.operators.skew import HotKeys

# The false positive rate is 1 in 1,000 at 60 million keys, and 1 in 6 at 180 million.
MAX_FILTER_BYTES = 128 << 20


def assign_salt(df: DataFrame, bucket_count: Column) -> Column:
    """Return a uniform salt in [0, `bucket_count`) that is deterministic across task retries."""
    # Skip doubles because their sums are non-deterministic. The partition id spreads duplicates.
    hash_columns = [name for name, dtype in df.dtypes if "double" not in dtype]
    return pmod(F.hash(spark_partition_id(), *hash_columns), bucket_count)


class SaltedFrame:
    """A DataFrame prepared for repeated joins on a possibly skewed key.

    Rows with a hot key are salted across many tasks, and only the matching dimension rows are
    replicated to each. Hot keys are detected in `facts_df`. If that is expensive to compute, pass a
    file-backed DataFrame with the same hot keys as `like`.
    """

    def __init__(
        self, facts_df: DataFrame, key: Sequence[str], like: DataFrame | None = None
    ):
        self._facts, self._key = facts_df, list(key)
        self._hot = HotKeys.among(facts_df if like is None else like, key)

    def join(self, dimension_df: DataFrame, how: str = "inner") -> DataFrame:
        """Join the facts to a dimension. `how` must be an inner or left join type."""
        if not self._hot:
            return self._facts.join(dimension_df, self._key, how)
        bucket_count = self._hot.part_count()
        salted_df = self._facts.withColumn(
            "_salt", assign_salt(self._facts, bucket_count)
        )
        replicated_df = dimension_df.withColumn(
            "_salt", explode(sequence(lit(0), bucket_count - 1))
        )
        return salted_df.join(replicated_df, [*self._key, "_salt"], how).drop("_salt")


def skew_join(
    facts_df: DataFrame,
    dimension_df: DataFrame,
    key: Sequence[str],
    how: str = "inner",
    *,
    like: DataFrame | None = None,
) -> DataFrame:
    """Equi-join possibly skewed facts to a dimension. `how` must be an inner or left join type.

    The dimension is broadcast if it is small enough. Otherwise the join uses `SaltedFrame`, so
    either read the facts directly from files or pass their file-backed source as `like`.
    """
    if is_broadcastable(dimension_df):
        return facts_df.join(broadcast(dimension_df), list(key), how)
    return SaltedFrame(facts_df, key, like).join(dimension_df, how)


def narrowing(keys: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Return a transform that prefilters a large table at scan time by the single column of `keys`.

    This lets an incremental batch join its history without shuffling the full table. Small key sets
    are broadcast directly, and larger ones as a Bloom filter of two bytes per distinct key, capped
    at `MAX_FILTER_BYTES`. Callers must tolerate false positive keys, which keep all their rows.
    """
    filter_df, condition = _build_key_filter(keys)
    return lambda history_df: history_df.join(filter_df, condition, "left_semi")


def split_by_key_filter(df: DataFrame, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split `df` into the rows that pass the `narrowing` filter and the rest, without a shuffle."""
    filter_df, condition = _build_key_filter(keys)
    return df.join(filter_df, condition, "left_semi"), df.join(
        filter_df, condition, "left_anti"
    )


def _build_key_filter(keys: DataFrame) -> tuple[DataFrame, Column | str]:
    (column,) = keys.columns
    if are_keys_broadcastable(keys):
        return broadcast(keys), column
    block_count = min(
        bloom.estimate_block_count(keys, column),
        MAX_FILTER_BYTES // bloom.BYTES_PER_BLOCK,
    )
    blocks_df = broadcast(bloom.build_blocks(keys, column, block_count))
    return blocks_df, (
        bloom.block_index(column, block_count) == col("block")
    ) & bloom.might_contain(column)


def prefilter_by_keys(history_df: DataFrame, keys: DataFrame) -> DataFrame:
    """Apply the approximate key filter from `narrowing` to `history_df`."""
    return narrowing(keys)(history_df)


def null_safe_semi_join(
    left_df: DataFrame, right_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return the rows of file-backed `left_df` with a null-safe match in `right_df` on `columns`."""
    return _filter_by_join(left_df, right_df, columns, "left_semi")


def null_safe_anti_join(
    left_df: DataFrame, right_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return the rows of `left_df` that `null_safe_semi_join` excludes."""
    return _filter_by_join(left_df, right_df, columns, "left_anti")


def _filter_by_join(
    left_df: DataFrame, right_df: DataFrame, columns: Sequence[str], how: str
) -> DataFrame:
    # Struct comparison treats null fields as equal, which makes the join null-safe.
    join_key = struct(*columns).alias("_whole")
    return skew_join(
        left_df.select("*", join_key), right_df.select(join_key), ["_whole"], how
    ).drop("_whole")


def null_safe_join(
    left_df: DataFrame, right_df: DataFrame, key: Sequence[str], how: str
) -> DataFrame:
    """Equi-join using null-safe equality. `how` must be an inner or left join type."""
    right_aliases = {name: f"_right_{name}" for name in key}
    condition = " and ".join(
        f"{name} <=> {alias}" for name, alias in right_aliases.items()
    )
    return left_df.join(
        right_df.withColumnsRenamed(right_aliases), expr(condition), how
    ).drop(*right_aliases.values())
