"""Fuzzy self-join on strings at edit distance 1.

Two distinct strings are one edit apart if and only if they share a single-wildcard pattern: "an_a"
matches "anna" and "anja" by substitution, and "ana" by insertion. Joining on these patterns finds
every pair with no false candidates, regardless of string length or common prefixes.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    left,
    length,
    lit,
    sequence,
    struct,
    substr,
    xxhash64,
)

from strongroom.session import get_shuffle_partitions
from strongroom.sources.scratch import materialize


def digest(*columns: Column | str) -> Column:
    """Return a 128-bit hash of non-null string columns, to avoid shuffling long strings."""
    return struct(
        *(xxhash64(lit(half), *columns).alias(half) for half in ("high", "low"))
    )


def find_one_edit_pairs(
    df: DataFrame, text_column: str, within: Sequence[str]
) -> DataFrame:
    """Return the pairs with `id` < `other_id` whose strings are at edit distance 1.

    Only rows that match on the string columns `within` (the blocking key) are compared.
    `text_column` must be non-null and unique within each block.
    """
    # Each row explodes into many patterns, so keep Spark from coalescing the input into few tasks.
    df = df.repartition(get_shuffle_partitions(df.sparkSession), text_column, *within)
    text, position = col(text_column), col("at")

    def build_patterns(masked_chars: int) -> DataFrame:
        positions = sequence(lit(0), length(text) - masked_chars)
        pattern = digest(
            *within, left(text, position), substr(text, position + 1 + masked_chars)
        )
        return df.withColumn("at", explode(positions)).select(
            pattern.alias("pattern"), "id"
        )

    substitutions_df = materialize(build_patterns(masked_chars=1))
    other_df = substitutions_df.withColumnRenamed("id", "other_id")
    # No skew here: a pattern matches at most one string per possible value of its wildcard.
    return (
        substitutions_df.union(build_patterns(masked_chars=0))
        .join(other_df, "pattern")
        .filter("id != other_id")
        .selectExpr("least(id, other_id) as id", "greatest(id, other_id) as other_id")
        .distinct()
    )
