"""Many-to-many join, where the cost depends on the output size rather than the input size.

Salting one side would still send all of a key's rows from the other side to each task. Instead,
both sides of a hot key are salted into buckets, and each pair of buckets is joined independently.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, explode, lit, sequence

from strongroom.operators.joins import assign_salt, skew_join
from strongroom.session import get_shuffle_partitions
from strongroom.sources.scratch import materialize

# Up to this many matches per row, balancing the input keeps the output balanced enough.
MAX_SMALL_FANOUT = 100
ROWS_PER_BAND = 500


def fan_out_join(
    left_df: DataFrame,
    right_df: DataFrame,
    key: Sequence[str],
    *,
    like: DataFrame | None = None
) -> DataFrame:
    """Inner equi-join with a file-backed `right_df`, handling hot keys on either or both sides.

    See `skew_join` for `like`.
    """
    if right_df.groupBy(*key).count().filter(col("count") > MAX_SMALL_FANOUT).isEmpty():
        return skew_join(left_df, right_df, key, like=like)

    left_df = materialize(left_df)
    tagged_keys_df = left_df.selectExpr(*key, "1 as _down", "0 as _across").union(
        right_df.selectExpr(*key, "0", "1")
    )
    bucket_counts = (
        ceil(F.sum(side) / ROWS_PER_BAND).alias(side) for side in ("_down", "_across")
    )
    bucket_counts_df = materialize(
        tagged_keys_df.groupBy(*key)
        .agg(*bucket_counts)
        .filter("_down > 1 or _across > 1")
    )
    salted_key = [*key, "_down", "_across"]

    def salt_and_replicate(df: DataFrame, own_salt: str, other_salt: str) -> DataFrame:
        """Assign each row to a salt bucket and replicate it once per bucket of the other side."""
        return (
            skew_join(df, bucket_counts_df, key, "left")
            .fillna(1, [own_salt, other_salt])
            .filter(col(other_salt) > 0)
            .withColumn(own_salt, assign_salt(df, col(own_salt)))
            .withColumn(other_salt, explode(sequence(lit(0), col(other_salt) - 1)))
            # Set the partition count explicitly so AQE does not coalesce small input partitions.
            .repartition(get_shuffle_partitions(df.sparkSession), *salted_key)
        )

    # Spark's size estimate ignores the replication, so force a sort-merge join over a broadcast.
    salted_right_df = salt_and_replicate(right_df, "_across", "_down").hint("merge")
    return (
        salt_and_replicate(left_df, "_down", "_across")
        .join(salted_right_df, salted_key)
        .drop("_down", "_across")
    )
