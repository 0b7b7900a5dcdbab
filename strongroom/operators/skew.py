"""Detection of hot keys, which have more rows than a single task should process.

Detection uses a sample whose size depends on the number of shuffle partitions, not the data volume.
It only affects load balancing, never query results.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from strongroom.operators.size import is_broadcastable
from strongroom.session import get_shuffle_partitions

SAMPLED_ROWS_PER_TASK = 50

# A key is hot once it reaches half of a task's share of the rows. It is then split into much
# smaller salt buckets, so that a task is not overloaded if it receives several of them.
HOT_SAMPLED_ROWS = 25
SAMPLED_ROWS_PER_PART = 5


def sample_per_task(df: DataFrame) -> DataFrame:
    """Sample about `SAMPLED_ROWS_PER_TASK` rows per shuffle partition from a file-backed `df`."""
    sample_size = SAMPLED_ROWS_PER_TASK * get_shuffle_partitions(df.sparkSession)
    return df.sample(fraction=min(1.0, sample_size / max(df.count(), 1)), seed=0)


@dataclass(frozen=True)
class HotKeys:
    """The hashes of the hot keys, each mapped to its number of salt buckets.

    The number of hot keys is at most about twice the number of shuffle partitions.
    """

    fingerprint: str
    parts: Mapping[int, int]

    @classmethod
    def among(cls, df: DataFrame, key: Sequence[str]) -> "HotKeys":
        """Detect hot keys in a file-backed DataFrame, reading only the key columns."""
        fingerprint = f"xxhash64({', '.join(key)})"
        if is_broadcastable(df):
            return cls(fingerprint, {})
        sample_df = sample_per_task(df.select(*key))
        counts_df = (
            sample_df.groupBy(expr(fingerprint))
            .count()
            .filter(f"count >= {HOT_SAMPLED_ROWS}")
        )
        bucket_counts = {
            key_hash: count // SAMPLED_ROWS_PER_PART
            for key_hash, count in counts_df.collect()
        }
        return cls(fingerprint, bucket_counts)

    def __bool__(self) -> bool:
        return bool(self.parts)

    def is_hot(self) -> Column:
        """Return a predicate that is true for rows with a hot key."""
        return expr(self._membership())

    def part_count(self) -> Column:
        """Return the number of salt buckets for a row's key, or 1 if the key is not hot."""
        # Spark map lookups are linear scans, so put the most frequent keys first.
        hottest_first = sorted(self.parts, key=self.parts.get, reverse=True)
        entries = ", ".join(
            f"{key_hash}L, {self.parts[key_hash]}" for key_hash in hottest_first
        )
        return expr(f"if({self._membership()}, map({entries})[{self.fingerprint}], 1)")

    def _membership(self) -> str:
        hash_literals = ", ".join(f"{key_hash}L" for key_hash in self.parts)
        return f"{self.fingerprint} in ({hash_literals})" if hash_literals else "false"


def apply_partitioned_by_key(
    df: DataFrame,
    key: Sequence[str],
    transform: Callable[[DataFrame], DataFrame],
    like: DataFrame,
) -> DataFrame:
    """Apply a transform whose groupings and windows all include `key`, shuffling most rows once.

    Rows repartitioned by `key` need no further shuffle. Hot keys, detected in the file-backed
    DataFrame `like`, skip the repartition and use the transform's own finer-grained shuffles.
    """
    if not (hot_keys := HotKeys.among(like, key)):
        return transform(df.repartition(*key))
    non_skewed_df = df.filter(~hot_keys.is_hot()).repartition(*key)
    return transform(non_skewed_df).unionByName(transform(df.filter(hot_keys.is_hot())))
