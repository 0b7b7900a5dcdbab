"""Shared size checks for choosing between a simple plan and a scalable one."""

from pyspark.sql import DataFrame, SparkSession

from strongroom.sources.scratch import materialize

# Spark estimates a compressed column at a few bytes per row, but a hash table needs about 100.
_KEY_INFLATION = 32
_BYTES_PER_KEY = 100


def broadcast_limit(spark: SparkSession) -> int:
    """`spark.sql.autoBroadcastJoinThreshold` in bytes; negative if nothing may be broadcast."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which is based on file sizes."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the estimated size is within the broadcast threshold.

    A DataFrame that can be sent to every task also has no key too large for a single task.
    """
    return estimated_bytes(df) <= broadcast_limit(df.sparkSession)


def are_keys_broadcastable(keys_df: DataFrame) -> bool:
    """Return whether a key column fits the broadcast threshold as a hash table on the driver."""
    estimate = estimated_bytes(keys_df)
    limit = broadcast_limit(keys_df.sparkSession)
    if estimate * _KEY_INFLATION <= limit:
        return True
    return estimate <= limit and keys_df.count() * _BYTES_PER_KEY <= limit


def materialize_if_large(df: DataFrame) -> DataFrame:
    """Materialize `df` if it looks too large to broadcast, as Spark sizes aggregates by their input."""
    return df if is_broadcastable(df) else materialize(df)
