"""Payment topic backed by Kafka or by a directory of Parquet files.

Both implementations return `MESSAGE_COLUMNS`, so jobs are independent of the source.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime
from itertools import pairwise
from typing import Literal, Protocol
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    current_timestamp,
    date_trunc,
    lit,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from strongroom.functions.time import in_range, to_utc_ntz
from strongroom.schema import MESSAGE_COLUMNS, to_ddl
from strongroom.sources import files

StartPosition = Literal["earliest", "latest"]

# Decoding costs far more than reading, so message files must be splittable across many tasks.
_SMALL_ROW_GROUPS = {"parquet.block.size": str(4 << 20)}


class Topic(Protocol):
    """A partitioned log of keyed messages."""

    def subscribe(
        self, spark: SparkSession, start_position: StartPosition, checkpoint_path: str
    ) -> DataFrame:
        """Return the messages as a stream. `start_position` applies only to a new checkpoint."""

    def publish(self, messages: DataFrame) -> None:
        """Publish the binary columns `msg_key` and `msg_value`, partitioned by key."""


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert records from Spark's Kafka source to the message schema."""
    return records.select(
        col("partition").cast("bigint").alias("msg_partition"),
        col("offset").alias("msg_offset"),
        to_utc_ntz("timestamp").alias("msg_time"),
        col("key").alias("msg_key"),
        col("value").alias("msg_value"),
    )


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires the `spark-sql-kafka-0-10` package in the Spark session.

    `options` are passed through to the connector for both reads and writes. Streams use record
    timestamps as ingestion time, so the topic should be configured with `LogAppendTime`.
    """

    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict)

    def read_options(self, start_position: StartPosition) -> dict[str, str]:
        """Return source options. Offsets lost to retention are skipped without failing the job."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": start_position,
            "failOnDataLoss": "false",
            # Split a hot partition or a large backlog across several tasks.
            "maxRecordsPerPartition": "250000",
            **self.options,
        }

    def write_options(self) -> dict[str, str]:
        """Return sink options. Writes must be acknowledged by all in-sync replicas."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            "kafka.acks": "all",
            "kafka.retries": "3",
            **self.options,
        }

    def subscribe(
        self, spark: SparkSession, start_position: StartPosition, checkpoint_path: str
    ) -> DataFrame:
        return from_kafka_records(
            spark.readStream.load(format="kafka", **self.read_options(start_position))
        )

    def publish(self, messages: DataFrame) -> None:
        records = messages.selectExpr("msg_key as key", "msg_value as value")
        records.write.save(format="kafka", **self.write_options())


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by a directory of Parquet message files."""

    path: str
    partitions: int = 4

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages currently in the directory as a batch."""
        files.make_folder(spark, self.path)
        return spark.read.schema(to_ddl(MESSAGE_COLUMNS)).parquet(self.path)

    def subscribe(
        self, spark: SparkSession, start_position: StartPosition, checkpoint_path: str
    ) -> DataFrame:
        files.make_folder(spark, self.path)
        stream = spark.readStream.schema(to_ddl(MESSAGE_COLUMNS)).parquet(self.path)
        marker_path = f"{checkpoint_path}/subscribed"
        if start_position == "latest" and not files.exists(spark, marker_path):
            # Run a no-op query so the checkpoint records the existing files as processed.
            noop_writer = stream.writeStream.foreachBatch(
                lambda batch_df, batch_id: None
            )
            noop_writer.trigger(availableNow=True).start(
                checkpointLocation=checkpoint_path
            ).awaitTermination()
        files.create_marker(spark, marker_path)
        return stream

    def publish(self, messages: DataFrame) -> None:
        """Append messages. New offsets exceed all existing ones but are not consecutive."""
        (last_offset,) = (
            self.read(messages.sparkSession).agg(F.max("msg_offset")).first()
        )
        first_offset = 0 if last_offset is None else last_offset + 1
        partition_hash = xxhash64(coalesce("msg_key", "msg_value"))
        messages.select(
            pmod(partition_hash, lit(self.partitions)).alias("msg_partition"),
            (monotonically_increasing_id() + first_offset).alias("msg_offset"),
            to_utc_ntz(date_trunc("millisecond", current_timestamp())).alias(
                "msg_time"
            ),
            "msg_key",
            "msg_value",
        ).write.options(**_SMALL_ROW_GROUPS).mode("append").parquet(self.path)


def open_topic(address: str) -> Topic:
    """Open a topic from `kafka://host:port[,host:port]/name[?option=value]` or a directory path."""
    url = urlsplit(address)
    if url.scheme != "kafka":
        return FolderTopic(address)
    return KafkaTopic(
        url.netloc, url.path.strip("/") or "transactions", dict(parse_qsl(url.query))
    )


def compute_stage_boundaries(
    df: DataFrame, time_col: str, num_stages: int
) -> list[datetime]:
    """Return the timestamps that split the time range of `df` into stages of equal length."""
    min_time, max_time = df.agg(F.min(time_col), F.max(time_col)).first()
    if min_time is None:
        return []
    return [
        min_time + (max_time - min_time) * stage / num_stages
        for stage in range(1, num_stages)
    ]


def replay_in_stages(
    df: DataFrame, time_col: str, boundaries: Sequence[datetime], path: str
) -> Iterator[int]:
    """Replay archived rows into a watched directory in time order, yielding after each stage."""
    for stage, (since, until) in enumerate(pairwise([None, *boundaries, None])):
        stage_df = df.filter(in_range(time_col, since, until))
        stage_df.write.options(**_SMALL_ROW_GROUPS).mode("append").parquet(path)
        yield stage
