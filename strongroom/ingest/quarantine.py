"""Quarantine (dead-letter) storage for rejected messages, so they can be repaired and replayed."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    isnotnull,
    isnull,
    lit,
    when,
    zeroifnull,
)

from strongroom.functions.time import timestamp_literal
from strongroom.ingest.raw import to_raw_rows
from strongroom.ingest.validation import filter_rejected_messages, valid_messages
from strongroom.operators.consolidate import compact_small_folders
from strongroom.operators.joins import prefilter_by_keys
from strongroom.operators.merge import exchange
from strongroom.operators.pick import first_per_key
from strongroom.schema import MESSAGE_COLUMNS, POSITION_COLUMNS, typed_columns
from strongroom.sources.scratch import materialize, scratch_scope
from strongroom.sources.table import BatchTable, TimePartitioning, Table, TableSpec

_POSITION = list(POSITION_COLUMNS)

# The repair and `replay` run that resolved a message. Null while the message is unresolved.
_RESOLUTION_COLUMNS = {
    "repair_id": "bigint",
    "repaired_value": "binary",
    "replay": "bigint",
}

QUARANTINE = TableSpec(
    name="quarantined_messages",
    layer="landing",
    columns=typed_columns(*MESSAGE_COLUMNS, reason="string", **_RESOLUTION_COLUMNS),
    key=tuple(POSITION_COLUMNS),
    order=tuple(POSITION_COLUMNS),
    split=TimePartitioning("msg_month", "msg_time"),
)


@scratch_scope()
def quarantine(table: Table, messages: DataFrame) -> None:
    """Append rejected messages to the quarantine table, skipping topic positions already stored."""
    rejected = materialize(filter_rejected_messages(messages))
    if not rejected.isEmpty():
        existing = table.read_folders(table.folders_holding(rejected))
        unresolved = rejected.withColumns(dict.fromkeys(_RESOLUTION_COLUMNS, lit(None)))
        table.append(unresolved.join(existing, _POSITION, "left_anti"))
        compact_small_folders(table)


@scratch_scope()
def replay(
    table: Table,
    repairs: DataFrame,
    raw: BatchTable,
    load_date: datetime,
    writer: str = "repairs",
) -> None:
    """Resolve each pending message with its earliest valid repair and load it into the raw table.

    The selected repairs are first stored under this run's ID, then loaded as a batch with that ID.
    If a run fails between the two writes, the next run completes it without creating duplicates.
    Quarantine tables that feed the same raw table must each use a distinct `writer`.
    """

    def load_replay_batch(run_id: int) -> None:
        resolved = table.read().filter(col("replay") == run_id)
        valid = valid_messages(
            resolved.selectExpr(*_POSITION, "repaired_value as msg_value")
        )
        raw.land(to_raw_rows(valid, timestamp_literal(load_date)), f"{writer}-{run_id}")

    (last_run_id,) = table.read().agg(zeroifnull(F.max("replay"))).first()
    if last_run_id:
        load_replay_batch(last_run_id)

    decoded_repairs = valid_messages(
        repairs.withColumn("msg_value", col("repaired_value"))
    )
    valid_repairs = decoded_repairs.select(*repairs.columns)
    earliest_repairs = first_per_key(
        valid_repairs, _POSITION, ["repaired_at", "repair_id"]
    )
    unresolved = table.read().filter(isnull("replay")).drop(*_RESOLUTION_COLUMNS)
    newly_resolved = materialize(
        unresolved.join(earliest_repairs, _POSITION).withColumn(
            "replay", lit(last_run_id + 1)
        )
    )
    if not newly_resolved.isEmpty():
        exchange(table, newly_resolved.select(*_POSITION, "msg_time"), newly_resolved)
        load_replay_batch(last_run_id + 1)


def get_repair_outcomes(
    quarantined: DataFrame, repairs: DataFrame, raw: DataFrame
) -> DataFrame:
    """Return the outcome of each quarantined message. `raw` must include the position columns."""
    repair_counts = repairs.groupBy(*_POSITION).agg(
        count_distinct("repair_id").alias("repair_count")
    )
    payment_columns = (
        "transaction_id",
        "transaction_hash_key",
        "amount",
        "is_suspicious",
    )
    resolved = quarantined.filter(isnotnull("replay"))
    candidates = prefilter_by_keys(raw, resolved.select("msg_offset")).select(
        *_POSITION, *payment_columns
    )
    replayed = materialize(candidates.join(resolved, _POSITION, "left_semi"))
    raw_by_transaction = prefilter_by_keys(
        raw, replayed.select("transaction_id")
    ).groupBy("transaction_id")
    replayed_with_counts = replayed.join(
        raw_by_transaction.agg(count("*").alias("raw_rows")), "transaction_id"
    )
    outcome = (
        when(isnotnull("replay"), "settled")
        .when(col("repair_count") > 0, "still_invalid")
        .otherwise("waiting")
    )
    return (
        quarantined.join(repair_counts, _POSITION, "left")
        .join(replayed_with_counts, _POSITION, "left")
        .withColumns({"repair_count": zeroifnull("repair_count"), "outcome": outcome})
        .select(
            *_POSITION,
            "reason",
            "repair_count",
            "outcome",
            "repair_id",
            *payment_columns,
            "raw_rows",
        )
    )
