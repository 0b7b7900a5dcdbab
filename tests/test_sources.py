import time
from contextlib import ExitStack
from datetime import datetime
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import raise_error

from strongroom.ingest.messages import encode
from strongroom.operators.consolidate import seal
from strongroom.schema import MESSAGE_COLUMNS, PAYMENT_FIELDS
from strongroom.sources.scratch import (
    SHUFFLE_CLEANUP_KEY,
    materialize,
    scratch_path,
    scratch_scope,
    transient_shuffles,
)
from strongroom.sources.table import LOAD_MONTH, TableSpec
from strongroom.sources.topic import FolderTopic, from_kafka_records, open_topic
from tests.support import (
    list_data_files,
    make_df,
    find_leaked_shuffle_files,
    make_record,
    collect_sorted_rows,
    settings,
    list_shuffle_files,
)

NOTES = TableSpec(
    name="notes",
    layer="drafts",
    columns={"note": "string", "load_date": "timestamp_ntz"},
    order=("note",),
    split=LOAD_MONTH,
)


def notes(spark, **month_by_note):
    rows = [(note, datetime(2025, month, 1)) for note, month in month_by_note.items()]
    return make_df(spark, rows, **NOTES.columns).coalesce(1)


def concat_notes(df) -> str:
    return "".join(note for (note,) in collect_sorted_rows(df, "note"))


def test_missing_table_reads_as_empty_with_schema(warehouse):
    df = warehouse.read(NOTES)
    assert df.isEmpty() and dict(df.dtypes) == NOTES.columns


def test_files_are_sorted_and_range_reads_prune_partitions(spark, warehouse):
    table = warehouse.store(NOTES, notes(spark, a=1, d=2, b=2, c=2, e=3))
    february_df = table.read(datetime(2025, 2, 1), datetime(2025, 3, 1))
    (file,) = february_df.inputFiles()
    assert "load_month=202502" in file
    assert pq.read_table(file)["note"].to_pylist() == ["b", "c", "d"]


def test_table_can_be_overwritten_with_subset_of_itself(spark, warehouse):
    table = warehouse.store(NOTES, notes(spark, a=1, b=2, c=2))
    table.replace(table.read().filter("note = 'c'"))
    assert concat_notes(table.read()) == "c"


def test_failed_write_leaves_table_unchanged(spark, warehouse):
    table = warehouse.store(NOTES, notes(spark, a=1))
    failing_df = notes(spark, y=1).union(
        notes(spark, z=2).withColumn("note", raise_error("note").cast("string"))
    )
    for write in (table.replace, table.append):
        with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
            write(failing_df)
    assert concat_notes(table.read()) == "a"


def test_exposed_tables_reflect_later_loads(spark, warehouse):
    warehouse.expose({NOTES: warehouse.table(NOTES)}, prefix="exposed_")
    assert spark.table("exposed_drafts.notes").isEmpty()
    warehouse.store(NOTES, notes(spark, a=1))
    warehouse.store(NOTES, notes(spark, b=1, c=2))
    assert concat_notes(spark.table("exposed_drafts.notes")) == "bc"


def test_scratch_scope_uses_checkpoint_dir_and_deletes_only_its_own_files(
    spark, tmp_path
):
    (tmp_path / "foreign.parquet").touch()
    with settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}):
        with settings(spark, {"spark.checkpoint.dir": str(tmp_path)}), scratch_scope():
            assert materialize(spark.range(3)).count() == 3
            assert len(list_data_files(tmp_path)) > 1
    assert list_data_files(tmp_path) == {tmp_path / "foreign.parquet"}


def test_only_transient_shuffles_are_cleaned_up_while_plans_are_referenced(spark):
    initial_files = list_shuffle_files(spark)
    unrelated_df = spark.range(10).repartition(2)
    unrelated_df.collect()
    unrelated_files = list_shuffle_files(spark) - initial_files
    df = spark.range(100).repartition(3)
    with transient_shuffles(spark):
        materialized_df = materialize(df)
    assert not find_leaked_shuffle_files(spark, initial_files | unrelated_files)
    assert unrelated_files and unrelated_files <= list_shuffle_files(spark)
    assert sorted(materialized_df.collect()) == sorted(df.collect())


@pytest.mark.parametrize("chosen", [None, "false", "true"])
def test_cleanup_setting_is_restored_when_last_overlapping_context_exits(spark, chosen):
    session = spark.newSession()
    if chosen:
        session.conf.set(SHUFFLE_CLEANUP_KEY, chosen)
    with pytest.raises(ZeroDivisionError), ExitStack() as first_context:
        first_context.enter_context(transient_shuffles(session))
        with transient_shuffles(session):
            first_context.close()
            assert session.conf.get(SHUFFLE_CLEANUP_KEY) == "true"
            raise ZeroDivisionError
    assert session.conf.get(SHUFFLE_CLEANUP_KEY, None) == chosen


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(SimpleNamespace(sparkContext=context, conf={}))


def test_publish_assigns_stable_partitions_and_unique_offsets(spark, topic):
    records = [make_record(transaction_id=f"T{i % 20}") for i in range(60)]
    for _ in range(2):
        topic.publish(encode(make_df(spark, records, **PAYMENT_FIELDS)))
    messages = topic.read(spark).toArrow()
    assert len(set(collect_sorted_rows(messages, "msg_offset"))) == 120
    assert len(set(collect_sorted_rows(messages, "msg_key", "msg_partition"))) == 20
    assert len(set(collect_sorted_rows(messages, "msg_partition"))) == topic.partitions


def test_open_topic_parses_folder_and_kafka_uris():
    assert open_topic("s3a://bucket/topic") == FolderTopic("s3a://bucket/topic")
    kafka = open_topic("kafka://one:9092,two:9092/payments?kafka.security.protocol=SSL")
    common_options = {
        "kafka.bootstrap.servers": "one:9092,two:9092",
        "kafka.security.protocol": "SSL",
    }
    read_options = {
        "subscribe": "payments",
        "startingOffsets": "latest",
        "failOnDataLoss": "false",
    }
    assert (
        kafka.read_options("latest").items() >= (common_options | read_options).items()
    )
    write_options = {"topic": "payments", "kafka.acks": "all"}
    assert kafka.write_options().items() >= (common_options | write_options).items()


def test_kafka_records_convert_to_messages_with_utc_timestamps(spark):
    records_df = spark.sql(
        "select binary('k') key, binary('v') value, 3 partition, 7L offset, "
        "timestamp'2025-07-01 12:00:00Z' timestamp"
    )
    messages_df = from_kafka_records(records_df)
    assert dict(messages_df.dtypes) == MESSAGE_COLUMNS
    assert collect_sorted_rows(messages_df) == [
        (3, 7, datetime(2025, 7, 1, 12), b"k", b"v")
    ]


def test_seal_splits_highly_compressible_partition_across_tasks(spark, warehouse):
    load_date_expr = "timestamp_ntz '2025-02-01 00:00:00' as load_date"
    df = spark.range(1_100_000).selectExpr("string(id % 1000) as note", load_date_expr)
    table = warehouse.store(NOTES, df)
    seal(table, datetime(2025, 3, 1))
    first_notes, second_notes = sorted(
        pq.read_table(file)["note"].to_pylist() for file in table.read().inputFiles()
    )
    assert max(len(first_notes), len(second_notes)) < 1_000_000
    assert first_notes + second_notes == sorted(str(i % 1000) for i in range(1_100_000))
