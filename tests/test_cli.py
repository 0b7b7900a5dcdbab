"""End-to-end tests of typical CLI workflows on synthetic records."""

import pyarrow.parquet as pq
import pytest

from strongroom.cli import main
from strongroom.ingest.quarantine import QUARANTINE
from strongroom.marts.spending import SPENDING_BY_CATEGORY
from strongroom.sources.table import Table
from strongroom.streaming.alerts import ANOMALY_ALERTS
from strongroom.streaming.scoring import FRAUD_SCORES
from strongroom.streaming.totals import MERCHANT_TOTALS
from strongroom.vault.model import SAT_CUSTOMER
from tests.support import START, make_record, collect_sorted_rows, write_datasets


@pytest.fixture
def command(spark, warehouse, topic, tmp_path):
    """Return a CLI runner that fills in the values of path options automatically."""
    records = [
        make_record(),
        make_record(),
        make_record(transaction_id="T2", amount=9000.0),
        make_record(amount=None),
    ]
    data_dir = write_datasets(
        tmp_path / "data",
        unsent_transactions=records,
        erasure_requests=[(1, "C1", START)],
    )
    option_paths = {
        "--topic": topic.path,
        "--warehouse": warehouse.root,
        "--data": data_dir,
        "--records": f"{data_dir}/unsent_transactions.parquet",
        "--requests": f"{data_dir}/erasure_requests.parquet",
        "--repairs": f"{data_dir}/message_repairs.parquet",
        "--chargebacks": f"{data_dir}/chargebacks.parquet",
    }
    for name in ("raw", "progress", "quarantine", "model", "output"):
        option_paths[f"--{name}"] = str(tmp_path / name)

    def run(command_line):
        argv = [
            f"{arg}={option_paths[arg]}" if arg in option_paths else arg
            for arg in command_line.split()
        ]
        return main(argv, spark)

    return run


def test_pipeline_from_ingestion_through_marts_to_erasure(
    command, spark, warehouse, tmp_path
):
    command("publish --topic --records")
    assert (
        command(
            "flow --topic --raw --progress --start earliest --quarantine --warehouse"
        )
        == 0
    )
    quarantine_table = Table(spark, str(tmp_path / "quarantine"), QUARANTINE)
    assert collect_sorted_rows(quarantine_table.read(), "reason") == [
        ("missing_amount",)
    ]
    command("expose --raw --warehouse --prefix cli_")
    assert collect_sorted_rows(
        spark.table("cli_gold.spending_by_category"), "total_amount"
    ) == [(9010.0,)]

    command("clean --raw")
    assert spark.table("cli_raw.raw_transactions").count() == 2
    command("erase --raw --warehouse --requests")
    assert collect_sorted_rows(warehouse.read(SAT_CUSTOMER), "customer_name") == [
        (None,)
    ]

    command(f"repair {quarantine_table.path} --repairs --raw")
    command("seal --raw")
    command(f"expire {tmp_path / 'archive'} 2999-01-01 --raw --warehouse")
    command("obsolete --raw --warehouse --grace 0")
    command(
        "sql from`cli_raw`.raw_transactions --raw --warehouse --prefix cli_ --output"
    )
    assert len(pq.read_table(tmp_path / "output")) == 0
    assert spark.table("cli_vault.link_transaction").count() == 2


def test_check_exit_code_reflects_test_results(command, warehouse, capsys):
    command("backfill --raw --records")
    assert command("audit --raw") == 0
    command("refresh --raw --warehouse --layers raw links")
    assert warehouse.read(SPENDING_BY_CATEGORY).isEmpty()
    assert command("check --warehouse --tables link_transaction") == 1
    assert "2 rows fail" in capsys.readouterr().out
    command("follow --raw --warehouse --once")
    assert command("check --warehouse --tables link_transaction") == 0


def test_streaming_commands_consume_topic(command, warehouse):
    command("publish --topic --records")
    command("backfill --raw --records")
    command("watch merchant-totals --topic --warehouse --once")
    assert collect_sorted_rows(
        warehouse.read(MERCHANT_TOTALS), "transaction_count"
    ) == [(2,)]
    command("alert --topic --warehouse --once")
    assert collect_sorted_rows(
        warehouse.batch_table(ANOMALY_ALERTS).read(), "transaction_id"
    ) == [("T2",)]
    command("train --raw --chargebacks --model")
    command("score --topic --raw --warehouse --model --once")
    assert warehouse.batch_table(FRAUD_SCORES).read().count() == 3


def test_lists_and_runs_job(command, tmp_path, capsys):
    command("jobs")
    assert "hash_keys_null_safe" in capsys.readouterr().out
    command("run hash_keys_null_safe --data --output")
    assert len(pq.read_table(tmp_path / "output")) == 4
