"""Command-line interface. Each command is a thin library wrapper for a scheduler to run."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from strongroom.analytics.payments import get_latest_payments
from strongroom.catalog import discover_jobs
from strongroom.ingest import raw as raw_table
from strongroom.ingest.messages import encode
from strongroom.ingest.quarantine import QUARANTINE, replay
from strongroom.learning.fraud import FraudModel, to_observations, with_payer_history
from strongroom.operators import consolidate
from strongroom.plans import refresh as runs
from strongroom.plans import retention, rollback
from strongroom.plans.erasure import erase_customers
from strongroom.plans.refresh import LAYERS
from strongroom.quality.checks import Report
from strongroom.quality.suites import check_raw, check_warehouse
from strongroom.schema import to_ddl
from strongroom.session import build_session
from strongroom.sources.datasets import DATASETS
from strongroom.sources.table import BatchTable, Table
from strongroom.sources.topic import open_topic
from strongroom.sources.versions import GRACE
from strongroom.sources.warehouse import Warehouse
from strongroom.streaming import (
    alerts,
    dedup,
    pending,
    scoring,
    sessions,
    totals,
    windows,
)
from strongroom.streaming.ingest import start_ingest
from strongroom.streaming.lifecycle import DEFAULT_INTERVAL
from strongroom.streaming.vault import start_vault_load

Options = argparse.Namespace

STREAM_STARTERS = {
    "dedup": dedup.start_dedup,
    "category-windows": windows.start_category_windows,
    "untimely": windows.start_untimely_log,
    "velocity": alerts.start_velocity_alerts,
    "sessions": sessions.start_sessions,
    "pending": pending.start_pending_watch,
    "merchant-totals": totals.start_merchant_totals,
}

OPTIONS = {
    "--topic": {
        "required": True,
        "type": open_topic,
        "help": "kafka://host:port/name or a folder",
    },
    "--raw": {"required": True, "help": "location of the raw table"},
    "--warehouse": {"required": True, "help": "root folder of the warehouse"},
    "--progress": {
        "required": True,
        "help": "folder in which the stream saves its position",
    },
    "--records": {"required": True, "help": "Parquet files of payment records"},
    "--requests": {"required": True, "help": "Parquet files of erasure requests"},
    "--chargebacks": {"required": True, "help": "Parquet files of chargebacks"},
    "--repairs": {"required": True, "help": "Parquet files of repaired messages"},
    "--model": {"required": True, "help": "location of the fraud model"},
    "--data": {
        "required": True,
        "help": "folder with one <table>.parquet per input table",
    },
    "--output": {
        "help": "new location for the result; without it, the first rows are shown"
    },
    "--quarantine": {"help": "location of a table for rejected messages"},
    "--archive": {
        "help": "location of the table of expired raw months, if there is one"
    },
    "--grace": {
        "type": float,
        "default": GRACE.seconds,
        "help": "seconds that a read may take",
    },
    "--start": {
        "choices": ["latest", "earliest"],
        "default": "latest",
        "help": "at a first start",
    },
    "--every": {
        "type": float,
        "default": DEFAULT_INTERVAL.seconds,
        "help": "seconds per batch",
    },
    "--once": {"action": "store_true", "help": "catch up and stop"},
    "--layers": {
        "nargs": "+",
        "choices": LAYERS,
        "default": LAYERS,
        "help": "default: all",
    },
    "--since": {
        "type": datetime.fromisoformat,
        "help": "only rows loaded from this UTC time on",
    },
    "--tables": {"nargs": "+", "help": "default: all"},
    "--prefix": {
        "default": "",
        "help": "put before the database names raw, vault and gold",
    },
    "query": {"help": "SQL over the namespaces raw, vault and gold"},
    "quarantine": {"help": "location of the table of rejected messages"},
    "archive": {"help": "location of the table of expired raw months"},
    "source": {"help": "the record_source of the faulty rows"},
    "since": {"type": datetime.fromisoformat, "help": "first UTC load time"},
    "until": {
        "type": datetime.fromisoformat,
        "help": "UTC load time that is no longer included",
    },
    "watcher": {"choices": STREAM_STARTERS},
    "job": {
        "choices": discover_jobs(),
        "metavar": "job",
        "help": "one of those that `jobs` lists",
    },
}


def _get_trigger_interval(options: Options) -> timedelta | None:
    return None if options.once else timedelta(seconds=options.every)


def _open_raw_table(spark: SparkSession, options: Options) -> BatchTable:
    return BatchTable(spark, options.raw, raw_table.RAW)


def _read_dataset(spark: SparkSession, dataset: str, path: str) -> DataFrame:
    return spark.read.schema(to_ddl(DATASETS[dataset])).parquet(path)


def _read_payments_with_history(spark: SparkSession, options: Options) -> DataFrame:
    return with_payer_history(
        to_observations(get_latest_payments(raw_table.read_raw_at(spark, options.raw)))
    )


def _write_or_show(result: DataFrame, options: Options) -> None:
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show()


def _get_exit_code(report: Report) -> int:
    for name, failures in report.failures.items():
        print(name.ljust(50), f"{failures} rows fail" if failures else "passed")
    return 0 if report.passed else 1


def publish(spark: SparkSession, options: Options) -> None:
    """Publish payment records to the topic."""
    options.topic.publish(
        encode(_read_dataset(spark, "unsent_transactions", options.records))
    )


def ingest(spark: SparkSession, options: Options) -> None:
    """Ingest valid messages from the topic into the raw table."""
    start_ingest(
        options.topic,
        _open_raw_table(spark, options),
        options.progress,
        options.start,
        every=_get_trigger_interval(options),
        rejects=(
            Table(spark, options.quarantine, QUARANTINE) if options.quarantine else None
        ),
    ).awaitTermination()


def backfill(spark: SparkSession, options: Options) -> None:
    """Backfill payment records that are missing from the raw table."""
    records = _read_dataset(spark, "unsent_transactions", options.records)
    raw_table.backfill(
        _open_raw_table(spark, options), records, raw_table.current_load_date()
    )


def refresh(spark: SparkSession, options: Options) -> None:
    """Refresh all or selected warehouse layers, optionally from a given load time onward."""
    warehouse = Warehouse(spark, options.warehouse)
    runs.refresh_from(warehouse, options.raw, options.layers, options.since)


def update(spark: SparkSession, options: Options) -> None:
    """Incrementally load new raw batches into all layers, then compact small batches."""
    runs.catch_up(Warehouse(spark, options.warehouse), _open_raw_table(spark, options))
    consolidate.compact_small_folders(_open_raw_table(spark, options))


def flow(spark: SparkSession, options: Options) -> None:
    """Ingest all available messages from the topic, then update the warehouse."""
    ingest(spark, Options(**vars(options), once=True))
    update(spark, options)


def check(spark: SparkSession, options: Options) -> int:
    """Run data quality checks on the warehouse; exit with 1 if any fail."""
    return _get_exit_code(
        check_warehouse(Warehouse(spark, options.warehouse), options.tables)
    )


def audit(spark: SparkSession, options: Options) -> int:
    """Run data quality checks on all or recently loaded raw rows; exit with 1 if any fail."""
    return _get_exit_code(
        check_raw(raw_table.read_raw_at(spark, options.raw, options.since))
    )


def expose(spark: SparkSession, options: Options) -> None:
    """Register the warehouse tables in the session catalog for SQL users."""
    runs.expose(
        Warehouse(spark, options.warehouse),
        _open_raw_table(spark, options),
        options.prefix,
    )


def sql(spark: SparkSession, options: Options) -> None:
    """Run a SQL query against the raw table, the vault and the marts."""
    expose(spark, options)
    _write_or_show(spark.sql(options.query), options)


def repair(spark: SparkSession, options: Options) -> None:
    """Replay quarantined messages that have a valid repair and mark them as resolved."""
    quarantine_table = Table(spark, options.quarantine, QUARANTINE)
    repairs = _read_dataset(spark, "message_repairs", options.repairs)
    replay(
        quarantine_table,
        repairs,
        _open_raw_table(spark, options),
        raw_table.current_load_date(),
    )


def seal(spark: SparkSession, options: Options) -> None:
    """Compact each completed month of the raw table into a few large, sorted files."""
    consolidate.seal(_open_raw_table(spark, options), raw_table.current_load_date())


def expire(spark: SparkSession, options: Options) -> None:
    """Archive fully loaded months of raw data that ended by the cutoff time."""
    warehouse = Warehouse(spark, options.warehouse)
    archive = BatchTable(spark, options.archive, raw_table.RAW)
    retention.archive_expired_months(
        warehouse, _open_raw_table(spark, options), archive, options.until
    )


def withdraw(spark: SparkSession, options: Options) -> None:
    """Roll back a source's rows in a load time range from the raw table, vault and marts."""
    warehouse = Warehouse(spark, options.warehouse)
    rollback.roll_back_source(
        warehouse,
        _open_raw_table(spark, options),
        options.source,
        options.since,
        options.until,
    )


def obsolete(spark: SparkSession, options: Options) -> None:
    """List superseded and orphaned paths that readers no longer need."""
    grace_period = timedelta(seconds=options.grace)
    warehouse_paths = Warehouse(spark, options.warehouse).tidy(grace_period)
    for path in sorted(
        {*_open_raw_table(spark, options).versions.tidy(grace_period), *warehouse_paths}
    ):
        print(path)


def clean(spark: SparkSession, options: Options) -> None:
    """Remove duplicates caused by retries from the raw table."""
    raw_table.deduplicate_raw(_open_raw_table(spark, options))


def erase(spark: SparkSession, options: Options) -> None:
    """Erase customers' personal data and list the superseded paths that must also be deleted."""
    requests = _read_dataset(spark, "erasure_requests", options.requests)
    archive = (
        BatchTable(spark, options.archive, raw_table.RAW) if options.archive else None
    )
    warehouse = Warehouse(spark, options.warehouse)
    for path in erase_customers(
        _open_raw_table(spark, options), warehouse, requests, archive
    ):
        print(path)


def follow(spark: SparkSession, options: Options) -> None:
    """Load the vault continuously from the raw table."""
    warehouse = Warehouse(spark, options.warehouse)
    start_vault_load(
        _open_raw_table(spark, options), warehouse, _get_trigger_interval(options)
    ).awaitTermination()


def watch(spark: SparkSession, options: Options) -> None:
    """Run a streaming query that updates one of the live tables from the topic."""
    warehouse = Warehouse(spark, options.warehouse)
    STREAM_STARTERS[options.watcher](
        options.topic, warehouse, _get_trigger_interval(options)
    ).awaitTermination()


def alert(spark: SparkSession, options: Options) -> None:
    """Raise anomaly alerts from the topic, using customer data from the vault."""
    warehouse = Warehouse(spark, options.warehouse)
    alerts.start_anomaly_alerts(
        options.topic, warehouse, _get_trigger_interval(options)
    ).awaitTermination()


def train(spark: SparkSession, options: Options) -> None:
    """Train a fraud model and save it."""
    chargebacks = _read_dataset(spark, "chargebacks", options.chargebacks)
    model = FraudModel.train(
        _read_payments_with_history(spark, options), chargebacks, until=None
    )
    model.save(options.model)


def score(spark: SparkSession, options: Options) -> None:
    """Score the topic's messages with a saved fraud model."""
    warehouse = Warehouse(spark, options.warehouse)
    if not scoring.is_seeded(warehouse):
        scoring.seed_history(warehouse, _read_payments_with_history(spark, options))
    model = FraudModel.load(spark, options.model)
    query = scoring.start_fraud_scoring(
        options.topic, warehouse, model, _get_trigger_interval(options)
    )
    query.awaitTermination()


def run(spark: SparkSession, options: Options) -> None:
    """Run a job on the tables in a data folder."""
    _write_or_show(discover_jobs()[options.job](spark, options.data), options)


COMMANDS: dict[Callable[[SparkSession, Options], int | None], str] = {
    publish: "--topic --records",
    ingest: "--topic --raw --progress --start --quarantine --every --once",
    backfill: "--raw --records",
    refresh: "--raw --warehouse --layers --since",
    update: "--raw --warehouse",
    flow: "--topic --raw --progress --start --quarantine --warehouse",
    check: "--warehouse --tables",
    audit: "--raw --since",
    expose: "--raw --warehouse --prefix",
    sql: "query --raw --warehouse --prefix --output",
    repair: "quarantine --repairs --raw",
    seal: "--raw",
    expire: "archive until --raw --warehouse",
    withdraw: "source since until --raw --warehouse",
    obsolete: "--raw --warehouse --grace",
    clean: "--raw",
    erase: "--raw --warehouse --requests --archive",
    follow: "--raw --warehouse --every --once",
    watch: "watcher --topic --warehouse --every --once",
    alert: "--topic --warehouse --every --once",
    train: "--raw --chargebacks --model",
    score: "--topic --raw --warehouse --model --every --once",
    run: "job --data --output",
}


def _get_doc_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with a subparser for each command."""
    parser = argparse.ArgumentParser(prog="strongroom")
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command, option_names in COMMANDS.items():
        summary = _get_doc_summary(command)
        subparser = subparsers.add_parser(
            command.__name__, help=summary, description=summary
        )
        subparser.set_defaults(command=command)
        for name in option_names.split():
            subparser.add_argument(name, **OPTIONS[name])
    subparsers.add_parser("jobs", help="List the jobs that `run` takes.").set_defaults(
        command=None
    )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command and return its exit code."""
    options = build_parser().parse_args(argv)
    if options.command is None:
        for name, job in discover_jobs().items():
            print(f"{name:30}{_get_doc_summary(job)}")
        return 0
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("strongroom").setLevel(logging.INFO)
    spark = spark or build_session(f"strongroom {options.command.__name__}")
    return options.command(spark, options) or 0
