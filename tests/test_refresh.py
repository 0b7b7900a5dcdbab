"""End-to-end tests across all layers: refresh, incremental loads, data quality checks and erasure."""

import logging

import pyarrow.parquet as pq
import pytest

from strongroom.ingest.raw import RAW
from strongroom.marts.anomalies import ANOMALY_TRANSACTIONS
from strongroom.marts.build import MARTS
from strongroom.marts.extracts import MERCHANT_SUBTOTALS
from strongroom.marts.spending import TOP_MERCHANTS
from strongroom.operators import bloom, joins
from strongroom.plans import refresh as plan
from strongroom.plans.erasure import erase_customers
from strongroom.plans.retention import archive_expired_months
from strongroom.plans.rollback import roll_back_source
from strongroom.quality.checks import DataTestError
from strongroom.quality.suites import check_warehouse
from strongroom.sources.warehouse import Warehouse
from strongroom.streaming.windows import start_untimely_log
from strongroom.vault.model import (
    HUB_CUSTOMER,
    LINK_TRANSACTION,
    SAT_CUSTOMER,
    VAULT_TABLES,
)
from tests.support import (
    assert_same_rows,
    at,
    list_data_files,
    make_df,
    make_message,
    make_raw_df,
    make_raw_row,
    collect_sorted_rows,
    publish_messages,
)


def make_large_transaction(day, transaction_id, **overrides):
    return make_raw_row(
        at(days=day), transaction_id=transaction_id, amount=6000.0, **overrides
    )


def get_merchant_transaction_counts(warehouse):
    return dict(
        collect_sorted_rows(
            warehouse.read(TOP_MERCHANTS), "merchant_id", "transaction_count"
        )
    )


def test_refresh_runs_only_selected_layers_in_dependency_order(
    spark, warehouse, caplog
):
    with caplog.at_level(logging.INFO, plan.log.name):
        plan.refresh(warehouse, make_raw_df(spark, make_raw_row()), ["links", "raw"])
    assert [record.args[0] for record in caplog.records] == ["raw", "links"]
    assert warehouse.read(LINK_TRANSACTION).count() == 1
    assert warehouse.read(HUB_CUSTOMER).isEmpty()


def test_rejects_unknown_layers_and_tables(spark, warehouse):
    with pytest.raises(ValueError, match="silver"):
        plan.refresh(warehouse, make_raw_df(spark), ["raw", "silver"])
    with pytest.raises(ValueError, match="hub_nobody"):
        check_warehouse(warehouse, ["hub_nobody"])
    assert not list_data_files(warehouse.root)


def test_refresh_raises_and_reports_every_failed_check(spark, warehouse):
    orphan_row = make_raw_row(account_id=None)
    links_df = LINK_TRANSACTION.sightings(make_raw_df(spark, orphan_row, orphan_row))
    warehouse.store(LINK_TRANSACTION, links_df)
    with pytest.raises(DataTestError) as exc_info:
        plan.refresh(warehouse, make_raw_df(spark), ["tests"])
    assert set(str(exc_info.value).partition(": ")[2].split(", ")) == {
        "link_transaction_key_unique (1 rows)",
        "link_transaction_in_hub_customer (2 rows)",
        "link_transaction_in_hub_merchant (2 rows)",
    }

    same_merchant_df = make_raw_df(
        spark, make_raw_row(transaction_id="T2", customer_id="C2")
    )
    failures = check_warehouse(
        warehouse, ["link_transaction"], same_merchant_df
    ).failures
    assert [name for name in failures if failures[name]] == [
        "link_transaction_in_hub_merchant"
    ]


def test_incremental_checks_cover_only_updated_keys_at_any_batch_size(
    spark, warehouse, no_broadcast, monkeypatch
):
    # Saturate the Bloom filter so that every key passes it.
    monkeypatch.setattr(joins, "MAX_FILTER_BYTES", bloom.BYTES_PER_BLOCK)
    hub_df = HUB_CUSTOMER.sightings(
        make_raw_df(spark, make_raw_row(customer_id="doubled"))
    )
    warehouse.store(HUB_CUSTOMER, hub_df.union(hub_df))
    update_df = make_raw_df(
        spark, *(make_raw_row(customer_id=f"C{i}") for i in range(800))
    )
    assert check_warehouse(warehouse, ["hub_customer"], update_df).passed
    assert not check_warehouse(warehouse, ["hub_customer"]).passed


def test_incremental_catch_up_matches_full_refresh(
    spark, warehouse, tmp_path, monkeypatch
):
    raw_table = warehouse.batch_table(RAW)

    def land_and_catch_up(batch_id, *rows):
        raw_table.land(make_raw_df(spark, *rows), batch_id)
        plan.catch_up(warehouse, raw_table)

    land_and_catch_up(
        "feed-1", make_large_transaction(0, "T1"), make_large_transaction(1, "T2")
    )
    finalized_df = warehouse.read(MERCHANT_SUBTOTALS).filter(
        "settled_until is not null"
    )
    assert collect_sorted_rows(finalized_df, "transaction_count") == [(1,)]

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(plan, "update_marts", lambda *_: 1 / 0)
        land_and_catch_up(
            "feed-2",
            make_large_transaction(2, "T1", status="failed", customer_name="Ann Other"),
        )
    assert get_merchant_transaction_counts(warehouse) == {"M1": 2}

    land_and_catch_up("feed-3", make_large_transaction(3, "T3"))
    assert warehouse.read(plan.STAGING).count() == 2
    assert get_merchant_transaction_counts(warehouse) == {"M1": 4}

    # A backdated row reassigns both finalized versions of T1 to another merchant and customer.
    land_and_catch_up(
        "backfill",
        make_large_transaction(-40, "T1", merchant_id="M2", customer_id="C2"),
    )
    assert get_merchant_transaction_counts(warehouse) == {"M1": 2, "M2": 2}

    files_before = list_data_files(warehouse.root)
    plan.catch_up(warehouse, raw_table)
    assert list_data_files(warehouse.root) == files_before

    rebuilt_warehouse = Warehouse(spark, str(tmp_path / "at-once"))
    plan.refresh_from(rebuilt_warehouse, raw_table.path)
    for spec in (*VAULT_TABLES, *MARTS):
        assert_same_rows(warehouse.read(spec), rebuilt_warehouse.read(spec))


def test_catch_up_includes_manually_loaded_rows(spark, warehouse):
    raw_table = warehouse.batch_table(RAW)
    raw_table.land(
        make_raw_df(
            spark, make_large_transaction(5, "T1"), make_large_transaction(6, "T2")
        ),
        "feed-1",
    )
    plan.catch_up(warehouse, raw_table)
    plan.refresh(
        warehouse,
        make_raw_df(spark, make_large_transaction(0, "T0")),
        ["raw", "links", "satellites"],
    )
    raw_table.land(make_raw_df(spark, make_large_transaction(7, "T3")), "feed-2")
    plan.catch_up(warehouse, raw_table)
    assert get_merchant_transaction_counts(warehouse) == {"M1": 4}
    assert warehouse.read(ANOMALY_TRANSACTIONS).count() == 4


def test_erasure_removes_pii_from_all_data_files(spark, warehouse, topic):
    pii = {"customer_name": "Priya Private", "customer_email": "private@mail.example"}
    raw_table = warehouse.batch_table(RAW)
    pii_rows = [
        make_large_transaction(0, "T1", **pii),
        make_large_transaction(40, "T2", customer_id=" c1", **pii),
    ]
    raw_table.append(
        make_raw_df(
            spark, *pii_rows, make_large_transaction(80, "T3", customer_id="C2")
        )
    )
    plan.catch_up(warehouse, raw_table)
    publish_messages(topic, make_message(1, event_timestamp=None, **pii))
    start_untimely_log(topic, warehouse, every=None).awaitTermination()
    requests_df = make_df(spark, [("c1 ",), (None,), ("nobody",)], customer_id="string")

    erase_customers(raw_table, warehouse, requests_df)
    files = list_data_files(warehouse.root)
    assert not [
        file for file in files if "rivate" in str(pq.read_table(file).to_pylist())
    ]
    assert_same_rows(
        warehouse.read(SAT_CUSTOMER), SAT_CUSTOMER.derive(raw_table.read())
    )
    names = collect_sorted_rows(
        warehouse.read(ANOMALY_TRANSACTIONS), "transaction_id", "customer_name"
    )
    assert names == [("T1", None), ("T2", None), ("T3", "Ann Example")]

    raw_files = list_data_files(raw_table.path)
    erase_customers(raw_table, warehouse, requests_df)
    assert list_data_files(raw_table.path) == raw_files
