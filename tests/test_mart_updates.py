"""Test that incremental anomaly mart updates write only changed data and match a full rebuild."""

import pytest

from strongroom.marts.anomalies import ANOMALY_TRANSACTIONS
from strongroom.marts.extracts import update_marts
from strongroom.sources.warehouse import Warehouse
from strongroom.vault.load import load_tables
from strongroom.vault.model import VAULT_TABLES
from tests.support import at, make_raw_df, make_raw_row, collect_sorted_rows


def make_anomaly_row(day, transaction_id, customer_id, customer_name):
    customer_fields = {"customer_id": customer_id, "customer_name": customer_name}
    return make_raw_row(
        at(days=day), transaction_id=transaction_id, amount=6000.0, **customer_fields
    )


def merge_raw_rows(warehouse, *rows):
    raw_df = make_raw_df(warehouse.spark, *rows)
    load_tables(warehouse, VAULT_TABLES, raw_df)
    return raw_df


def get_customer_names(mart):
    return collect_sorted_rows(mart.read(), "transaction_id", "customer_name")


@pytest.mark.parametrize("session", ["spark", "spark_at_scale"])
def test_rewrites_only_partitions_with_deleted_rows(request, session, tmp_path):
    warehouse = Warehouse(request.getfixturevalue(session), str(tmp_path))
    mart = warehouse.table(ANOMALY_TRANSACTIONS)
    initial_rows = (
        make_anomaly_row(0, "T1", "C1", "Ann"),
        make_anomaly_row(40, "T2", "C2", "Bo"),
    )
    update_marts(warehouse, merge_raw_rows(warehouse, *initial_rows))
    march_folder, april_folder = mart.folders()

    update_marts(
        warehouse, merge_raw_rows(warehouse, make_anomaly_row(70, "T3", "C1", "Anna"))
    )
    renamed_rows = [("T1", "Ann"), ("T1", "Anna"), ("T3", "Ann"), ("T3", "Anna")]
    assert get_customer_names(mart) == sorted([*renamed_rows, ("T2", "Bo")])
    assert {march_folder, april_folder} < set(mart.folders())

    # A backdated row reassigns T2 to another customer.
    folders_before = set(mart.folders())
    update_marts(
        warehouse, merge_raw_rows(warehouse, make_anomaly_row(35, "T2", "C3", "Cy"))
    )
    assert get_customer_names(mart) == sorted([*renamed_rows, ("T2", "Cy")])
    assert folders_before - set(mart.folders()) == {april_folder}
