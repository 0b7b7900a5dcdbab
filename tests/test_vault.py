import pytest
from pyspark.sql.functions import expr

from strongroom.ingest.raw import read_raw
from strongroom.session import run_concurrently
from strongroom.sources.warehouse import Warehouse
from strongroom.vault.load import compact, load_tables, merge
from strongroom.vault.model import (
    HUB_ACCOUNT,
    HUB_MERCHANT,
    LINK_TRANSACTION,
    SAT_CUSTOMER,
    SAT_TRANSACTION,
    VAULT_TABLES,
)
from tests.support import (
    assert_same_rows,
    at,
    list_data_files,
    md5,
    get_physical_plan,
    make_raw_df,
    make_raw_row,
    collect_sorted_rows,
    count_shuffles,
)


def test_hub_takes_all_attributes_from_earliest_row(spark):
    raw_df = make_raw_df(
        spark,
        make_raw_row(at(seconds=1), merchant_name="A", category="a"),
        make_raw_row(merchant_name="B", category=None),
        make_raw_row(merchant_name="C", category="c"),
    )
    assert collect_sorted_rows(
        HUB_MERCHANT.derive(raw_df), "merchant_name", "category"
    ) == [("B", None)]


def test_null_account_id_produces_link_but_no_hub_row(spark):
    raw_df = make_raw_df(
        spark,
        make_raw_row(account_id=None),
        make_raw_row(transaction_id="T2", account_id=""),
    )
    assert collect_sorted_rows(HUB_ACCOUNT.derive(raw_df), "account_id") == [("",)]
    assert collect_sorted_rows(LINK_TRANSACTION.derive(raw_df), "account_hash_key") == [
        (md5(""),),
        (None,),
    ]


def test_satellite_deduplicates_recurring_hashdiff(spark):
    statuses = ["pending", "failed", "pending"]
    raw_df = make_raw_df(
        spark,
        *(make_raw_row(at(days=n), status=status) for n, status in enumerate(statuses)),
    )
    assert sorted(
        collect_sorted_rows(SAT_TRANSACTION.derive(raw_df), "load_date", "hashdiff")
    ) == [
        (at(), md5("10.00EURpendingdiningfalse")),
        (at(days=1), md5("10.00EURfaileddiningfalse")),
    ]


def test_version_losing_load_date_tie_is_hidden_until_winner_is_backdated(
    spark, warehouse
):
    winner, loser = sorted("AB", key=lambda name: md5(f"{name}ann@mail.exampleNL"))
    table = warehouse.table(SAT_CUSTOMER)

    def merge_and_read(*rows):
        merge(table, make_raw_df(spark, *rows))
        return dict(collect_sorted_rows(table.read(), "customer_name", "load_date"))

    assert merge_and_read(
        make_raw_row(customer_name=winner), make_raw_row(customer_name=loser)
    ) == {winner: at()}
    assert merge_and_read(make_raw_row(at(days=1), customer_name=loser)) == {
        winner: at()
    }
    backfill_date = at(days=-40)
    assert merge_and_read(make_raw_row(backfill_date, customer_name=winner)) == {
        winner: backfill_date,
        loser: at(),
    }


@pytest.mark.parametrize(
    ("session", "batch"),
    [
        ("spark", "least(month(load_date) div 3, 2)"),
        ("spark_at_scale", "pmod(hash(event_timestamp, amount, status), 3)"),
    ],
    ids=["in date order", "in any order"],
)
def test_incremental_loads_match_full_load(
    request, data_dirs, tmp_path, session, batch
):
    spark = request.getfixturevalue(session)
    raw_df = read_raw(spark, data_dirs["hostile"])
    warehouse = Warehouse(spark, str(tmp_path))
    for batch_number in range(3):
        load_tables(warehouse, VAULT_TABLES, raw_df.filter(expr(batch) == batch_number))
    run_concurrently(
        spark,
        lambda spec: assert_same_rows(warehouse.read(spec), spec.derive(raw_df)),
        VAULT_TABLES,
    )

    files_before = list_data_files(tmp_path)
    load_tables(warehouse, VAULT_TABLES, raw_df)
    assert list_data_files(tmp_path) == files_before


def test_merging_latest_rows_is_append_only(spark, warehouse):
    link = warehouse.table(LINK_TRANSACTION)
    merge(link, make_raw_df(spark, make_raw_row()))
    files_before = list_data_files(link.path)
    older_row = make_raw_row(at(days=-1), transaction_id="T0")
    newer_rows = [
        make_raw_row(at(hours=1), merchant_id="M2"),
        make_raw_row(at(hours=1), transaction_id="T2"),
    ]
    merge(link, make_raw_df(spark, older_row, *newer_rows), since=at())
    assert files_before < list_data_files(link.path)
    assert dict(collect_sorted_rows(link.read(), "transaction_id", "load_date")) == {
        "T1": at(),
        "T2": at(hours=1),
    }


def test_compaction_is_idempotent(spark, warehouse):
    duplicates_df = make_raw_df(
        spark, make_raw_row(), make_raw_row(), make_raw_row(at(days=40))
    )
    link = warehouse.store(LINK_TRANSACTION, LINK_TRANSACTION.sightings(duplicates_df))
    assert collect_sorted_rows(compact(link), "load_date", "rows_removed") == [
        (at(), 2)
    ]
    assert collect_sorted_rows(compact(link), "load_date", "rows_removed") == [
        (at(), 0)
    ]


@pytest.mark.parametrize(
    "spec", [LINK_TRANSACTION, SAT_TRANSACTION], ids=lambda spec: spec.name
)
def test_initial_load_of_largest_tables_prunes_columns_and_shuffles_once(
    spark_at_scale, data_dirs, spec
):
    df = spec.first_load(read_raw(spark_at_scale, data_dirs["small"]))
    assert count_shuffles(df) == 1
    assert "customer_name" not in get_physical_plan(df)
