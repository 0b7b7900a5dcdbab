"""Test broadcast and shuffle volumes of loads, quality checks and corrections on synthetic payments."""

import pytest
from pyspark.sql.functions import broadcast, col, concat, expr, lit

from strongroom.functions.hashing import compact_key, expand_key
from strongroom.ingest.raw import to_raw_rows
from strongroom.marts.anomalies import ANOMALY_TRANSACTIONS, owned_anomalies
from strongroom.marts.build import ANOMALY_INPUTS, build_anomaly_mart
from strongroom.operators.merge import exchange
from strongroom.operators.size import estimated_bytes
from strongroom.plans.refresh import refresh
from strongroom.plans.rollback import diff_vault
from strongroom.quality.checks import NotNull, Report, ForeignKey, Unique
from strongroom.schema import HASH_KEYS
from strongroom.session import run_concurrently
from strongroom.sources.scratch import materialize
from strongroom.vault.load import load_vault, merge
from strongroom.vault.model import HUBS, LINK_TRANSACTION, SAT_TRANSACTION, VAULT_TABLES
from strongroom.vault.relations import build_link_overview
from tests.support import (
    assert_same_rows,
    at,
    make_df,
    md5,
    get_physical_plan,
    make_raw_df,
    make_raw_row,
    collect_sorted_rows,
    count_input_rows,
    settings,
    measure_shuffle_bytes,
)

PAYMENT_COUNT = 10_000


def generate_payments(spark, start=0, after=PAYMENT_COUNT):
    """Return materialized raw rows with unique business keys and the row index as transaction ID."""
    base_df = spark.range(start, after, 1, 2).crossJoin(
        broadcast(make_raw_df(spark, make_raw_row()))
    )
    key_columns = {name: concat(lit(name[0]), "id") for name in HASH_KEYS.values()}
    keyed_df = base_df.withColumns(
        key_columns | {"transaction_id": col("id").cast("string")}
    ).drop("id")
    return materialize(to_raw_rows(keyed_df, col("load_date")))


def test_keys_of_large_update_are_not_broadcast(spark):
    hub_df = materialize(
        spark.range(200_000).selectExpr("md5(string(id % 199000)) as key")
    )
    updated_keys_df = materialize(
        spark.range(20_000).selectExpr("md5(string(id + 990)) as key")
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1m"}):
        report = Report(
            {"hub": hub_df},
            [Unique("unique", "hub", ("key",))],
            {"key": updated_keys_df},
        )
        assert (
            "HashedRelationBroadcastMode(List(input[0, string"
            not in get_physical_plan(report.results)
        )
        assert collect_sorted_rows(report.results, "rows_checked", "failures") == [
            (20_010, 10)
        ]


def test_passing_checks_scan_scope_only_to_filter_large_tables(spark, no_broadcast):
    keys_df = materialize(
        spark.range(PAYMENT_COUNT).selectExpr("md5(string(id)) as key", "id")
    )
    checks = [
        Unique("by_key", "hub", ("key",)),
        Unique("by_both", "hub", ("key", "id")),
    ]

    def count_scans(**options):
        report = Report(
            {"hub": keys_df}, checks, {"key": keys_df.select("key")}, **options
        )
        rows_read = count_input_rows(spark, report.raise_on_failure)
        return rows_read / PAYMENT_COUNT

    # One scan sizes the filter; each check then needs one to build it and one to read the table.
    assert count_scans() == 1 + 2 * len(checks)
    assert count_scans(narrow_above=estimated_bytes(keys_df)) == len(checks)


@pytest.mark.parametrize("narrow_above", [0, 1 << 30], ids=["filtered", "unfiltered"])
def test_null_and_duplicate_keys_fail_only_within_scope(
    spark, no_broadcast, narrow_above
):
    def make_keys_df(*values):
        return make_df(spark, [(value,) for value in values], key="string")

    tables = {
        "hub": make_keys_df("a", "a", "b", "b", None, None),
        "link": make_keys_df("a", "", "", "c", None),
    }
    checks = [
        Unique("unique", "hub", ("key",)),
        NotNull("filled", "hub", ("key",)),
        ForeignKey("resolves", "link", ("key",), "hub"),
    ]
    report = Report(
        tables, checks, {"key": make_keys_df("a", "a", "", None)}, narrow_above
    )
    assert report.failures == {"unique": 1, "filled": 0, "resolves": 2}
    assert Report(tables, checks, {"key": make_keys_df()}, narrow_above).passed


def test_compact_keys_round_trip_without_collisions(spark):
    plain_key, hash_key = "sixteen letters.", md5("a")
    keys = [
        hash_key,
        hash_key.upper(),
        f"{hash_key}\n",
        plain_key,
        f".{plain_key}",
        plain_key.encode().hex(),
        "é" * 8,
    ]
    keys_df = make_df(spark, [(key,) for key in (*keys, "", None)], key="string")
    compact_df = materialize(keys_df.select(compact_key("key")).distinct())
    assert_same_rows(compact_df.select(expand_key("key")), keys_df)


def test_rescan_shuffles_full_rows_only_for_new_or_changed_keys(
    spark, warehouse, no_broadcast
):
    link = warehouse.table(LINK_TRANSACTION)
    existing_df = generate_payments(spark)
    merge(link, existing_df)
    conflicting_df = existing_df.filter("transaction_id = '7'").withColumn(
        "record_source", lit("app")
    )
    rescan_df = materialize(
        generate_payments(spark, after=PAYMENT_COUNT + 5).union(conflicting_df)
    )
    assert (
        measure_shuffle_bytes(spark, lambda: merge(link, rescan_df))
        < 120 * PAYMENT_COUNT
    )
    assert_same_rows(link.read(), LINK_TRANSACTION.derive(rescan_df))


def test_only_link_rows_with_anomalies_are_shuffled(spark, no_broadcast):
    raw_df = generate_payments(spark).withColumn(
        "is_suspicious", expr("transaction_id = '7'")
    )

    def check_anomalies():
        anomalies_df = owned_anomalies(
            LINK_TRANSACTION.sightings(raw_df), SAT_TRANSACTION.sightings(raw_df)
        )
        assert collect_sorted_rows(anomalies_df, "transaction_id") == [("7",)]

    assert measure_shuffle_bytes(spark, check_anomalies) < 5 * PAYMENT_COUNT


def test_anomaly_mart_scans_link_and_satellite_once(spark, warehouse, no_broadcast):
    raw_df = generate_payments(spark).withColumn(
        "is_suspicious", expr("transaction_id = '7'")
    )
    for spec in ANOMALY_INPUTS:
        warehouse.store(
            spec,
            spec.sightings(raw_df.filter("is_suspicious") if spec.recurs else raw_df),
        )
    assert (
        count_input_rows(spark, lambda: build_anomaly_mart(warehouse)) // PAYMENT_COUNT
        <= 2
    )
    assert collect_sorted_rows(warehouse.read(ANOMALY_TRANSACTIONS), "customer_id") == [
        ("c7",)
    ]


def test_anomalies_preserve_nulls_and_duplicates(spark, no_broadcast):
    row_with_nulls = make_raw_row(
        amount=None, status=None, customer_id=None, is_suspicious=True
    )
    null_key_row = make_raw_row(transaction_id=None, amount=6000.0)
    raw_df = make_raw_df(
        spark,
        row_with_nulls,
        row_with_nulls,
        null_key_row,
        make_raw_row(is_suspicious=None),
    )
    details_df = raw_df.withColumnRenamed("transaction_hash_key", "link_hash_key")
    link_df = LINK_TRANSACTION.sightings(make_raw_df(spark, row_with_nulls))
    columns = ("transaction_id", "customer_hash_key", "amount", "anomaly_reason")
    expected_row = ("T1", None, None, "flagged_by_system")
    assert collect_sorted_rows(owned_anomalies(link_df, details_df), *columns) == [
        expected_row,
        expected_row,
    ]
    assert owned_anomalies(link_df, details_df.limit(0)).isEmpty()


def test_correction_and_diff_do_not_shuffle_unchanged_rows(
    spark, warehouse, no_broadcast
):
    link = warehouse.store(
        LINK_TRANSACTION, LINK_TRANSACTION.sightings(generate_payments(spark))
    )
    folders_before = {LINK_TRANSACTION: link.folders()}
    link_df = link.read()
    updated_df = link_df.filter("transaction_id = '2'").withColumn(
        "account_hash_key", lit(None)
    )
    inserted_df = LINK_TRANSACTION.sightings(make_raw_df(spark, make_raw_row()))

    def apply_correction():
        exchange(
            link,
            link_df.filter("transaction_id in ('1', '2')"),
            updated_df.unionByName(inserted_df),
        )
        changes = dict(
            collect_sorted_rows(
                diff_vault(folders_before, warehouse), "hash_key", "change"
            )
        )
        assert changes == {md5("1"): "removed", md5("2"): "changed", md5("T1"): "added"}

    assert measure_shuffle_bytes(spark, apply_correction) < 80 * PAYMENT_COUNT
    assert link.read().count() == PAYMENT_COUNT


def test_newer_versions_are_shuffled_once(spark, warehouse, no_broadcast):
    satellite = warehouse.table(SAT_TRANSACTION)
    existing_df = generate_payments(spark, after=100)
    merge(satellite, existing_df)
    newer_df = generate_payments(spark).withColumn(
        "load_date", expr("load_date + interval 1 day")
    )
    assert (
        measure_shuffle_bytes(spark, lambda: merge(satellite, newer_df))
        < 80 * PAYMENT_COUNT
    )
    assert_same_rows(
        satellite.read(), SAT_TRANSACTION.derive(existing_df.union(newer_df))
    )


def test_hub_refresh_scans_large_batch_once_per_hub_and_once_for_start_date(
    spark, warehouse, no_broadcast
):
    refresh(warehouse, generate_payments(spark, after=100), ["raw", "hubs"])
    batch_df = generate_payments(spark)
    refresh(warehouse, batch_df, ["raw"])
    scans = (
        count_input_rows(spark, lambda: refresh(warehouse, batch_df, ["hubs"]))
        // PAYMENT_COUNT
    )
    # Writing a hub's new rows (nearly the whole batch here) takes two additional scans.
    assert scans <= 1 + len(HUBS) * (1 + 2)
    assert [warehouse.read(hub).count() for hub in HUBS] == [PAYMENT_COUNT] * len(HUBS)


def test_satellite_merge_scans_history_once(spark, warehouse, no_broadcast):
    satellite = warehouse.table(SAT_TRANSACTION)
    existing_df = generate_payments(spark)
    merge(satellite, existing_df)
    newer_df = make_raw_df(
        spark, make_raw_row(at(days=40), transaction_id="7", status="failed")
    )
    assert (
        count_input_rows(spark, lambda: merge(satellite, newer_df)) < 2 * PAYMENT_COUNT
    )
    assert satellite.read().count() == PAYMENT_COUNT + 1


def test_refresh_with_nulls_duplicates_and_empty_batches_matches_full_load(
    spark, warehouse, no_broadcast
):
    nulls = dict.fromkeys(
        ("account_id", "customer_name", "status", "category", "record_source")
    )
    initial = [
        make_raw_row(**nulls),
        make_raw_row(**nulls),
        make_raw_row(),
        make_raw_row(transaction_id=""),
    ]
    newer = [
        make_raw_row(at(days=1), **nulls),
        make_raw_row(at(days=1), transaction_id=None, customer_id=""),
    ]
    rescan = [
        *initial,
        *newer,
        make_raw_row(at(days=-40), **nulls),
        make_raw_row(customer_id=None, amount=1.0),
    ]
    for batch in (initial, [], newer, rescan):
        refresh(
            warehouse,
            make_raw_df(spark, *batch),
            ["raw", "hubs", "links", "satellites"],
        )
    raw_df = make_raw_df(spark, *rescan)
    run_concurrently(
        spark,
        lambda spec: assert_same_rows(warehouse.read(spec), spec.derive(raw_df)),
        VAULT_TABLES,
    )


def test_overview_shuffles_links_once_per_join_key(spark, warehouse):
    load_vault(
        warehouse,
        make_raw_df(
            spark, make_raw_row(), make_raw_row(transaction_id="T2", account_id=None)
        ),
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        overview_df = build_link_overview(warehouse)
        assert get_physical_plan(overview_df).count(") SortMergeJoin") == 4
        assert set(collect_sorted_rows(overview_df)) == {
            (md5("T1"), "T1", "C1", "A1", "Corner Shop", 1, 1),
            (md5("T2"), "T2", "C1", None, "Corner Shop", 1, 1),
        }
