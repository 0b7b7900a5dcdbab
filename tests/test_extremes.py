"""Test reports and models on synthetic payments with huge amounts, old dates or high cardinality."""

import random
from datetime import timedelta
from functools import partial

import pytest
from pyspark.sql.functions import expr

from strongroom.analytics import affinity
from strongroom.analytics.payments import get_latest_payments
from strongroom.catalog import discover_jobs
from strongroom.definitions import load_sql_definition
from strongroom.ingest.raw import read_raw
from strongroom.learning.forecast import WEEKLY_DECAY, forecast_volumes
from strongroom.learning.fraud import FraudModel, to_observations, with_payer_history
from strongroom.learning.segments import segment_customers
from strongroom.session import run_concurrently
from strongroom.sources.datasets import DATASETS
from strongroom.sources.scratch import scratch_path
from strongroom.sources.topic import FolderTopic
from strongroom.sources.warehouse import Warehouse
from strongroom.streaming import scoring
from tests.support import (
    START,
    assert_same_rows,
    at,
    make_df,
    make_message,
    payments,
    make_raw_df,
    make_raw_row,
    collect_sorted_rows,
    run_sql,
    publish_messages,
    write_datasets,
)


def test_amount_overflow_nulls_only_affected_metrics(spark, tmp_path):
    normal_payments = [
        {"load_date": at(days=40 * i), "amount": float(i)} for i in range(1, 9)
    ]
    oversized_payment = {
        "load_date": at(days=39),
        "amount": 1e18,
        "merchant_id": "M2",
        "category": "x",
    }
    data_dir = write_datasets(
        tmp_path, raw_transactions=payments(*normal_payments, oversized_payment)
    )
    cases_by_job = {
        "payment_velocity": ("transaction_id", "amount_30d", "T0"),
        "customer_amount_outliers": ("transaction_id", "amount", "T8"),
        "merchant_daily_settlement": ("merchant_id", "balance", "M2"),
        "category_spend_restatement": ("category", "final_amount", "x"),
        "top_merchants_per_category": ("merchant_id", "total_amount", "M2"),
        "customer_value_scores": ("customer_id", "total_amount", "C1"),
    }
    jobs = discover_jobs()
    jobs["category_spend_restatement"] = partial(
        jobs["category_spend_restatement"], close=at(days=99)
    )

    def check_null_metrics(job):
        key_column, metric_column, affected_key = cases_by_job[job]
        rows = collect_sorted_rows(
            jobs[job](spark, data_dir), key_column, metric_column
        )
        assert [key for key, value in rows if value is None] == [affected_key], job

    run_concurrently(spark, check_null_metrics, cases_by_job)


def test_forecast_decays_old_weeks_without_cutoff(spark):
    old_payments = (
        {"load_date": at(weeks=-weeks), "category": str(weeks)}
        for weeks in (26, 27, 60)
    )
    payments_df = get_latest_payments(make_raw_df(spark, *payments(*old_payments)))
    weekly_df = (
        forecast_volumes(payments_df, START.date(), 7)
        .groupBy("category")
        .sum("forecast_count")
    )
    forecast = dict(collect_sorted_rows(weekly_df))
    assert forecast["27"] / forecast["26"] == pytest.approx(WEEKLY_DECAY)
    assert forecast["60"] / forecast["26"] == pytest.approx(WEEKLY_DECAY**34)


def test_segmentation_handles_high_cardinality_categories(spark):
    payments_df = spark.range(200_000).selectExpr(
        "string(id % 2000) as customer_id",
        "'completed' as status",
        "if(id < 100000, concat('rare', id), concat('common', id % 5)) as category",
    )
    segments = segment_customers(payments_df, 5).toArrow()
    assert (
        len(segments) == 2000
        and len(set(collect_sorted_rows(segments, "segment"))) == 5
    )


def test_affinity_prunes_candidate_pairs_for_customers_with_many_merchants(
    spark, tmp_path, monkeypatch
):
    rng, candidate_dfs = random.Random(0), []
    visits = [(c, m) for c in range(20) for m in range(400) if rng.random() < 0.5]
    rows = payments(
        *({"customer_id": f"C{c}", "merchant_id": f"M{m}"} for c, m in visits)
    )
    data_dir = write_datasets(tmp_path, raw_transactions=rows)
    original_proposals = affinity.proposals
    monkeypatch.setattr(
        affinity,
        "proposals",
        lambda *args: candidate_dfs.append(original_proposals(*args))
        or candidate_dfs[0],
    )

    raw_df = read_raw(spark, data_dir)
    expected = run_sql(data_dir, load_sql_definition("merchant_affinity"))
    assert_same_rows(affinity.get_similar_merchants(raw_df, 5), expected)
    (total_pairs,) = (
        raw_df.groupBy("customer_id")
        .count()
        .agg(expr("sum(count * (count - 1) / 2)"))
        .first()
    )
    assert candidate_dfs[0].count() < total_pairs / 2


def test_streaming_scores_match_batch_scores_regardless_of_micro_batch_boundaries(
    spark,
):
    def make_payment_fields(index):
        return {
            "transaction_id": f"T{index}",
            "amount": 3.0**index,
            "is_suspicious": index == 2,
        }

    event_times = [at(minutes=i**2) for i in range(8)]
    rows = [
        make_raw_row(event_time, **make_payment_fields(i))
        for i, event_time in enumerate(event_times)
    ]
    features_df = with_payer_history(
        to_observations(get_latest_payments(make_raw_df(spark, *rows)))
    )
    chargebacks_df = make_df(
        spark, [(1, "T2", "fraud", at())], **DATASETS["chargebacks"]
    )
    model = FraudModel.train(features_df, chargebacks_df, until=None)

    # The last four payments arrive days late. Duplicates of T1 (seeded) and T5 (streamed) follow weeks later.
    delays = [(i, timedelta(days=i)) for i in range(4, 8)]
    delays += [(1, timedelta(weeks=3)), (5, timedelta(weeks=4))]
    messages = [
        make_message(
            offset,
            at() + delay,
            event_timestamp=event_times[i].isoformat(),
            **make_payment_fields(i),
        )
        for offset, (i, delay) in enumerate(delays)
    ]

    def compute_streaming_scores(batches):
        warehouse = Warehouse.scratch(spark)
        topic = FolderTopic(scratch_path(spark, "topic"))
        scoring.seed_history(warehouse, features_df.filter("transaction_id < 'T4'"))
        for batch in batches:
            publish_messages(topic, *batch)
            scoring.start_fraud_scoring(
                topic, warehouse, model, every=None
            ).awaitTermination()
        scores_df = warehouse.batch_table(scoring.FRAUD_SCORES).read()
        return collect_sorted_rows(scores_df, "transaction_id", "fraud_score")

    batch_scores = dict(
        collect_sorted_rows(model.score(features_df), "transaction_id", "fraud_score")
    )
    expected = sorted((f"T{i}", batch_scores[f"T{i}"]) for i, _ in delays)
    assert len({score for _, score in expected}) > 2
    batch_splits = ([messages], [messages[:2], messages[2:]])
    assert run_concurrently(spark, compute_streaming_scores, batch_splits) == [
        expected,
        expected,
    ]
