"""Evaluate models on held-out labels and check for data leakage. Rows built here are synthetic."""

import random
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import expr

from strongroom.analytics.payments import get_latest_payments, read_payments
from strongroom.definitions import load_sql_definition
from strongroom.ingest.raw import read_raw
from strongroom.learning.categories import predict_categories
from strongroom.learning.forecast import forecast_volumes
from strongroom.learning.fraud import (
    FraudModel,
    latest_per_payer,
    to_observations,
    with_payer_history,
)
from strongroom.learning.golden import build_golden_records
from strongroom.learning.segments import segment_customers
from strongroom.learning.unusual import score_payment_anomalies
from strongroom.sources.datasets import read_dataset
from strongroom.vault.model import HUB_MERCHANT
from tests.support import (
    assert_same_rows,
    at,
    query_single_row,
    make_raw_df,
    make_raw_row,
    collect_sorted_rows,
    run_sql,
)

PAYMENTS_SQL = load_sql_definition("transaction_current")
IS_FRAUD = (
    "transaction_id IN (SELECT transaction_id FROM chargebacks WHERE reason = 'fraud')"
)


def compute_roc_auc(predictions, label_col: str, score_col: str) -> float:
    predictions = predictions.to_pandas()
    n_pos = predictions[label_col].sum()
    n_neg = (~predictions[label_col]).sum()
    return (
        predictions[score_col].rank()[predictions[label_col]].sum()
        - n_pos * (n_pos + 1) / 2
    ) / (n_pos * n_neg)


@pytest.mark.job("fraud_scoring")
@pytest.mark.parametrize("data", ["small", "medium", "hostile"])
def test_scores_every_completed_payment_after_cutoff(data, data_dir, result):
    expected_sql = f"""
        SELECT transaction_id, coalesce({IS_FRAUD}, false) AS is_fraud FROM ({PAYMENTS_SQL})
        WHERE status = 'completed' AND paid_at >= '2025-05-01'
    """
    assert_same_rows(result.drop("fraud_score"), run_sql(data_dir, expected_sql))
    assert all(0 <= score <= 1 for score in result["fraud_score"].to_pylist())


@pytest.mark.job("fraud_scoring")
@pytest.mark.parametrize(("data", "least_area"), [("small", 0.8), ("medium", 0.88)])
def test_fraud_scores_meet_minimum_roc_auc(data, least_area, result):
    assert compute_roc_auc(result, "is_fraud", "fraud_score") >= least_area


def test_fraud_model_has_no_leakage_from_after_cutoff(spark, data_dirs):
    payments_df = read_payments(spark, data_dirs["small"])
    chargebacks_df = read_dataset(spark, data_dirs["small"], "chargebacks")

    def fit_coefficients(payments_df, chargebacks_df):
        features_df = with_payer_history(to_observations(payments_df))
        return FraudModel.train(
            features_df, chargebacks_df, datetime(2025, 5, 1)
        ).classifier.coefficients

    pre_cutoff_dfs = payments_df.where("paid_at < '2025-05-01'"), chargebacks_df.where(
        "filed_at < '2025-05-01'"
    )
    assert np.allclose(
        fit_coefficients(payments_df, chargebacks_df), fit_coefficients(*pre_cutoff_dfs)
    )


def test_incremental_payer_history_matches_full_recompute(spark_at_scale, data_dirs):
    observations_df = to_observations(
        read_payments(spark_at_scale, data_dirs["hostile"])
    )
    before_cutoff = "paid_at < '2025-04-01'"
    since_cutoff = "paid_at >= '2025-04-01'"
    incremental_df = with_payer_history(
        observations_df.where(since_cutoff),
        latest_per_payer(with_payer_history(observations_df.where(before_cutoff))),
    )
    assert_same_rows(
        incremental_df, with_payer_history(observations_df).where(since_cutoff)
    )


@pytest.mark.job("stream_fraud_scoring")
@pytest.mark.parametrize("data", ["small", "hostile"])
def test_every_valid_message_gets_one_score(data, data_dir, result):
    columns = ["msg_partition", "msg_offset", "transaction_id", "amount"]
    messages = run_sql(data_dir, load_sql_definition("valid_messages"))
    assert_same_rows(result.select(columns), messages.select(columns))
    assert all(0 <= score <= 1 for score in result["fraud_score"].to_pylist())


@pytest.mark.job("unusual_payment_scores")
@pytest.mark.parametrize("data", ["medium", "hostile"])
def test_unflagged_payments_are_ranked_by_anomaly_score(data, data_dir, result):
    assert len(result) == len(run_sql(data_dir, PAYMENTS_SQL))
    scores_pdf = result.to_pandas()
    ranked_pdf = scores_pdf[~scores_pdf.caught_by_rules].sort_values("unusual_rank")
    assert list(ranked_pdf.unusual_rank) == list(range(1, len(ranked_pdf) + 1))
    assert (
        ranked_pdf.unusual_score.is_monotonic_decreasing
        and np.isfinite(scores_pdf.unusual_score).all()
    )


@pytest.mark.job("unusual_payment_scores", data="medium")
def test_unsupervised_scores_detect_fraud_missed_by_rules(data_dir, result):
    unflagged_sql = f"SELECT *, coalesce({IS_FRAUD}, false) is_fraud FROM result WHERE NOT caught_by_rules"
    labelled = run_sql(data_dir, unflagged_sql, result=result)
    assert compute_roc_auc(labelled, "is_fraud", "unusual_score") >= 0.7


def test_outliers_rank_highest_and_report_anomalous_feature(spark):
    rng = random.Random(0)
    normal_rows = [
        make_raw_row(
            at(days=i),
            transaction_id=f"T{i}",
            customer_id=f"C{i % 10}",
            amount=rng.uniform(8, 12),
        )
        for i in range(400)
    ]
    outlier_rows = [
        make_raw_row(transaction_id="amount", amount=900.0),
        make_raw_row(at(hours=-9), transaction_id="hour"),
        make_raw_row(transaction_id="merchant", merchant_id="M2"),
        make_raw_row(transaction_id="country", customer_country="US"),
    ]
    scores_df = score_payment_anomalies(
        get_latest_payments(make_raw_df(spark, *normal_rows, *outlier_rows))
    )
    top_anomalies = collect_sorted_rows(
        scores_df.where("unusual_rank <= 4"), "transaction_id", "most_unusual_in"
    )
    assert top_anomalies == [
        (feature, feature) for feature in ("amount", "country", "hour", "merchant")
    ]


@pytest.mark.job("merchant_category_prediction")
@pytest.mark.parametrize(
    ("data", "least_right"), [("small", 0.3), ("medium", 0.7), ("hostile", 0)]
)
def test_category_predictions_meet_minimum_held_out_accuracy(
    data, least_right, data_dir, result
):
    hub = run_sql(data_dir, load_sql_definition("hub_merchant_load"))
    columns = ["merchant_id", "category"]
    assert_same_rows(result.select(columns), hub.select(columns))
    predictions_pdf = result.to_pandas()
    assert set(predictions_pdf.predicted_category) <= set(
        predictions_pdf.category[predictions_pdf.merchant_role == "train"]
    )
    held_out_pdf = predictions_pdf[predictions_pdf.merchant_role == "held_out"]
    assert (
        held_out_pdf.category == held_out_pdf.predicted_category
    ).mean() >= least_right


def test_held_out_categories_do_not_leak_into_predictions(spark, data_dirs):
    raw_df = read_raw(spark, data_dirs["small"])
    relabelled_df = raw_df.withColumn(
        "category", expr("if(merchant_hash_key < '4', 'other', category)")
    )
    prediction_dfs = (
        predict_categories(HUB_MERCHANT.derive(df), df)
        for df in (raw_df, relabelled_df)
    )
    assert_same_rows(
        *(df.select("merchant_id", "predicted_category") for df in prediction_dfs)
    )


@pytest.mark.job("customer_segments")
@pytest.mark.parametrize("data", ["small", "hostile"])
def test_customers_are_assigned_to_nearest_centroid(data, data_dir, result):
    counts_sql = f"""
        SELECT customer_id, category, count(*) AS payments FROM ({PAYMENTS_SQL})
        WHERE status = 'completed' AND category != '' GROUP BY ALL
    """
    counts_pdf = (
        run_sql(data_dir, counts_sql)
        .to_pandas()
        .pivot(index="customer_id", columns="category")
    )
    counts_pdf = counts_pdf.fillna(0)[counts_pdf.sum(axis=1) >= 5]
    segments_pdf = result.to_pandas().set_index("customer_id").loc[counts_pdf.index]
    assert (
        len(segments_pdf) == len(result)
        and (segments_pdf.payment_count == counts_pdf.sum(axis=1)).all()
    )

    profiles = counts_pdf.to_numpy() / segments_pdf[["payment_count"]].to_numpy()
    centroids = np.array(
        [profiles[segments_pdf.segment == segment].mean(axis=0) for segment in range(5)]
    )
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(segments_pdf)), segments_pdf.segment]
    assert np.allclose(segments_pdf.centre_distance, assigned_distances)
    assert (assigned_distances == distances.min(axis=1)).mean() >= 0.95
    assert (assigned_distances**2).sum() <= 0.8 * (
        (profiles - profiles.mean(axis=0)) ** 2
    ).sum()


def test_five_distinct_profiles_produce_five_segments(spark):
    categories = ["common"] * 60 + ["a", "b", "c", "d"]
    rows = [
        make_raw_row(
            transaction_id=f"T{customer_idx}-{payment_idx}",
            customer_id=f"C{customer_idx}",
            category=category,
        )
        for customer_idx, category in enumerate(categories)
        for payment_idx in range(5)
    ]
    segments_df = segment_customers(get_latest_payments(make_raw_df(spark, *rows)), 5)
    assert (
        sorted(size for _, size in segments_df.groupBy("segment").count().collect())[:4]
        == [1] * 4
    )


@pytest.mark.job("category_volume_forecast")
@pytest.mark.parametrize(("data", "error_ratio"), [("small", 1.1), ("medium", 0.8)])
def test_forecast_error_is_bounded_relative_to_mean_baseline(
    data, error_ratio, data_dir, result
):
    evaluation_sql = f"""
        WITH flat AS (
            SELECT category, count_if(paid_at >= DATE '2025-06-02' - 56) / 56 AS mean
            FROM ({PAYMENTS_SQL}) WHERE paid_at < '2025-06-02' AND category IS NOT NULL GROUP BY ALL
        ), actual AS (
            SELECT category, paid_at::DATE AS forecast_day, count(*) AS payments
            FROM ({PAYMENTS_SQL}) GROUP BY ALL
        )
        SELECT count(*) = 28 * (SELECT count(*) FROM flat)
                   AND bool_and(actual_count = coalesce(payments, 0) AND forecast_count >= 0),
               sum(abs(forecast_count - actual_count)) / sum(abs(mean - actual_count))
        FROM result JOIN flat USING (category) LEFT JOIN actual USING (category, forecast_day)
    """
    is_complete, ratio = query_single_row(data_dir, evaluation_sql, result=result)
    assert is_complete and ratio <= error_ratio


def test_forecast_captures_weekly_seasonality_without_leakage(spark):
    saturdays = [at(weeks=week) for week in range(4) for _ in range(300)]
    future_times = [at(weeks=4, days=1)] * 900
    outlier_times = [datetime(1970, 1, 1)]
    indexed_times = enumerate(saturdays + future_times + outlier_times)
    raw_df = make_raw_df(
        spark,
        *(
            make_raw_row(timestamp, transaction_id=f"T{i}")
            for i, timestamp in indexed_times
        ),
    )
    monday = date(2025, 3, 24)
    forecast_df = forecast_volumes(get_latest_payments(raw_df), monday, days=7)
    assert dict(collect_sorted_rows(forecast_df, "forecast_day", "forecast_count")) == {
        monday + timedelta(day): pytest.approx(300 * (day == 5), abs=2)
        for day in range(7)
    }


@pytest.mark.job("customer_golden_records")
@pytest.mark.parametrize("data", ["medium", "hostile"])
def test_every_customer_belongs_to_one_golden_record(data, data_dir, result):
    customers = run_sql(data_dir, "SELECT DISTINCT customer_id FROM raw_transactions")
    assert_same_rows(result.select(["customer_id"]), customers)
    consistency_sql = """
        SELECT DISTINCT golden_id = min(customer_id) AND member_count = count(*) FROM result
        GROUP BY golden_id, member_count, customer_name, customer_email, customer_country
    """
    assert query_single_row(data_dir, consistency_sql, result=result) == (True,)


@pytest.mark.job("customer_golden_records", data="medium")
def test_entity_resolution_links_id_variants_without_comparing_ids(data_dir, result):
    recall_sql = """
        SELECT avg((a.golden_id = b.golden_id)::INT), (SELECT max(member_count) FROM result)
        FROM result a JOIN result b ON lower(trim(a.customer_id)) = lower(trim(b.customer_id))
        WHERE a.customer_id < b.customer_id
    """
    recall, max_cluster_size = query_single_row(data_dir, recall_sql, result=result)
    assert recall >= 0.9 and max_cluster_size <= 10


def test_entity_resolution_tolerates_typos_but_does_not_match_on_email_alone(spark):
    rng = random.Random(0)

    def make_customer_row(customer_id, name, email):
        attributes = {
            "customer_name": name,
            "customer_email": email,
            "account_id": f"A{customer_id}",
        }
        return make_raw_row(customer_id=customer_id, **attributes)

    def generate_name():
        return "".join(rng.choices("abcdefghij", k=7))

    unrelated_rows = [
        make_customer_row(
            f"X{i}", f"{generate_name()} {generate_name()}", "none@x.example"
        )
        for i in range(300)
    ]
    original = make_customer_row("C1", "Marta Quill", "quill@x.example")
    near_duplicate = make_customer_row("C2", "Marta Quil", " Quill@x.example")
    spouse = make_customer_row("C3", "Oscar Quill", "quill@x.example")
    golden_df = build_golden_records(
        make_raw_df(spark, *unrelated_rows, original, original, near_duplicate, spouse)
    )
    assert collect_sorted_rows(golden_df.where("member_count > 1")) == [
        (customer_id, "C1", 2, "Marta Quill", "quill@x.example", "NL")
        for customer_id in ("C1", "C2")
    ]


def test_entity_resolution_merges_duplicate_signups_but_not_name_collisions(spark):
    # Use a small name pool so most synthetic customers share a name, many within the same country.
    rng = random.Random(0)
    name_pool = ["".join(rng.choices("abcdefghij", k=6)) for _ in range(30)]
    rows = []
    for i in range(1500):
        attributes = {
            "customer_name": " ".join(rng.sample(name_pool, 2)),
            "customer_email": f"{i}@x.example",
            "customer_country": rng.choice(["NL", "DE", "FR"]),
        }
        for customer_id in [f"P{i}", f"P{i}-again"][: 1 + (i < 150)]:
            rows.append(
                make_raw_row(
                    customer_id=customer_id, account_id=customer_id, **attributes
                )
            )
    merged_df = build_golden_records(make_raw_df(spark, *rows)).where(
        "customer_id != golden_id"
    )
    pairs = collect_sorted_rows(merged_df, "customer_id", "golden_id")
    true_positives = sum(
        customer_id == f"{golden_id}-again" for customer_id, golden_id in pairs
    )
    assert true_positives >= 0.99 * len(pairs) and true_positives >= 0.95 * 150
