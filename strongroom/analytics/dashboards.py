"""Dashboard aggregates: top merchants, the spending cube and status transitions."""

from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    desc,
    grouping_id,
    struct,
    try_divide,
)

from strongroom.analytics.payments import completed
from strongroom.functions.money import as_money, cents_sum, money_sum, to_cents
from strongroom.functions.time import month_number, seconds_between
from strongroom.operators.joins import null_safe_join
from strongroom.operators.ordered import Lag, with_window_measures
from strongroom.operators.pick import top_per_key
from strongroom.operators.quantiles import compute_medians
from strongroom.sources.scratch import materialize

CUBE_DIMENSIONS = ("category", "customer_country", "status")


def get_top_merchants_by_category(payments: DataFrame, top_n: int) -> DataFrame:
    """Return the top merchants by completed spend per month and category, with market share."""
    group_keys = ["paid_month", "category"]
    merchant_totals = materialize(
        completed(payments)
        .groupBy(month_number("paid_at").alias("paid_month"), "category", "merchant_id")
        .agg(cents_sum(to_cents()).alias("total_amount"))
    )
    order = [desc("total_amount"), "merchant_id"]
    top_merchants = top_per_key(
        merchant_totals, group_keys, order, top_n, rank="merchant_rank"
    )
    market_totals = merchant_totals.groupBy(*group_keys).agg(
        money_sum("total_amount").cast("double").alias("size")
    )
    return null_safe_join(top_merchants, market_totals, group_keys, "inner").select(
        *group_keys,
        "merchant_rank",
        "merchant_id",
        as_money("total_amount").alias("total_amount"),
        try_divide("total_amount", "size").alias("market_share"),
    )


def build_spending_cube(payments: DataFrame) -> DataFrame:
    """Aggregate payments by currency and every subset of `CUBE_DIMENSIONS`.

    `rolled_up` is the grouping id. One bit per omitted dimension distinguishes subtotals from nulls.
    """
    grouping_sets = [
        ["currency", *dimensions]
        for size in range(len(CUBE_DIMENSIONS) + 1)
        for dimensions in combinations(CUBE_DIMENSIONS, size)
    ]
    # Pre-aggregate because the grouping sets expand each input row into eight.
    pre_aggregated = payments.groupBy("currency", *CUBE_DIMENSIONS, "customer_id").agg(
        count("*").alias("payments"), F.sum("amount").alias("amount")
    )
    return pre_aggregated.groupingSets(grouping_sets, "currency", *CUBE_DIMENSIONS).agg(
        grouping_id().cast("int").alias("rolled_up"),
        F.sum("payments").alias("payment_count"),
        count_distinct("customer_id").alias("customer_count"),
        F.sum("amount").alias("total_amount"),
    )


def compute_status_transitions(transaction_history: DataFrame) -> DataFrame:
    """Compute counts and elapsed seconds for status changes between consecutive versions."""
    transition_keys = ["from_status", "to_status"]
    with_previous = with_window_measures(
        transaction_history.select("link_hash_key", "load_date", "status"),
        key=["link_hash_key"],
        order=["load_date"],
        before=Lag(struct("status", "load_date")),
    )
    transitions = materialize(
        with_previous.filter(
            "before is not null and before.status is distinct from status"
        ).select(
            col("before.status").alias("from_status"),
            col("status").alias("to_status"),
            seconds_between("before.load_date", "load_date").alias("seconds"),
        )
    )
    stats = transitions.groupBy(*transition_keys).agg(
        count("*").alias("transition_count"),
        avg("seconds").alias("avg_seconds"),
        F.max("seconds").alias("max_seconds"),
    )
    medians = compute_medians(transitions, transition_keys, "seconds", "median_seconds")
    from_status_total = F.sum("transition_count").over(
        Window.partitionBy("from_status")
    )
    return null_safe_join(stats, medians, transition_keys, "inner").select(
        *transition_keys,
        "transition_count",
        "avg_seconds",
        "median_seconds",
        "max_seconds",
        (col("transition_count") / from_status_total).alias("from_share"),
    )
