"""Unsupervised anomaly scoring for payments.

Four small leave-one-out models estimate the surprisal (negative log likelihood) of a payment's
amount, hour, merchant and country. Each is smoothed towards the global distribution to handle
customers or merchants with few payments. Training requires only counts and sums.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    expr,
    get,
    greatest,
    hour,
    lit,
    log,
    log1p,
    nullif,
    var_pop,
    when,
    width_bucket,
    zeroifnull,
)

from strongroom.functions.rules import first_matching_rule, is_anomaly
from strongroom.functions.text import trimmed_upper
from strongroom.operators.joins import skew_join
from strongroom.operators.ordered import row_number, with_window_measures
from strongroom.operators.size import materialize_if_large
from strongroom.sources.scratch import materialize

# Pseudo-count per feature: the payments a customer or merchant needs to outweigh the global prior.
PRIOR_WEIGHTS = {"amount": 5, "hour": 200, "merchant": 20, "country": 1}

# Lower bound, upper bound and bin count of the surprisal histogram. Larger values share one bin.
_HISTOGRAM = (0.0, 30.0, 600)
_CATEGORICAL_FEATURES = {
    "hour": "hour",
    "merchant": "merchant_id",
    "country": "country",
}
_OUTPUT_COLUMNS = ("transaction_id", "customer_id", "merchant_id", "amount", "paid_at")


def score_payment_anomalies(payments: DataFrame) -> DataFrame:
    """Return every payment with its `unusual_score` and top contributing feature.

    The score sums the negative log tail probabilities of the four surprisals (Fisher's method).
    Payments not flagged by any anomaly rule are ranked by descending score.
    """
    observations = materialize(
        payments.select(
            *_OUTPUT_COLUMNS,
            is_anomaly().alias("caught_by_rules"),
            log1p(F.abs("amount")).alias("size"),
            hour("paid_at").alias("hour"),
            nullif(trimmed_upper("customer_country"), lit("")).alias("country"),
        )
    )
    surprisals = materialize(
        _add_categorical_surprisals(
            _compute_amount_surprisal(observations), observations
        )
    )
    tail_scores = _compute_tail_scores(surprisals)
    max_score = greatest(*tail_scores.values())
    top_feature = first_matching_rule(
        {name: score == max_score for name, score in tail_scores.items()}
    )
    scored = surprisals.select(
        *_OUTPUT_COLUMNS,
        "caught_by_rules",
        F.round(sum(tail_scores.values()), 6).alias("unusual_score"),
        top_feature.alias("most_unusual_in"),
    )
    ranked = with_window_measures(
        scored.withColumn("normality", -col("unusual_score")),
        key=["caught_by_rules"],
        order=["normality", "transaction_id"],
        place=row_number(),
    )
    rank = when(~col("caught_by_rules"), col("place"))
    return ranked.select(*scored.columns, rank.alias("unusual_rank"))


def _compute_amount_surprisal(observations: DataFrame) -> DataFrame:
    """Add `amount_surprise` from a heavy-tailed model of each merchant's log amounts.

    The score is one-sided: amounts at or below the merchant's smoothed mean score 0.
    """
    mean, variance = observations.agg(avg("size"), var_pop("size")).fillna(0.0).first()
    log_amount = col("size")
    prior_weight = PRIOR_WEIGHTS["amount"]
    merchant_stats = observations.groupBy("merchant_id").agg(
        F.count("*").alias("n"),
        F.sum(log_amount).alias("sizes"),
        F.sum(log_amount * log_amount).alias("squares"),
    )
    weight = col("n") - 1 + prior_weight
    smoothed_mean = (col("sizes") - log_amount + prior_weight * mean) / weight
    smoothed_var = (
        col("squares") - log_amount * log_amount + prior_weight * (variance + mean**2)
    ) / weight - smoothed_mean**2
    z_squared = greatest(log_amount - smoothed_mean, lit(0.0)) ** 2 / greatest(
        smoothed_var, lit(0.01)
    )
    return skew_join(
        observations, materialize_if_large(merchant_stats), ["merchant_id"]
    ).select(*observations.columns, log1p(z_squared).alias("amount_surprise"))


def _add_categorical_surprisals(
    scored: DataFrame, observations: DataFrame
) -> DataFrame:
    """Add hour, merchant and country surprisals based on the customer's other payments."""

    def join_counts(df: DataFrame, join_key: list[str], count_column: str) -> DataFrame:
        counts = materialize_if_large(
            observations.groupBy(*join_key).agg(F.count("*").alias(count_column))
        )
        return skew_join(df, counts, join_key, "left", like=observations)

    total = max(observations.count(), 1)
    scored = join_counts(scored, ["customer_id"], "own")
    for feature, column in _CATEGORICAL_FEATURES.items():
        prior_weight = PRIOR_WEIGHTS[feature]
        probability = expr(
            f"(alike - 1 + {prior_weight} * overall / {total}) / (own - 1 + {prior_weight})"
        )
        scored = (
            join_counts(
                join_counts(scored, [column], "overall"),
                ["customer_id", column],
                "alike",
            )
            .withColumn(f"{feature}_surprise", -log(probability))
            .drop("overall", "alike")
        )
    return scored


def _compute_tail_scores(surprisals: DataFrame) -> dict[str, Column]:
    """Return the negative log of the empirical upper-tail probability of each feature's surprisal.

    This puts all features on one scale. Probabilities are estimated from a fixed-size histogram.
    """
    bins = {
        feature: width_bucket(zeroifnull(f"{feature}_surprise"), *map(lit, _HISTOGRAM))
        for feature in PRIOR_WEIGHTS
    }
    binned = surprisals.withColumns(bins).unpivot([], list(bins), "aspect", "bin")
    counts = {feature: np.zeros(_HISTOGRAM[-1] + 2) for feature in bins}
    for feature, bin_index, count in binned.groupBy("aspect", "bin").count().collect():
        counts[feature][bin_index] = count
    tail_scores = {}
    for feature, bin_index in bins.items():
        tail_counts = np.maximum(counts[feature][::-1].cumsum()[::-1], 1)
        score_literals = ", ".join(
            f"{score:e}" for score in np.log(tail_counts[0] / tail_counts)
        )
        tail_scores[feature] = get(
            expr(f"array({score_literals})"), bin_index.cast("int")
        )
    return tail_scores
