"""Probabilistic record linkage of customers using the Fellegi-Sunter (1969) model.

Agreement on name, contact or country is weighted by how rarely it occurs by chance: a rare name may
suffice where a common one also needs a shared account, and a placeholder email carries almost no
weight. Agreement rates among true matches (m-probabilities) and the match prior are estimated by
expectation maximisation (EM), without labels. Pairs whose names differ by more than one edit are
excluded, since families and fraud rings also share contact details.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count_distinct,
    exp,
    explode,
    greatest,
    least,
    lit,
    log,
    lower,
    split,
    stack,
    struct,
    trim,
    when,
)

from strongroom.functions.text import is_non_empty, trimmed_lower, trimmed_upper
from strongroom.operators.fuzzy import digest, find_one_edit_pairs
from strongroom.operators.joins import skew_join
from strongroom.sources.scratch import materialize

FITTING_STEPS = 50

_PAIR = ["customer_id", "other_id"]
_ATTRIBUTE_COLUMNS = ["kind", "value"]
_AGREEMENT_COLUMNS = ["same_name", "same_contact", "same_country"]


def compute_match_probabilities(raw: DataFrame) -> DataFrame:
    """Return candidate (`customer_id`, `other_id`) pairs with their match `probability`."""
    stacked = stack(
        lit(3),
        *(lit("account"), "account_id"),
        *(lit("email"), trimmed_lower("customer_email")),
        *(lit("country"), trimmed_upper("customer_country")),
    )
    name = lower(trim("customer_name")).alias("name")
    attributes = materialize(
        raw.select("customer_id", name, stacked.alias(*_ATTRIBUTE_COLUMNS))
        .filter(is_non_empty("value"))
        .distinct()
    )
    num_customers = max(attributes.select("customer_id").distinct().count(), 2)
    shared_values = materialize(
        attributes.groupBy(*_ATTRIBUTE_COLUMNS)
        .agg(count_distinct("customer_id").alias("users"))
        .filter("users > 1")
        .select(*_ATTRIBUTE_COLUMNS, _rarity("users", num_customers).alias("rarity"))
    )
    shared_attributes = materialize(
        skew_join(attributes, shared_values, _ATTRIBUTE_COLUMNS)
    )
    pairs = materialize(
        _generate_candidate_pairs(
            shared_attributes, _compute_name_rarities(attributes, num_customers)
        )
    )
    comparisons = materialize(_compare_pairs(pairs, shared_attributes))
    log_odds = _fit_prior_log_odds(comparisons, num_customers) + col("evidence")
    return comparisons.select(*_PAIR, (1 / (1 + exp(-log_odds))).alias("probability"))


def _rarity(count_column: str, num_customers: int) -> Column:
    """Return the negative log probability that a random other customer has the same value."""
    return log((num_customers - 1) / greatest(col(count_column) - 1, lit(1)))


def _compute_name_rarities(attributes: DataFrame, num_customers: int) -> DataFrame:
    """Compute each name's rarity as the sum of the rarities of its distinct tokens."""
    tokens = materialize(
        attributes.filter(is_non_empty("name"))
        .select("customer_id", "name")
        .distinct()
        .select(
            "customer_id",
            digest("name").alias("name_key"),
            explode(array_distinct(split("name", r"\s+"))).alias("word"),
        )
    )
    token_counts = tokens.groupBy("word").agg(
        count_distinct("customer_id").alias("users")
    )
    return (
        skew_join(
            tokens.select("name_key", "word").distinct(),
            token_counts,
            ["word"],
            like=tokens,
        )
        .groupBy("name_key")
        .agg(F.sum(_rarity("users", num_customers)).alias("name_rarity"))
    )


def _generate_candidate_pairs(
    attributes: DataFrame, name_rarities: DataFrame
) -> DataFrame:
    """Pair customers whose names are at most one edit apart, blocking on a shared attribute.

    Customers with the same name and attribute are paired only with the lowest ID among them, which
    also represents the block in fuzzy matching. This keeps the pair count linear in customers.
    """
    named_records = attributes.filter(is_non_empty("name")).withColumn(
        "name_key", digest("name")
    )
    named_records = materialize(
        skew_join(named_records, materialize(name_rarities), ["name_key"])
    )
    blocking_key = [*_ATTRIBUTE_COLUMNS, "name"]
    representatives = materialize(
        named_records.groupBy(*blocking_key).agg(
            F.min(struct("customer_id", "name_rarity")).alias("id")
        )
    )
    exact_pairs = skew_join(named_records, representatives, blocking_key).selectExpr(
        "id.customer_id", "customer_id as other_id", "true as same_name", "name_rarity"
    )
    fuzzy_pairs = find_one_edit_pairs(
        representatives, "name", within=_ATTRIBUTE_COLUMNS
    ).selectExpr(
        "id.customer_id",
        "other_id.customer_id as other_id",
        "false as same_name",
        "least(id.name_rarity, other_id.name_rarity) as name_rarity",
    )
    return (
        exact_pairs.union(fuzzy_pairs)
        .filter("customer_id != other_id")
        .groupBy(*_PAIR)
        .agg(
            F.max("same_name").alias("same_name"),
            F.max("name_rarity").alias("name_rarity"),
        )
    )


def _compare_pairs(pairs: DataFrame, attributes: DataFrame) -> DataFrame:
    """Compute each pair's agreement flags and `evidence`, the total rarity of its matching values.

    Account and email agreement are correlated, so only the rarest shared contact is counted.
    """
    left_attributes = materialize(
        attributes.select("customer_id", *_ATTRIBUTE_COLUMNS, "rarity").distinct()
    )
    right_attributes = left_attributes.selectExpr(
        "customer_id as other_id", *_ATTRIBUTE_COLUMNS
    )
    pair_attributes = skew_join(pairs, left_attributes, ["customer_id"])
    is_country = col("kind") == "country"
    return (
        pair_attributes.join(right_attributes, right_attributes.columns, "left_semi")
        .groupBy(*pairs.columns)
        .agg(
            F.max(when(~is_country, col("rarity"))).alias("contact"),
            F.max(when(is_country, col("rarity"))).alias("country"),
        )
        .selectExpr(
            *_PAIR,
            "same_name",
            "contact is not null as same_contact",
            "country is not null as same_country",
            "name_rarity + coalesce(contact, 0) + coalesce(country, 0) as evidence",
        )
    )


def _fit_prior_log_odds(comparisons: DataFrame, num_customers: int) -> Column:
    """Fit the log odds of a match given a pair's agreement pattern, before adding `evidence`.

    Spark aggregates the pairs into a histogram of at most a few hundred bins, and EM runs on that
    histogram on the driver.
    """
    evidence_bin = least(F.round("evidence"), lit(100.0))
    histogram = np.array(
        comparisons.groupBy(*_AGREEMENT_COLUMNS, evidence_bin).count().collect(),
        dtype=float,
    )
    histogram = histogram.reshape(-1, len(_AGREEMENT_COLUMNS) + 2)
    agreements = histogram[:, :-2]
    evidence = histogram[:, -2]
    counts = histogram[:, -1]

    expected_matches = counts / 2
    for _ in range(FITTING_STEPS):
        log_prior = np.log(
            (expected_matches.sum() + 1) / (num_customers * (num_customers - 1) / 2)
        )
        m_probs = (expected_matches @ agreements + 1) / (expected_matches.sum() + 2)
        intercept = log_prior + np.log1p(-m_probs).sum()
        weights = np.log(m_probs / (1 - m_probs))
        expected_matches = counts / (
            1 + np.exp(-(intercept + agreements @ weights + evidence))
        )
    terms = zip(_AGREEMENT_COLUMNS, weights.tolist(), strict=True)
    return sum(
        (col(name).cast("int") * weight for name, weight in terms),
        lit(float(intercept)),
    )
