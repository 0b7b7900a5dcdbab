"""Build a golden record for each cluster of customer IDs that resolve to the same person."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, struct, trim, when

from strongroom.functions.text import is_non_empty, trimmed_lower, trimmed_upper
from strongroom.graph.components import connected_components
from strongroom.learning.linkage import compute_match_probabilities
from strongroom.operators.joins import skew_join
from strongroom.schema import PII_COLUMNS
from strongroom.sources.scratch import materialize

# Set high because a false merge is more costly than a missed match.
MATCH_THRESHOLD = 0.9


def assign_golden_ids(raw: DataFrame) -> DataFrame:
    """Assign each customer a `golden_id`, the smallest customer ID in its match cluster."""
    matches = compute_match_probabilities(raw).filter(
        col("probability") >= MATCH_THRESHOLD
    )
    clusters = connected_components(
        raw.select("customer_id").distinct(), matches.drop("probability")
    )
    return clusters.toDF("customer_id", "golden_id", "member_count")


def apply_survivorship_rules(raw: DataFrame, members: DataFrame) -> DataFrame:
    """Select the surviving name, email and country for each `golden_id` from its members' records.

    The most recent value is preferred. Values seen only once (possible typos) and emails shared
    with other people (possibly placeholders or borrowed) are used only as a last resort.
    """
    normalized_columns = {
        "customer_name": trim("customer_name"),
        "customer_email": trimmed_lower("customer_email"),
        "customer_country": trimmed_upper("customer_country"),
    }
    value_stats = (
        raw.withColumns(normalized_columns)
        .unpivot(["customer_id", "load_date"], PII_COLUMNS, "detail", "value")
        .filter(is_non_empty("value"))
        .groupBy("customer_id", "detail", "value")
        .agg(count("*").alias("times"), F.max("load_date").alias("last_seen"))
    )
    candidates = materialize(
        skew_join(value_stats, members, ["customer_id"], like=raw)
        .groupBy("golden_id", "detail", "value")
        .agg(
            (F.sum("times") > 1).alias("confirmed"),
            F.max("last_seen").alias("last_seen"),
        )
    )
    shared_emails = (
        candidates.filter("detail = 'customer_email'")
        .groupBy("detail", "value")
        .agg(count("*").alias("users"))
        .filter("users > 1")
    )
    priority = struct("confirmed", isnull("users").alias("own"), "last_seen", "value")
    surviving_values = (
        F.max(when(col("detail") == name, priority))["value"].alias(name)
        for name in PII_COLUMNS
    )
    flagged_candidates = skew_join(
        candidates, shared_emails, ["detail", "value"], "left"
    )
    return flagged_candidates.groupBy("golden_id").agg(*surviving_values)


def build_golden_records(raw: DataFrame) -> DataFrame:
    """Return each customer joined to its golden record."""
    members = materialize(assign_golden_ids(raw))
    records = skew_join(
        members, apply_survivorship_rules(raw, members), ["golden_id"], "left"
    )
    return records.select(*members.columns, *PII_COLUMNS)
