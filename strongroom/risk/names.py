"""Fuzzy matching of customer names within a country, up to an edit distance of one."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull, lit

from strongroom.functions.text import is_non_empty, trimmed_lower
from strongroom.operators.fanout import fan_out_join
from strongroom.operators.fuzzy import digest, find_one_edit_pairs
from strongroom.operators.joins import skew_join
from strongroom.sources.scratch import materialize


def find_similar_names(customers: DataFrame) -> DataFrame:
    """Return pairs of customers in the same country whose names differ by at most one edit.

    Distinct names are matched first and then joined back to customers, so a common name is compared
    only once and non-matching customer pairs are never generated.
    """
    normalized = materialize(
        customers.select(
            "customer_id",
            "customer_country",
            trimmed_lower("customer_name").alias("name"),
        )
        .filter(is_non_empty("name") & isnotnull("customer_country"))
        .withColumn("id", digest("customer_country", "name"))
    )
    name_counts = normalized.groupBy("id", "customer_country", "name").count()
    exact_matches = name_counts.filter("count > 1").selectExpr(
        "id", "id as other_id", "0 as edit_distance"
    )
    fuzzy_matches = find_one_edit_pairs(
        name_counts, "name", within=["customer_country"]
    )
    matches = materialize(
        fuzzy_matches.withColumn("edit_distance", lit(1)).union(exact_matches)
    )

    left_customers = materialize(skew_join(normalized.drop("name"), matches, ["id"]))
    right_customers = normalized.selectExpr("id as other_id", "customer_id as partner")
    return (
        fan_out_join(left_customers, right_customers, ["other_id"])
        .filter(
            "customer_id < partner or (edit_distance = 1 and customer_id > partner)"
        )
        .selectExpr(
            "least(customer_id, partner) as customer_id",
            "greatest(customer_id, partner) as other_customer_id",
            "customer_country",
            "edit_distance",
        )
    )
