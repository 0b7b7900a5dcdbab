"""Identity graph of customers linked by a shared account or email address.

Customers are linked through the shared identifier rather than pairwise, so a placeholder address
with a million users produces a million edges instead of half a trillion.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, stack

from strongroom.functions.text import is_non_empty, trimmed_lower
from strongroom.graph.components import connected_components
from strongroom.operators.joins import SaltedFrame, skew_join
from strongroom.operators.size import materialize_if_large
from strongroom.sources.scratch import materialize, scratch_path

_IDENTIFIER_COLUMNS = ["kind", "value"]


def find_shared_identifiers(raw: DataFrame) -> DataFrame:
    """Return each customer's shared accounts and emails, with the lowest ID as `first_user`."""
    identifiers = stack(
        lit(2),
        lit("account"),
        "account_id",
        lit("email"),
        trimmed_lower("customer_email"),
    )
    customer_identifiers = materialize(
        raw.select("customer_id", identifiers.alias(*_IDENTIFIER_COLUMNS))
        .filter(is_non_empty("value"))
        .distinct()
    )
    identifier_stats = customer_identifiers.groupBy(*_IDENTIFIER_COLUMNS).agg(
        F.min("customer_id").alias("first_user"), F.count("*").alias("users")
    )
    return skew_join(
        customer_identifiers,
        materialize_if_large(identifier_stats.filter("users > 1").drop("users")),
        _IDENTIFIER_COLUMNS,
    )


def build_identity_clusters(raw: DataFrame) -> DataFrame:
    """Cluster customers that are transitively linked by shared identifiers."""
    star_edges = find_shared_identifiers(raw).select("customer_id", "first_user")
    clusters = connected_components(raw.select("customer_id").distinct(), star_edges)
    return clusters.toDF("customer_id", "cluster_id", "cluster_size")


def find_defrauded_customers(raw: DataFrame, chargebacks: DataFrame) -> DataFrame:
    """Return the distinct customers on any row of a transaction with a fraud chargeback."""
    fraud_ids = (
        chargebacks.filter("reason = 'fraud'").select("transaction_id").distinct()
    )
    transactions = raw.select("transaction_id", "customer_id")
    fraud_transactions = skew_join(
        transactions, fraud_ids, ["transaction_id"], "left_semi"
    )
    return fraud_transactions.select("customer_id").distinct()


def compute_shortest_distances(sources: DataFrame, raw: DataFrame) -> DataFrame:
    """Return each reachable customer's hop count and nearest source, breaking ties by lowest ID.

    Runs a multi-source breadth-first search, writing one frontier of customers per hop until the
    frontier is empty.
    """
    shared_identifiers = materialize(find_shared_identifiers(raw).drop("first_user"))
    by_customer = SaltedFrame(shared_identifiers, ["customer_id"])
    by_identifier = SaltedFrame(shared_identifiers, _IDENTIFIER_COLUMNS)
    min_source_id = F.min("nearest_source_id").alias("nearest_source_id")

    spark = raw.sparkSession
    frontier_dir = scratch_path(raw.sparkSession, "rings")
    next_frontier = sources.withColumn("nearest_source_id", col("customer_id"))
    frontier = next_frontier.limit(0)
    for hops in count():
        next_frontier.write.parquet(path := f"{frontier_dir}/hops={hops}")
        previous_frontier = frontier
        frontier = spark.read.schema(next_frontier.schema).parquet(path)
        if frontier.isEmpty():
            return spark.read.parquet(frontier_dir).select(
                "customer_id", "hops", "nearest_source_id"
            )
        frontier_identifiers = (
            by_customer.join(frontier).groupBy(*_IDENTIFIER_COLUMNS).agg(min_source_id)
        )
        neighbours = (
            by_identifier.join(frontier_identifiers)
            .groupBy("customer_id")
            .agg(min_source_id)
        )
        # The graph is undirected, so any visited neighbour is in one of the last two frontiers.
        next_frontier = neighbours.join(
            frontier.union(previous_frontier), "customer_id", "left_anti"
        )
