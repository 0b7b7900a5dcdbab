"""Graph jobs that run on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from strongroom.graph import ties
from strongroom.graph.communities import detect_communities
from strongroom.graph.propagation import propagate_risk
from strongroom.ingest.raw import read_raw
from strongroom.sources.datasets import read_dataset


def _read_defrauded_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    chargebacks = read_dataset(spark, data_dir, "chargebacks")
    return ties.find_defrauded_customers(read_raw(spark, data_dir), chargebacks)


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers linked by shared accounts or email addresses."""
    return ties.build_identity_clusters(read_raw(spark, data_dir))


def fraud_link_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's hop count to confirmed fraud via shared accounts or emails."""
    return ties.compute_shortest_distances(
        _read_defrauded_customers(spark, data_dir), read_raw(spark, data_dir)
    )


def fraud_risk_propagation(
    spark: SparkSession, data_dir: str, steps: int = 10
) -> DataFrame:
    """Score each customer and merchant by exposure to customers with confirmed fraud."""
    return propagate_risk(
        read_raw(spark, data_dir), _read_defrauded_customers(spark, data_dir), steps
    )


def merchant_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of merchants and customers that transact mostly with each other."""
    return detect_communities(read_raw(spark, data_dir))
