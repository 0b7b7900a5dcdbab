"""Approximate query jobs that run on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from strongroom.ingest.raw import read_raw
from strongroom.ingest.validation import valid_messages
from strongroom.schema import POSITION_COLUMNS
from strongroom.sketches import distributions, membership, reach
from strongroom.sources.datasets import read_messages
from strongroom.sources.scratch import materialize
from strongroom.sources.warehouse import Warehouse
from strongroom.vault.model import SAT_TRANSACTION


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily customer sketches per merchant and estimate distinct customers per period."""
    sketches = reach.build_daily_sketches(read_raw(spark, data_dir))
    sketch_table = Warehouse.scratch(spark).store(reach.CUSTOMER_SKETCHES, sketches)
    return reach.estimate_distinct_customers(sketch_table.read())


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate amount quantiles per category and currency, to help set anomaly thresholds."""
    return distributions.estimate_amount_quantiles(
        SAT_TRANSACTION.derive(read_raw(spark, data_dir))
    )


def approx_heavy_keys(
    spark: SparkSession, data_dir: str, share: float = 0.005
) -> DataFrame:
    """Find the keys that account for at least `share` of the raw table's rows."""
    return distributions.find_heavy_hitters(read_raw(spark, data_dir), share)


def approx_known_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a Bloom filter of raw transaction IDs and probe it with every valid message."""
    blocks = membership.build_bloom_filter(read_raw(spark, data_dir), "transaction_id")
    filter_table = Warehouse.scratch(spark).store(membership.KNOWN_TRANSACTIONS, blocks)
    messages = valid_messages(read_messages(spark, data_dir))
    ids = materialize(messages.select(*POSITION_COLUMNS, "transaction_id"))
    return membership.probe_bloom_filter(ids, "transaction_id", filter_table.read())
