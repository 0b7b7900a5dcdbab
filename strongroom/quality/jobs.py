"""Data quality jobs that run on the tables in a data directory."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from strongroom.ingest.raw import read_raw
from strongroom.quality import audits, profiles, suites, topic_health
from strongroom.sources.datasets import read_dataset, read_messages


def raw_quality_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the result of each data test on the raw table."""
    return suites.check_raw(read_raw(spark, data_dir)).results


def vault_integrity_tests(
    spark: SparkSession, data_dir: str, tables: Collection[str] | None = None
) -> DataFrame:
    """Return data test results for a legacy feed's 'hub', 'link' and 'sat' tables, or a subset."""
    return suites.check_adopted_vault(
        hub=read_dataset(spark, data_dir, "prior_hub_customer"),
        link=read_dataset(spark, data_dir, "prior_link_transaction"),
        sat=read_dataset(spark, data_dir, "prior_sat_customer_info"),
        selection=tables,
    ).results


def raw_vault_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile raw rows with the vault for each load day."""
    return audits.reconcile_loads(read_raw(spark, data_dir))


def hashdiff_collision_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customer attribute changes that the satellite misses due to hashdiff collisions."""
    return audits.find_hashdiff_collisions(read_raw(spark, data_dir))


def link_conflict_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transactions reported with more than one customer, account or merchant."""
    return audits.find_link_conflicts(read_raw(spark, data_dir))


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a monthly profile of the raw table's text fields."""
    return profiles.profile_text_fields(read_raw(spark, data_dir))


def ingest_lag_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily ingestion lag statistics for each source."""
    return profiles.profile_ingest_lag(read_raw(spark, data_dir))


def topic_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the offset ranges missing from the topic."""
    return topic_health.find_offset_gaps(read_messages(spark, data_dir))


def message_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the topic's JSON fields and types, and whether each field is in the message schema."""
    return topic_health.profile_json_fields(read_messages(spark, data_dir))
