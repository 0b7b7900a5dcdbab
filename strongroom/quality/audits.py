"""Audits of how raw rows are loaded into the vault and what the load rules discard."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, expr

from strongroom.functions.time import day_of
from strongroom.operators.joins import skew_join
from strongroom.operators.size import materialize_if_large
from strongroom.schema import PII_COLUMNS
from strongroom.vault.model import SAT_CUSTOMER, SAT_TRANSACTION


def reconcile_loads(raw: DataFrame) -> DataFrame:
    """Reconcile raw rows with the vault for each load day.

    Counts rows stored as versions, dropped in a same-second conflict, or skipped as duplicates.
    """
    load_day = day_of("load_date").alias("load_day")
    raw_totals = raw.groupBy(load_day).agg(
        count("*").alias("raw_rows"), F.sum("amount").alias("raw_amount")
    )
    link_counts = (
        raw.groupBy("transaction_hash_key")
        .agg(F.min("load_date").alias("load_date"))
        .groupBy(load_day)
        .agg(count("*").alias("new_links"))
    )
    versions = SAT_TRANSACTION.versions(
        SAT_TRANSACTION.states(raw), rivals=count("*") - 1
    )
    version_totals = versions.groupBy(load_day).agg(
        count("*").alias("stored_versions"),
        F.sum("amount").alias("stored_amount"),
        F.sum("rivals").alias("lost_versions"),
    )
    return (
        raw_totals.join(link_counts, "load_day", "left")
        .join(version_totals, "load_day", "left")
        .fillna(0)
        .withColumn("repeat_rows", expr("raw_rows - stored_versions - lost_versions"))
    )


def find_hashdiff_collisions(raw: DataFrame) -> DataFrame:
    """Find a customer's PII variants that share a hashdiff, which hides a change from the vault."""
    variants = raw.groupBy("customer_hash_key", *PII_COLUMNS).agg(
        count("*").alias("rows"), F.min("load_date").alias("load_date")
    )
    return (
        variants.groupBy("customer_hash_key", SAT_CUSTOMER.hashdiff().alias("hashdiff"))
        .agg(
            count("*").alias("variant_count"),
            F.sum("rows").alias("row_count"),
            F.min("load_date").alias("first_load_date"),
        )
        .filter("variant_count > 1")
    )


def find_link_conflicts(raw: DataFrame) -> DataFrame:
    """Find transactions with conflicting party IDs, of which the link keeps only the first."""
    parties = {
        f"{party}_id": f"{party}_count" for party in ("customer", "account", "merchant")
    }
    df = raw.select("transaction_id", *parties, "load_date")
    # Three distinct counts expand the input 4x, so compute them only for the few conflicts.
    has_conflict = " or ".join(f"min({party}) < max({party})" for party in parties)
    conflicts_df = materialize_if_large(
        df.groupBy("transaction_id")
        .agg(expr(has_conflict).alias("disputed"))
        .filter("disputed")
    )
    return (
        skew_join(df, conflicts_df, ["transaction_id"], "left_semi")
        .groupBy("transaction_id")
        .agg(
            *(count_distinct(party).alias(alias) for party, alias in parties.items()),
            F.min("load_date").alias("first_load_date"),
            F.max("load_date").alias("last_load_date"),
        )
    )
