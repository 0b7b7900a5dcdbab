"""End-to-end jobs that read from a data directory and write to a scratch warehouse."""

import threading
from collections.abc import Sequence
from datetime import datetime
from functools import reduce
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit

from strongroom.functions.time import in_range
from strongroom.ingest.jobs import import_raw
from strongroom.ingest.raw import RAW, read_raw
from strongroom.marts.build import ANOMALY_INPUTS, read_sorted_mart
from strongroom.marts.spending import TOP_MERCHANTS
from strongroom.plans.erasure import erase_customers, mark_erased
from strongroom.plans.refresh import (
    STAGING,
    catch_up,
    expose,
    summarize_tables,
    refresh,
    refresh_from,
)
from strongroom.plans.retention import archive_expired_months
from strongroom.plans.rollback import diff_vault, roll_back_source
from strongroom.schema import PII_COLUMNS
from strongroom.sources.datasets import dataset_path, read_dataset, read_messages
from strongroom.sources.scratch import scratch_path
from strongroom.sources.table import LOAD_MONTH, BatchTable
from strongroom.sources.topic import FolderTopic, replay_in_stages
from strongroom.sources.warehouse import Warehouse
from strongroom.streaming.ingest import start_ingest
from strongroom.vault.jobs import build_scratch_warehouse
from strongroom.vault.model import (
    HUBS,
    LINKS,
    SAT_CUSTOMER,
    SAT_TRANSACTION,
    VAULT_TABLES,
)

TRANSACTION_TRACE_SQL = """
    select link_hash_key, transaction_id, raw_rows, first_load_date, last_load_date,
           zeroifnull(version_count) as version_count, zeroifnull(anomaly_rows) as anomaly_rows
    from vault.link_transaction
    left join (
        select transaction_hash_key as link_hash_key, count(*) as raw_rows,
               min(load_date) as first_load_date, max(load_date) as last_load_date
        from raw.raw_transactions group by all
    ) using (link_hash_key)
    left join (
        select link_hash_key, count(*) as version_count
        from vault.sat_transaction_details group by all
    ) using (link_hash_key)
    left join (
        select link_hash_key, count(*) as anomaly_rows from gold.anomaly_transactions group by all
    ) using (link_hash_key)
"""

# Catalog names are shared by all jobs in a Spark application.
_catalog_lock = threading.Lock()


def raw_staging_refresh(
    spark: SparkSession, data_dir: str, previous_run_at: datetime = datetime(2025, 6, 1)
) -> DataFrame:
    """Stage the raw table as of a previous run, then in full, and return the staging table."""
    warehouse = Warehouse.scratch(spark)
    raw_df = read_raw(spark, data_dir)
    for until in (previous_run_at, None):
        refresh(warehouse, raw_df.filter(in_range("load_date", until=until)), ["raw"])
    return warehouse.read(STAGING)


def vault_refresh_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full refresh on an empty warehouse and return a summary of its tables."""
    warehouse = Warehouse.scratch(spark)
    refresh_from(warehouse, dataset_path(data_dir, "raw_transactions"))
    return summarize_tables(warehouse)


def vault_catch_up_run(
    spark: SparkSession,
    data_dir: str,
    updated_at: Sequence[datetime] = (datetime(2025, 6, 24),),
) -> DataFrame:
    """Load the vault and marts incrementally and return a summary of their tables.

    Raw rows are appended in batches split at the given load times. The result matches a single
    full refresh, although each update reads only its own batch.
    """
    warehouse = Warehouse.scratch(spark)
    raw_df = read_raw(spark, data_dir)
    raw = warehouse.batch_table(RAW)
    for since, until in pairwise([None, *updated_at, None]):
        raw.append(raw_df.filter(in_range("load_date", since, until)))
        catch_up(warehouse, raw)
    return summarize_tables(warehouse).filter("layer != 'raw'")


def warehouse_sql_trace(
    spark: SparkSession,
    data_dir: str,
    updated_at: Sequence[datetime] = (datetime(2025, 6, 1), datetime(2025, 6, 24)),
) -> DataFrame:
    """Register and load the warehouse tables, then trace each transaction across layers in SQL.

    This takes over the raw, vault and gold namespaces in the session catalog.
    """
    warehouse = Warehouse.scratch(spark)
    raw_df = read_raw(spark, data_dir)
    raw = warehouse.batch_table(RAW)
    with _catalog_lock:
        expose(warehouse, raw)
        for since, until in pairwise([None, *updated_at, None]):
            raw.append(raw_df.filter(in_range("load_date", since, until)))
            catch_up(warehouse, raw)
        return spark.sql(TRANSACTION_TRACE_SQL)


def raw_retention_run(
    spark: SparkSession,
    data_dir: str,
    first_update: datetime = datetime(2025, 3, 15),
    cutoff: datetime = datetime(2025, 5, 1),
) -> DataFrame:
    """Archive expired months between two incremental loads.

    Returns row counts per load month for the raw, archive and vault tables.
    """
    warehouse = Warehouse.scratch(spark)
    raw_df = read_raw(spark, data_dir)
    raw = warehouse.batch_table(RAW)
    archive = BatchTable(spark, scratch_path(spark, "archive"), RAW)
    raw.append(raw_df.filter(in_range("load_date", until=first_update)))
    catch_up(warehouse, raw)
    raw.append(raw_df.filter(in_range("load_date", since=first_update)))
    archive_expired_months(warehouse, raw, archive, cutoff)
    catch_up(warehouse, raw)

    table_groups = {
        "raw_rows": [raw],
        "archived_rows": [archive],
        "hub_rows": map(warehouse.table, HUBS),
        "link_rows": map(warehouse.table, LINKS),
        "transaction_versions": [warehouse.table(SAT_TRANSACTION)],
        "customer_versions": [warehouse.table(SAT_CUSTOMER)],
    }
    month_dfs = (
        table.read().select(
            LOAD_MONTH.number().alias(LOAD_MONTH.name), lit(name).alias("kind")
        )
        for name, tables in table_groups.items()
        for table in tables
    )
    count_exprs = (count_if(col("kind") == name).alias(name) for name in table_groups)
    return reduce(DataFrame.union, month_dfs).groupBy(LOAD_MONTH.name).agg(*count_exprs)


def vault_rollback_run(
    spark: SparkSession,
    data_dir: str,
    source: str = "stream.mobile",
    since: datetime = datetime(2025, 3, 24),
    until: datetime = datetime(2025, 4, 7),
) -> DataFrame:
    """Load a warehouse, roll back one source over a load time range and return the vault diff."""
    warehouse = Warehouse.scratch(spark)
    raw = import_raw(warehouse, data_dir)
    refresh(warehouse, raw.read())
    snapshot = {spec: warehouse.table(spec).folders() for spec in VAULT_TABLES}
    roll_back_source(warehouse, raw, source, since, until)
    return diff_vault(snapshot, warehouse)


def topic_to_gold(
    spark: SparkSession,
    data_dir: str,
    refreshed_at: Sequence[datetime] = (datetime(2025, 7, 8),),
) -> DataFrame:
    """Replay the topic through ingestion and incremental refresh, and return the merchant mart.

    The warehouse is refreshed when the replay reaches each of the given times, and at the end.
    """
    warehouse = Warehouse.scratch(spark)
    topic = FolderTopic(scratch_path(spark, "topic"))
    raw = warehouse.batch_table(RAW)
    checkpoint = warehouse.path("progress", "ingest")
    for _ in replay_in_stages(
        read_messages(spark, data_dir), "msg_time", refreshed_at, topic.path
    ):
        query = start_ingest(
            topic, raw, checkpoint, "earliest", every=None, date_by_message=True
        )
        query.awaitTermination()
        catch_up(warehouse, raw)
    return read_sorted_mart(warehouse, TOP_MERCHANTS)


def customer_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the erasure requests to a raw table and its vault, and return the updated raw rows."""
    warehouse = build_scratch_warehouse(spark, data_dir, *ANOMALY_INPUTS)
    raw = import_raw(warehouse, data_dir)
    requests = read_dataset(spark, data_dir, "erasure_requests")
    erase_customers(raw, warehouse, requests)
    output_columns = (
        "transaction_id",
        "customer_id",
        "amount",
        *PII_COLUMNS,
        "load_date",
    )
    return mark_erased(raw.read().select(*output_columns), requests)
