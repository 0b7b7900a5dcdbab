"""Input datasets, stored in a data directory with one Parquet file or folder per table."""

from pyspark.sql import DataFrame, SparkSession

from strongroom.schema import (
    LOAD_COLUMNS,
    MESSAGE_COLUMNS,
    PAYMENT_FIELDS,
    PII_COLUMNS,
    POSITION_COLUMNS,
    RAW_COLUMNS,
    Columns,
    to_ddl,
    typed_columns,
)

DATASETS: dict[str, Columns] = {
    "raw_transactions": RAW_COLUMNS,
    "topic_messages": MESSAGE_COLUMNS,
    "message_repairs": typed_columns(
        *POSITION_COLUMNS,
        repair_id="bigint",
        repaired_at="timestamp_ntz",
        repaired_value="binary",
    ),
    "unsent_transactions": PAYMENT_FIELDS,
    "prior_hub_customer": typed_columns(
        "customer_id", "customer_hash_key", *LOAD_COLUMNS
    ),
    "prior_link_transaction": typed_columns(
        "link_hash_key",
        "customer_hash_key",
        "merchant_hash_key",
        "account_hash_key",
        "transaction_id",
        *LOAD_COLUMNS,
    ),
    "prior_sat_customer_info": typed_columns(
        "customer_hash_key", *PII_COLUMNS, "hashdiff", *LOAD_COLUMNS
    ),
    "chargebacks": typed_columns(
        chargeback_id="bigint",
        transaction_id="string",
        reason="string",
        filed_at="timestamp_ntz",
    ),
    "erasure_requests": typed_columns(
        request_id="bigint", customer_id="string", requested_at="timestamp_ntz"
    ),
    "fx_rates": typed_columns(
        rate_date="date",
        currency="string",
        eur_per_unit="double",
        published_at="timestamp_ntz",
    ),
}


def dataset_path(data_dir: str, name: str) -> str:
    """Return the path of the table `name` in a data directory."""
    return f"{data_dir}/{name}.parquet"


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, avoiding a Spark job for schema inference."""
    return spark.read.schema(to_ddl(DATASETS[name])).parquet(
        dataset_path(data_dir, name)
    )


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archived topic messages from a data directory."""
    return read_dataset(spark, data_dir, "topic_messages")
