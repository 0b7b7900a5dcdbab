"""Column names and SQL types for topic messages and the raw table."""

from collections.abc import Mapping

Columns = Mapping[str, str]

# Payment message fields, in the order that producers write them.
PAYMENT_FIELDS: Columns = {
    "transaction_id": "string",
    "customer_id": "string",
    "account_id": "string",
    "merchant_id": "string",
    "amount": "double",
    "currency": "string",
    "status": "string",
    "merchant_name": "string",
    "category": "string",
    "is_suspicious": "boolean",
    "customer_name": "string",
    "customer_email": "string",
    "customer_country": "string",
    "event_timestamp": "string",
    "record_source": "string",
}

# Maps each hash key to the business key it is computed from.
HASH_KEYS = {
    "transaction_hash_key": "transaction_id",
    "customer_hash_key": "customer_id",
    "account_hash_key": "account_id",
    "merchant_hash_key": "merchant_id",
}

PII_COLUMNS = ("customer_name", "customer_email", "customer_country")

# Allowed values under the data contract with producers.
STATUSES = ("completed", "pending", "failed")
CURRENCIES = ("EUR", "USD", "GBP")
COUNTRIES = ("NL", "DE", "FR", "GB", "US", "IT", "ES")

LOAD_COLUMNS: Columns = {"load_date": "timestamp_ntz", "record_source": "string"}

RAW_COLUMNS: Columns = {
    **dict.fromkeys(HASH_KEYS, "string"),
    **{
        name: dtype
        for name, dtype in PAYMENT_FIELDS.items()
        if name not in LOAD_COLUMNS
    },
    **LOAD_COLUMNS,
}

POSITION_COLUMNS: Columns = {"msg_partition": "bigint", "msg_offset": "bigint"}

MESSAGE_COLUMNS: Columns = {
    **POSITION_COLUMNS,
    "msg_time": "timestamp_ntz",
    "msg_key": "binary",
    "msg_value": "binary",
}

_KNOWN_TYPES = {
    **RAW_COLUMNS,
    **MESSAGE_COLUMNS,
    "link_hash_key": "string",
    "hashdiff": "string",
}


def typed_columns(*names: str, **extra_columns: str) -> dict[str, str]:
    """Map known column names to their types, followed by the explicitly typed `extra_columns`."""
    return {name: _KNOWN_TYPES[name] for name in names} | extra_columns


def to_ddl(columns: Columns) -> str:
    """Format columns as a DDL schema string for Spark readers."""
    return ", ".join(f"{name} {dtype}" for name, dtype in columns.items())
