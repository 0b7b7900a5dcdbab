"""Payment record validation, shared by streaming and batch ingestion."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, when

from strongroom.functions.rules import first_matching_rule
from strongroom.ingest.messages import decode

# `account_id` is optional because a payment without an account is still valid.
REQUIRED_FIELDS = ("transaction_id", "customer_id", "merchant_id", "amount")


def rejection_reason() -> Column:
    """Return the first validation rule that a record fails, or null if it is valid."""
    amount = col("amount")
    # Spark sorts NaN above infinity, so the upper bound rejects both.
    is_invalid_amount = (amount <= 0) | (amount >= float("inf"))
    null_checks = {f"missing_{name}": isnull(name) for name in REQUIRED_FIELDS}
    return first_matching_rule({**null_checks, "bad_amount": is_invalid_amount})


def filter_valid_records(records: DataFrame) -> DataFrame:
    """Return the records that pass validation, defaulting a null `is_suspicious` to false."""
    return records.filter(rejection_reason().isNull()).fillna({"is_suspicious": False})


def valid_messages(messages: DataFrame) -> DataFrame:
    """Return the messages that pass validation, with their decoded payment fields."""
    return filter_valid_records(decode(messages)).drop(
        "msg_key", "msg_value", "is_malformed"
    )


def filter_rejected_messages(messages: DataFrame) -> DataFrame:
    """Return the invalid messages with their original columns and a rejection `reason`."""
    reason = when(col("is_malformed"), "malformed").otherwise(rejection_reason())
    messages_with_reason = decode(messages).select(
        *messages.columns, reason.alias("reason")
    )
    return messages_with_reason.filter(isnotnull("reason"))
