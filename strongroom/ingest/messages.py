"""Encode payment records as keyed JSON messages and decode them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    from_json,
    regexp_replace,
    struct,
    to_json,
    transform,
    when,
)

from strongroom.schema import PAYMENT_FIELDS, to_ddl

_CORRUPT_RECORD_COLUMN = "_unparsed"
JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}


def encode(records: DataFrame) -> DataFrame:
    """Encode each record with its transaction ID as `msg_key` and its JSON as `msg_value`."""
    payload = to_json(struct(*PAYMENT_FIELDS), {"ignoreNullFields": "false"})
    # Remove the quotes Spark puts around non-finite numbers. The pattern cannot match inside a
    # string value, where quotes are escaped.
    payload = regexp_replace(payload, r',"amount":"(NaN|-?Infinity)"', ',"amount":$1')
    return records.select(
        col("transaction_id").cast("binary").alias("msg_key"),
        payload.cast("binary").alias("msg_value"),
    )


def decode(messages: DataFrame) -> DataFrame:
    """Add the payment fields parsed from `msg_value`, plus `is_malformed`, to a batch or stream.

    A missing or mistyped field becomes null without affecting the others. A payload that is not a
    JSON object is flagged as malformed, and all of its fields are null.
    """
    payload = col("msg_value").cast("string")
    parsed = from_json(
        payload,
        f"{to_ddl(PAYMENT_FIELDS)}, {_CORRUPT_RECORD_COLUMN} string",
        JSON_OPTIONS,
    )
    # This schema has no payment fields, so the second parse fails only on syntax errors, not type
    # mismatches. It runs only for the few messages that the first parse flagged as corrupt.
    is_json_object = from_json(
        payload, f"{_CORRUPT_RECORD_COLUMN} string", JSON_OPTIONS
    )[_CORRUPT_RECORD_COLUMN].isNull()

    def null_if_malformed(payment: Column) -> Column:
        return when(payment[_CORRUPT_RECORD_COLUMN].isNull() | is_json_object, payment)

    # `explode` blocks predicate pushdown, which would otherwise reparse the message per filter.
    payment = explode(transform(array(parsed), null_if_malformed))
    return messages.withColumn("payment", payment).selectExpr(
        *messages.columns,
        *(f"payment.{name}" for name in PAYMENT_FIELDS),
        "payment is null as is_malformed",
    )
