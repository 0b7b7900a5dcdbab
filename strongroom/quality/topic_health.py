"""Detect topic issues that ingestion silently ignores: offset gaps and schema drift."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    concat,
    count,
    explode,
    from_json,
    get,
    lit,
    map_from_arrays,
    schema_of_variant,
    struct,
    substring_index,
    try_element_at,
    try_validate_utf8,
)

from strongroom.ingest.messages import JSON_OPTIONS
from strongroom.operators.ordered import Lag, with_window_measures
from strongroom.schema import PAYMENT_FIELDS

# Maps Spark variant type names to JSON types. All other variant types are numeric.
_JSON_TYPES = {
    "STRING": "string",
    "BOOLEAN": "boolean",
    "VOID": "null",
    "OBJECT": "object",
    "ARRAY": "array",
}


def find_offset_gaps(messages: DataFrame) -> DataFrame:
    """Find missing offset ranges between consecutive messages in each partition."""
    lagged_df = with_window_measures(
        messages.select("msg_partition", "msg_offset", "msg_time"),
        key=["msg_partition"],
        order=["msg_offset"],
        before=Lag(struct("msg_offset", "msg_time")),
    )
    return lagged_df.selectExpr(
        "msg_partition",
        "before.msg_offset + 1 as first_missing",
        "msg_offset - 1 as last_missing",
        "msg_offset - before.msg_offset - 1 as missing_count",
        "before.msg_time as time_before",
        "msg_time as time_after",
    ).filter("missing_count > 0")


def profile_json_fields(messages: DataFrame) -> DataFrame:
    """Return the message count and first/last seen times for each top-level JSON field and type."""
    payload = try_validate_utf8(col("msg_value").cast("string"))
    # Wrap the payload in brackets so the parser reads to the end and rejects trailing text.
    parsed = from_json(
        concat(lit("["), payload, lit("]")), "array<map<string, variant>>", JSON_OPTIONS
    )
    variant_type = substring_index(schema_of_variant("value"), "<", 1)
    json_types = map_from_arrays(
        lit(list(_JSON_TYPES)), lit(list(_JSON_TYPES.values()))
    )
    json_type = coalesce(try_element_at(json_types, variant_type), lit("number"))
    return (
        messages.select("msg_time", explode(array(parsed)).alias("values"))
        .filter(array_size("values") == 1)
        .select("msg_time", explode(get("values", 0)).alias("field_name", "value"))
        .groupBy("field_name", json_type.alias("json_type"))
        .agg(
            count("*").alias("message_count"),
            F.min("msg_time").alias("first_seen"),
            F.max("msg_time").alias("last_seen"),
        )
        .withColumn("in_schema", col("field_name").isin(*PAYMENT_FIELDS))
    )
