"""Raw table profiles that reveal upstream data drift before a data test fails."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, trim, when

from strongroom.functions.time import (
    day_of,
    parse_event_time,
    month_number,
    seconds_between,
)
from strongroom.operators.joins import null_safe_join
from strongroom.operators.quantiles import percentile_position, order_statistics
from strongroom.schema import PAYMENT_FIELDS

TEXT_FIELDS = [name for name, dtype in PAYMENT_FIELDS.items() if dtype == "string"]
LATE_SECONDS = 3600


def profile_text_fields(raw: DataFrame) -> DataFrame:
    """Profile nulls, blanks, exact cardinality and lengths of each text field per load month."""
    value_counts = (
        raw.withColumn("load_month", month_number("load_date"))
        .unpivot("load_month", TEXT_FIELDS, "column_name", "value")
        .groupBy("load_month", "column_name", "value")
        .count()
    )
    length = F.length("value").cast("bigint")
    return value_counts.groupBy("load_month", "column_name").agg(
        F.sum("count").alias("row_count"),
        F.sum(when(isnull("value"), col("count")).otherwise(0)).alias("null_count"),
        F.sum(when(trim("value") == "", col("count")).otherwise(0)).alias(
            "blank_count"
        ),
        count("value").alias("distinct_count"),
        F.min(length).alias("min_length"),
        F.max(length).alias("max_length"),
    )


def profile_ingest_lag(raw: DataFrame) -> DataFrame:
    """Profile event-to-load lag in seconds per load day and source, with exact percentiles."""
    key = ["load_day", "record_source"]
    lag_df = raw.select(
        day_of("load_date").alias("load_day"),
        "record_source",
        seconds_between(parse_event_time(), "load_date").alias("lag"),
    )
    counts = lag_df.groupBy(*key).agg(
        count("*").alias("row_count"),
        count_if(isnull("lag")).alias("unreadable_count"),
        count_if(col("lag") < 0).alias("early_count"),
        count_if(col("lag") > LATE_SECONDS).alias("late_count"),
    )
    percentiles = order_statistics(
        lag_df,
        key,
        "lag",
        median_lag=percentile_position(50),
        p99_lag=percentile_position(99),
        max_lag=percentile_position(100),
    )
    return null_safe_join(counts, percentiles, key, "left").drop("value_count")
