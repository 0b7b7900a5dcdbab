"""Account velocity features over trailing 1-hour, 24-hour and 30-day windows."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from strongroom.functions.money import as_money, to_cents
from strongroom.functions.rules import has_status
from strongroom.functions.text import is_non_empty
from strongroom.operators.ordered import Lead, Lag, with_window_measures
from strongroom.operators.trailing import TrailingSum, trailing_sums
from strongroom.sources.scratch import materialize

HOUR = timedelta(hours=1)
DAY = timedelta(hours=24)
MONTH = timedelta(hours=720)


def account_velocity(payments: DataFrame) -> DataFrame:
    """Aggregate strictly earlier account activity for each payment that has an account ID.

    Payments to a merchant are sessionized with a maximum gap of one day. The merchant is counted
    from the session's start until a day after its end, which reduces the distinct count to a sum.
    """
    base_columns = ("transaction_id", "account_id", "paid_at")
    visits = with_window_measures(
        payments.filter(is_non_empty("account_id")).select(
            *base_columns, "merchant_id", "status", "amount"
        ),
        key=["account_id", "merchant_id"],
        order=["paid_at", "transaction_id"],
        last_visit=Lag("paid_at"),
        next_visit=Lead("paid_at"),
    )
    sum_inputs = visits.select(
        *base_columns,
        to_cents().alias("cents"),
        has_status("failed").cast("int").alias("failed"),
        when(col("paid_at") <= col("last_visit") + DAY, 0)
        .otherwise(1)
        .alias("opens_spell"),
        when(col("next_visit") <= col("paid_at") + DAY, 0)
        .otherwise(1)
        .alias("ends_spell"),
    )
    return trailing_sums(
        materialize(sum_inputs),
        *base_columns,
        count_1h=TrailingSum(HOUR, "1"),
        count_24h=TrailingSum(DAY, "1"),
        count_30d=TrailingSum(MONTH, "1"),
        failed_24h=TrailingSum(DAY, "failed"),
        merchants_24h=TrailingSum(DAY, enters="opens_spell", leaves="ends_spell"),
        amount_30d=TrailingSum(MONTH, "cents"),
    ).withColumn("amount_30d", as_money("amount_30d"))
