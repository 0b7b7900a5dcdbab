"""Business rules over the columns `amount`, `status` and `is_suspicious`."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, when

# Anomaly thresholds for all payments and for failed payments, respectively.
LARGE_AMOUNT = 5000
LARGE_FAILED_AMOUNT = 100

# Default reason for a payment that matches no anomaly rule.
NO_ANOMALY = "unknown"


def has_status(status: str) -> Column:
    """Return whether the status matches exactly; a null status yields false."""
    return col("status").eqNullSafe(status)


def first_matching_rule(conditions: dict[str, Column]) -> Column:
    """Return the name of the first true condition, or null if none matches."""
    return coalesce(*(when(condition, name) for name, condition in conditions.items()))


def anomaly_rules(amount_limit: float = LARGE_AMOUNT) -> dict[str, Column]:
    """Map each anomaly reason to its condition, in priority order."""
    amount = col("amount")
    return {
        "large_amount": amount > amount_limit,
        "large_failed": has_status("failed") & (amount > LARGE_FAILED_AMOUNT),
        "flagged_by_system": col("is_suspicious"),
    }


def is_anomaly(amount_limit: float = LARGE_AMOUNT) -> Column:
    """Return whether any rule matches, in a form that supports Parquet predicate pushdown."""
    is_large, is_large_failed, is_flagged = anomaly_rules(amount_limit).values()
    return is_large | is_large_failed | is_flagged


def anomaly_reason() -> Column:
    """Return the name of the first matching anomaly rule, or `NO_ANOMALY`."""
    return coalesce(first_matching_rule(anomaly_rules()), lit(NO_ANOMALY))
