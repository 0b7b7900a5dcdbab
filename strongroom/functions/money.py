"""Exact monetary arithmetic. Producers send doubles, whose sums depend on the order of addition.

Ingestion accepts any finite amount, even one that overflows `MONEY_TYPE`. Such an amount is summed
as an out-of-range sentinel. Its row is still counted, only the sums that include it become null,
and retracting it restores them.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, format_string, isnotnull, lit, when

MONEY_TYPE = "decimal(20,2)"
CENTS_SUM_TYPE = "decimal(37,2)"

_OVERFLOW_SENTINEL = Decimal(10**24)


def to_cents(amount_col: str = "amount") -> Column:
    """Round an amount half up to cents for arithmetic. Use `as_money` on the final result."""
    return coalesce(
        col(amount_col).try_cast(MONEY_TYPE),
        when(isnotnull(amount_col), lit(_OVERFLOW_SENTINEL)),
    )


def as_money(cents: Column | str) -> Column:
    """Cast a calculated amount to `MONEY_TYPE`, returning null on overflow."""
    return (col(cents) if isinstance(cents, str) else cents).try_cast(MONEY_TYPE)


def cents_sum(cents: Column | str) -> Column:
    """Return the exact sum of a group's amounts for further arithmetic, or zero if it has none."""
    return coalesce(F.sum(cents), lit(0))


def money_sum(cents: Column | str) -> Column:
    """Return `cents_sum` cast to `MONEY_TYPE`, or null on overflow."""
    return as_money(cents_sum(cents))


def format_amount(amount_col: str = "amount") -> Column:
    """Format an amount column as a plain string with two decimal places.

    Ingestion accepts any finite amount, so one that overflows the widest decimal falls back to
    the slower `format_string` instead of failing every later load.
    """
    as_decimal = col(amount_col).try_cast("decimal(38,2)").cast("string")
    overflow_fallback = when(isnotnull(amount_col), format_string("%.2f", amount_col))
    return coalesce(as_decimal, overflow_fallback)
