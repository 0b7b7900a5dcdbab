"""String normalisation for comparisons.

Only leading and trailing spaces and ASCII case are ignored. Unicode case folding would conflate
distinct IDs and names, such as "STRASSE" and "straße".
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import col, isnotnull, translate, trim


def trimmed_lower(column: Column | str) -> Column:
    """Trim spaces and convert ASCII letters to lowercase."""
    return translate(trim(column), ascii_uppercase, ascii_lowercase)


def trimmed_upper(column: Column | str) -> Column:
    """Trim spaces and convert ASCII letters to uppercase."""
    return translate(trim(column), ascii_lowercase, ascii_uppercase)


def is_non_empty(column: str) -> Column:
    """Return whether a string column is neither null nor empty."""
    return isnotnull(column) & (col(column) != "")
