"""Hash keys, which identify Data Vault entities, and hashdiffs, which detect attribute changes."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    lit,
    lower,
    md5,
    octet_length,
    substr,
    unhex,
    when,
    xxhash64,
)

# Placeholder for a null business key.
UNKNOWN_KEY = "UNKNOWN"


def hash_key(business_key: str) -> Column:
    """Return the lowercase hex MD5 of a business key column, preserving nulls."""
    return md5(col(business_key).cast("string"))


def null_safe_hash_key(business_key: str) -> Column:
    """Return `hash_key`, falling back to the hash of `UNKNOWN_KEY` for null keys."""
    return coalesce(hash_key(business_key), md5(lit(UNKNOWN_KEY)))


def hashdiff(*attributes: Column | str, separator: str = "") -> Column:
    """Return the MD5 of concatenated string attributes, treating nulls as empty strings.

    The vault uses no separator, so ("ab", "c") and ("a", "bc") collide. Pass a separator when
    hashdiffs do not need to match those already stored.
    """
    return md5(array_join(array(*attributes), separator, null_replacement=""))


def compact_key(name: str) -> Column:
    """Pack hex hash keys into 16 bytes to reduce shuffle size. The result is not readable text.

    Other strings of 16 bytes or more are prefixed so that distinct values cannot collide.
    """
    key = col(name)
    is_hash = (octet_length(key) == 32) & (lower(F.hex(unhex(key))) == key)
    return (
        when(is_hash, unhex(key).cast("string"))
        .when(octet_length(key) >= 16, concat(lit("."), key))
        .otherwise(key)
        .alias(name)
    )


def expand_key(name: str) -> Column:
    """Restore a column encoded by `compact_key`."""
    key = col(name)
    return (
        when(octet_length(key) == 16, lower(F.hex(key)))
        .when(octet_length(key) > 16, substr(key, lit(2)))
        .otherwise(key)
        .alias(name)
    )


def fingerprint(*columns: str) -> Column:
    """Return a 64-bit hash for null-safe comparison of rows that share a key."""
    # Hash each column separately, since a multi-column hash skips nulls and loses their position.
    return xxhash64(*map(xxhash64, columns))
