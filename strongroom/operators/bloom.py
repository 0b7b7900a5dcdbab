"""A blocked Bloom filter stored as a DataFrame, so it does not have to fit on a single machine.

Each id hashes to one block of eight 64-bit words and sets one bit per word (Putze, Sanders and
Singler, 2007). Each block is a row, so the filter is built by aggregation and probed with a join.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import approx_count_distinct, expr, lit, pmod, xxhash64

WORD_COLUMNS = tuple(f"word_{index}" for index in range(8))
BYTES_PER_BLOCK = 8 * (len(WORD_COLUMNS) + 1)

# Two bytes per id, for a false positive rate of about 0.1%.
IDS_PER_BLOCK = 32


def estimate_block_count(df: DataFrame, column: str) -> int:
    """Estimate the number of blocks needed for a column's distinct values."""
    (distinct_count,) = df.agg(approx_count_distinct(column)).first()
    return distinct_count // IDS_PER_BLOCK + 1


def block_index(column: str, block_count: int) -> Column:
    """Return the `block` index that a column's value hashes to."""
    return pmod(xxhash64(column), lit(block_count)).alias("block")


def build_blocks(df: DataFrame, column: str, block_count: int) -> DataFrame:
    """Build a column's Bloom filter as rows of `block` and `WORD_COLUMNS`, omitting empty blocks."""
    words = (
        expr(f"bit_or({_bit_mask_sql(column, word)}) as {word}")
        for word in WORD_COLUMNS
    )
    return df.groupBy(block_index(column, block_count)).agg(*words)


def might_contain(column: str) -> Column:
    """Test membership on rows joined to their block. False means the value is definitely absent."""
    all_bits_set = " and ".join(
        f"({word} & {_bit_mask_sql(column, word)}) != 0" for word in WORD_COLUMNS
    )
    return expr(f"coalesce({all_bits_set}, false)")


def _bit_mask_sql(column: str, word: str) -> str:
    return f"shiftleft(1L, int(xxhash64('{word}', {column}) & 63))"
