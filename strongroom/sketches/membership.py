"""Approximate membership tests that use a stored Bloom filter instead of the full set of IDs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from strongroom.operators import bloom
from strongroom.operators.joins import skew_join
from strongroom.sources.table import TableSpec

KNOWN_TRANSACTIONS = TableSpec(
    name="known_transactions",
    layer="summaries",
    columns=dict.fromkeys(["block", "block_count", *bloom.WORD_COLUMNS], "bigint"),
    key=("block",),
    order=("block",),
)


def build_bloom_filter(df: DataFrame, column: str) -> DataFrame:
    """Build a Bloom filter over a column, using the `KNOWN_TRANSACTIONS` schema."""
    block_count = bloom.estimate_block_count(df, column)
    blocks = bloom.build_blocks(df, column, block_count)
    return blocks.withColumn("block_count", lit(block_count))


def probe_bloom_filter(
    df: DataFrame, column: str, bloom_filter: DataFrame
) -> DataFrame:
    """Add `maybe_known`, which is false only if the value is definitely not in the filter."""
    (block_count,) = bloom_filter.select("block_count").head() or (1,)
    with_block = df.select("*", bloom.block_index(column, block_count))
    return skew_join(
        with_block, bloom_filter.drop("block_count"), ["block"], "left"
    ).select(*df.columns, bloom.might_contain(column).alias("maybe_known"))
