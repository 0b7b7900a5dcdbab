"""Size-bounded blocked Bloom filters that let most rows of a corpus skip a shuffle.

A filter is a table of 4 KB bitmap pages, with all bits for a key in a single page. It is built with
an aggregation and probed with a broadcast join, using only built-in functions. A filter that would
exceed its size limit is folded into fewer pages, adding false positives but no false negatives.
"""

from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bitmap_construct_agg,
    broadcast,
    col,
    conv,
    explode,
    getbit,
    min_by,
    shiftright,
    struct,
    substring,
    to_json,
    xxhash64,
)

from strongroom.sources.scratch import materialize

MAX_FILTER_BYTES = 256 << 20

_PAGE_ADDRESS_BITS = 15
_PAGE_BITS = 1 << _PAGE_ADDRESS_BITS
_PROBES = 3

# Counting is sparse (only occupied cells use space), so the address space can be large.
_COUNTED_CELLS_PER_ROW = 64
# With 1/8 of the bits set, the false positive rate is about 0.2%.
_BITS_PER_SET_CELL = 8


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter materialized as (`page`, `bits`) rows. Empty pages are omitted."""

    pages: DataFrame
    page_count: int

    @classmethod
    def of(
        cls, df: DataFrame, key: Column, max_bytes: int = MAX_FILTER_BYTES
    ) -> "BloomFilter":
        """Build a filter containing all keys of a materialized DataFrame."""
        page_count = _bounded_page_count(df.count() * _PROBES, max_bytes)
        return cls._of_cells(_hash_to_cells(df, key, page_count), page_count)

    @classmethod
    def of_repeats(
        cls, df: DataFrame, key: Column, max_bytes: int = MAX_FILTER_BYTES
    ) -> "BloomFilter":
        """Build a filter containing every duplicate key, from cells that multiple rows hash to."""
        counted_pages = _page_count(df.count() * _COUNTED_CELLS_PER_ROW)
        cell_counts = (
            _hash_to_cells(df, key, counted_pages).groupBy("page", "bit").count()
        )
        repeated_cells = materialize(cell_counts.filter("count > 1").drop("count"))
        page_count = min(
            counted_pages, _bounded_page_count(repeated_cells.count(), max_bytes)
        )
        return cls._of_cells(repeated_cells, page_count)

    @classmethod
    def _of_cells(cls, cells: DataFrame, page_count: int) -> "BloomFilter":
        by_page = cells.groupBy(col("page").bitwiseAND(page_count - 1).alias("page"))
        return cls(
            materialize(by_page.agg(bitmap_construct_agg("bit").alias("bits"))),
            page_count,
        )

    def split(self, df: DataFrame, key: Column) -> tuple[DataFrame, DataFrame]:
        """Split rows by key into (definite non-matches, possible matches) without a shuffle."""
        hashed = df.select(struct("*").alias("row"), xxhash64(key).alias("hash"))
        might_contain = reduce(
            and_,
            map(_is_set, _bit_positions()),
            _page_index(self.page_count) == col("page"),
        )
        non_matches, candidates = (
            hashed.join(broadcast(self.pages), might_contain, join_type).select("row.*")
            for join_type in ("left_anti", "left_semi")
        )
        return non_matches, candidates


def deduplicate_by_key(
    df: DataFrame, key: Column, order_by: Column, max_bytes: int = MAX_FILTER_BYTES
) -> DataFrame:
    """Keep the first row per key by `order_by`, shuffling only possible duplicates."""
    unique_rows, candidates = BloomFilter.of_repeats(df, key, max_bytes).split(df, key)
    keyed = candidates.select(
        key.alias("key"), order_by.alias("order"), struct("*").alias("row")
    )
    return unique_rows.union(get_first_row_per_key(keyed))


def get_first_row_per_key(candidates: DataFrame) -> DataFrame:
    """Unpack the first `row` per `key` by `order`. A hot key shuffles one row per input task."""
    # Break ties by content hash so the result is deterministic across task retries.
    sort_key = struct("order", xxhash64(to_json("row")))
    return (
        candidates.groupBy("key")
        .agg(min_by("row", sort_key).alias("row"))
        .select("row.*")
    )


def anti_join(df: DataFrame, key: Column, excluded_keys: DataFrame) -> DataFrame:
    """Return rows whose key is not in the single-column `excluded_keys` DataFrame.

    Rows are prefiltered with a Bloom filter, so only possible matches are shuffled.
    """
    excluded_keys = materialize(excluded_keys.toDF("key").distinct())
    non_matches, candidates = BloomFilter.of(excluded_keys, col("key")).split(df, key)
    keyed = candidates.select(key.alias("key"), struct("*").alias("row"))
    return non_matches.union(
        keyed.join(excluded_keys, "key", "left_anti").select("row.*")
    )


def _page_count(num_bits: int) -> int:
    """Return a power-of-two page count, so a filter can be shrunk by dropping address bits."""
    return 1 << (num_bits // _PAGE_BITS).bit_length()


def _bounded_page_count(num_set_cells: int, max_bytes: int) -> int:
    max_pages = max(1, _page_count(max_bytes * 8) // 2)
    return min(_page_count(num_set_cells * _BITS_PER_SET_CELL), max_pages)


def _hash_to_cells(df: DataFrame, key: Column, page_count: int) -> DataFrame:
    bit = explode(array_distinct(array(*_bit_positions())))
    hashes = df.select(xxhash64(key).alias("hash"))
    return hashes.select(_page_index(page_count).alias("page"), bit.alias("bit"))


def _page_index(page_count: int) -> Column:
    return xxhash64("hash").bitwiseAND(page_count - 1)


def _bit_positions() -> list[Column]:
    shifted_hashes = (
        shiftright("hash", probe * _PAGE_ADDRESS_BITS) for probe in range(_PROBES)
    )
    return [shifted_hash.bitwiseAND(_PAGE_BITS - 1) for shifted_hash in shifted_hashes]


def _is_set(bit: Column) -> Column:
    byte = substring("bits", shiftright(bit, 3).cast("int") + 1, 1)
    return (
        getbit(conv(F.hex(byte), 16, 10).cast("int"), bit.bitwiseAND(7).cast("int"))
        == 1
    )
