"""Exact duplicates by two-pass Bloom filtering, in built-in functions alone.

The first pass finds the filter cells that more than one text hash hits. The second tests every row
against them: only rows that may be repeated are shuffled, and all others pass straight through.

Texts are equal if they are identical without their ASCII white space; null counts as empty. Of
equal texts the longest stays, and of those the one with the smallest `doc_id`, null coming last. Of
a repeated row one copy stays. Texts of any length are hashed whole, and no rows give no rows.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    length,
    lit,
    monotonically_increasing_id,
    replace,
    sha2,
    struct,
)

from strongroom.llm.bloom import MAX_FILTER_BYTES, BloomFilter, deduplicate_by_key
from strongroom.llm.tables import WHITE_SPACE, nulls_last
from strongroom.operators.joins import skew_join
from strongroom.sources.scratch import materialize


def drop_exact_duplicates(
    docs: DataFrame, max_filter_bytes: int = MAX_FILTER_BYTES
) -> DataFrame:
    """The documents that stay, with all their columns, whatever those are called."""
    return deduplicate_by_key(docs, _text_digest(), _dedup_sort_key(), max_filter_bytes)


def find_exact_duplicate_groups(
    docs: DataFrame, max_filter_bytes: int = MAX_FILTER_BYTES
) -> DataFrame:
    """Per row: `doc_id`, the `keep_id` that stays for it, `group_size`, `kept`, `text_sha256`."""
    digests = materialize(
        docs.select(
            "doc_id",
            _text_digest().alias("text_sha256"),
            struct(_dedup_sort_key(), monotonically_increasing_id(), "doc_id").alias(
                "rank"
            ),
        )
    )
    digest = col("text_sha256")
    repeats = BloomFilter.of_repeats(digests, digest, max_filter_bytes)
    unique, suspects = repeats.split(digests, digest)

    suspects = materialize(suspects)
    groups = suspects.groupBy(digest).agg(
        F.min("rank").alias("best"), count("*").alias("group_size")
    )
    grouped = skew_join(suspects, materialize(groups), ["text_sha256"])
    alone = unique.withColumns(
        {"best": col("rank"), "group_size": lit(1).cast("bigint")}
    )
    return alone.unionByName(grouped).selectExpr(
        "doc_id",
        "best.doc_id as keep_id",
        "group_size",
        "rank = best as kept",
        "text_sha256",
    )


def _text_digest() -> Column:
    # Several times faster than one regular expression.
    squeezed = reduce(replace, map(lit, WHITE_SPACE), coalesce("text", lit("")))
    return sha2(squeezed, 256)


def _dedup_sort_key() -> Column:
    return struct(-coalesce(length("text"), lit(0)), nulls_last("doc_id"))
