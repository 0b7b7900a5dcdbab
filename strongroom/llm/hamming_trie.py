"""Link 64-bit fingerprints within a small Hamming distance using a self-join of binary tries.

The trie is traversed in pairs of nodes. A pair's distance grows by one whenever its nodes take
different branches, and pairs that exceed the maximum are pruned along with their descendants.

To distribute the join, the bits are split into `max_distance + 1` bands, so any matching pair is
identical in at least one band. Using that band as the trie prefix adds no distance, so the
subtries below it can be joined independently. A subtrie that is still too large for one task is
split again in the same way, so no link is lost and no task is overloaded.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, pmod, xxhash64

from strongroom.llm.batches import ship_library
from strongroom.llm.words import prefix_sums
from strongroom.operators.joins import skew_join
from strongroom.session import get_shuffle_partitions
from strongroom.sources.scratch import materialize

MAX_TRIE_SIZE = 100_000

_PAIRS_PER_STEP = 1 << 15
_TRIE_KEY = ["top_bits", "top"]


def find_hamming_links(
    fingerprints: DataFrame, max_distance: int, max_trie_size: int = MAX_TRIE_SIZE
) -> DataFrame:
    """Return (`fingerprint`, `other`) edges among distinct, materialized `fingerprint` values.

    The edges form the same connected components as all pairs within `max_distance` bits. A dense
    cluster has far more pairs than members, so each task emits only a star graph per cluster.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("max_distance must be from 0 to 63")
    spark = fingerprints.sparkSession
    ship_library(spark)

    def find_forest_links(forest: pa.Table) -> pa.Table:
        values, prefixes = (forest[name].to_numpy() for name in ("fingerprint", "top"))
        order = np.lexsort((values.view(np.uint64), prefixes))
        values, prefixes = values[order], prefixes[order]
        roots = np.arange(len(values))
        for left, right in find_close_pairs(values, prefixes, max_distance):
            roots = _union_clusters(roots, left, right)
        is_linked = roots != np.arange(len(values))
        return pa.table(
            {"fingerprint": values[is_linked], "other": values[roots[is_linked]]}
        )

    n_buckets = max(
        get_shuffle_partitions(spark), fingerprints.count() // max_trie_size
    )
    tries_df = _partition_into_subtries(
        fingerprints, max_distance, max(max_trie_size, 1 << max_distance)
    )
    forests_df = tries_df.withColumn("forest", pmod(xxhash64("top"), lit(n_buckets)))
    return forests_df.groupBy("top_bits", "forest").applyInArrow(
        find_forest_links, "fingerprint long, other long"
    )


def find_close_pairs(
    values: np.ndarray, trie_ids: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of index pairs for all values in the same trie within `max_distance` bits.

    Values must be distinct and sorted by trie, then as unsigned integers, so that each node is an
    index range. All tries are traversed together, depth-first and in batches to bound memory.
    """
    _, starts, sizes = np.unique(trie_ids, return_index=True, return_counts=True)
    branching_bits = int(
        np.bitwise_or.reduce(values ^ np.repeat(values[starts], sizes))
    )
    zero_prefix_sums = [
        prefix_sums(values >> bit & 1 == 0).astype(np.int32)
        for bit in reversed(range(64))
        if branching_bits >> bit & 1
    ]
    roots = np.stack(
        [starts, starts + sizes, starts, starts + sizes, np.zeros_like(starts)]
    )
    stack = [(0, roots[:, sizes > 1].astype(np.int32))]
    while stack:
        depth, pairs = stack.pop()
        if depth == len(zero_prefix_sums):
            yield pairs[0], pairs[2]
            continue
        children = _expand_child_pairs(pairs, zero_prefix_sums[depth], max_distance)
        for start in range(0, children.shape[1], _PAIRS_PER_STEP):
            stack.append((depth + 1, children[:, start : start + _PAIRS_PER_STEP]))


def _expand_child_pairs(
    pairs: np.ndarray, zero_prefix_sums: np.ndarray, max_distance: int
) -> np.ndarray:
    """Return the child pairs that can still match. A pair is two index ranges and a distance."""
    left, left_end, right, right_end, distances = pairs
    left_split = left + zero_prefix_sums[left_end] - zero_prefix_sums[left]
    right_split = right + zero_prefix_sums[right_end] - zero_prefix_sums[right]
    children = np.concatenate(
        [
            [left, left_split, right, right_split, distances],
            [left_split, left_end, right_split, right_end, distances],
            [left, left_split, right_split, right_end, distances + 1],
            [left_split, left_end, right, right_split, distances + 1],
        ],
        axis=1,
    )
    left, left_end, right, right_end, distances = children
    is_non_empty = (left < left_end) & (right < right_end)
    # Exclude symmetric duplicates and single values paired with themselves.
    has_ordered_pair = left + 1 < right_end
    return children[:, is_non_empty & has_ordered_pair & (distances <= max_distance)]


def _union_clusters(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge each pair's clusters (union-find). `roots` maps an index to its cluster's smallest."""
    while (is_unmerged := roots[left] != roots[right]).any():
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def _partition_into_subtries(
    fingerprints: DataFrame, max_distance: int, max_size: int
) -> DataFrame:
    """Assign each fingerprint to all its subtries, keyed by mask `top_bits` and its value `top`."""
    pending_df = fingerprints.select(
        "fingerprint", lit(0).cast("long").alias("top_bits")
    )
    masks, assigned_dfs = {0}, []
    while True:
        extended = {mask: _extend_masks(mask, max_distance) for mask in masks}
        entries = (
            f"{mask}L, array({'L, '.join(map(str, extended[mask]))}L)" for mask in masks
        )
        pending_df = pending_df.selectExpr(
            "fingerprint", f"explode(map({', '.join(entries)})[top_bits]) as top_bits"
        ).withColumn("top", expr("fingerprint & top_bits"))
        sizes_df = pending_df.groupBy(*_TRIE_KEY).count()
        oversized_df = materialize(
            sizes_df.filter(col("count") > max_size).select(*_TRIE_KEY)
        )
        if oversized_df.isEmpty():
            return reduce(DataFrame.unionByName, assigned_dfs, pending_df)
        assigned_dfs.append(skew_join(pending_df, oversized_df, _TRIE_KEY, "left_anti"))
        pending_df = materialize(
            skew_join(pending_df, oversized_df, _TRIE_KEY, "left_semi")
        )
        masks = {
            mask for (mask,) in oversized_df.select("top_bits").distinct().collect()
        }


def _extend_masks(mask: int, max_distance: int) -> list[int]:
    """Extend `mask` with each band of its unused bits, returning signed integers.

    A pair within `max_distance` that agrees on `mask` also agrees on at least one extended mask.
    """
    bit_values = [1 << bit for bit in range(63)] + [-(1 << 63)]
    unused_bits = [bit_value for bit_value in bit_values if not mask & bit_value]
    n_bands = max_distance + 1
    return [mask + sum(unused_bits[band::n_bands]) for band in range(n_bands)]
