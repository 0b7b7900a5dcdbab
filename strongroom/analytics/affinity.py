"""Exact top-k similar merchants by the Jaccard similarity of their customer sets.

Generating merchant pairs is quadratic in a customer's breadth (number of distinct merchants), so
it is only done for "narrow" customers, whose breadth is bounded. "Wide" customers, who may pay
every merchant, are counted by intersecting bitmaps for the existing candidate pairs. Those pairs
give each merchant a similarity threshold. Wide customers then generate only the extra candidates
that could still reach it, using the prefix, position and size filters of Xiao et al. (2008).
The cost remains quadratic for many small merchants that differ only in random wide customers.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    bit_xor,
    col,
    collect_list,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    min_by,
    posexplode,
    sequence,
    sort_array,
    stack,
    struct,
    when,
    xxhash64,
)

from strongroom.operators.fanout import fan_out_join
from strongroom.operators.joins import skew_join
from strongroom.operators.ordered import row_number, with_window_measures
from strongroom.operators.pick import top_per_key
from strongroom.sources.scratch import materialize

MIN_SHARED = 2
NARROW_BREADTH = 64

# Seed candidates scored per top-k slot to set the similarity threshold before the search.
TRIALS_PER_PLACE = 6

_PAIR = ["merchant_id", "other_merchant_id"]

# Floating-point tolerance, so that a pair exactly at the threshold is not pruned.
_ROUNDING = 1e-9


def get_similar_merchants(
    raw: DataFrame, count: int, narrow_breadth: int = NARROW_BREADTH
) -> DataFrame:
    """Return each merchant's top `count` matches among those sharing at least `MIN_SHARED` customers.

    `narrow_breadth` shifts work between pairwise and bitmap counting and never changes the result.
    """
    customer_merchants = materialize(
        raw.select("customer_id", "merchant_id").distinct()
    )
    merchant_sizes = materialize(
        customer_merchants.groupBy("merchant_id").agg(F.count("*").alias("size"))
    )
    breadths = customer_merchants.groupBy("customer_id").agg(
        F.count("*").alias("breadth")
    )
    wide_customers = materialize(breadths.filter(col("breadth") > narrow_breadth))

    narrow = skew_join(customer_merchants, wide_customers, ["customer_id"], "left_anti")
    overlaps = _count_narrow_overlaps(narrow)
    if wide_customers.isEmpty():
        return _rank(overlaps, merchant_sizes, count)

    wide = materialize(
        skew_join(customer_merchants, _rank_by_breadth(wide_customers), ["customer_id"])
    )
    bitmaps = materialize(_build_bitmaps(wide))
    profiles = materialize(
        _build_wide_profiles(bitmaps).join(merchant_sizes, "merchant_id")
    )
    seed_pairs = _get_sorted_neighbour_pairs(profiles, TRIALS_PER_PLACE * count)
    candidates = overlaps.unionByName(seed_pairs.withColumn("shared", lit(0)))
    candidates = materialize(
        candidates.groupBy(*_PAIR).agg(F.max("shared").alias("shared"))
    )
    known_overlaps = materialize(_add_wide_overlaps(candidates, bitmaps, profiles))

    thresholds = _rank(known_overlaps, merchant_sizes, count).filter(
        col("affinity_rank") == count
    )
    new_candidates = (
        proposals(wide, profiles, thresholds, count)
        .distinct()
        .join(known_overlaps, _PAIR, "left_anti")
    )
    new_candidates = materialize(new_candidates.withColumn("shared", lit(0)))
    return _rank(
        known_overlaps.unionByName(
            _add_wide_overlaps(new_candidates, bitmaps, profiles)
        ),
        merchant_sizes,
        count,
    )


def _count_narrow_overlaps(customer_merchants: DataFrame) -> DataFrame:
    """Count the narrow customers `shared` by each merchant pair, with the smaller id first."""
    baskets = customer_merchants.groupBy("customer_id").agg(
        sort_array(collect_list("merchant_id")).alias("basket")
    )
    remaining_merchants = expr("slice(basket, place + 2, size(basket))")
    return (
        baskets.select("basket", posexplode("basket").alias("place", "merchant_id"))
        .select("merchant_id", explode(remaining_merchants).alias("other_merchant_id"))
        .groupBy(*_PAIR)
        .agg(F.count("*").alias("shared"))
    )


def _join_merchant_column(
    pairs: DataFrame, merchants: DataFrame, column: str
) -> DataFrame:
    """Look up a column for both merchants of each pair; the second becomes `other_<column>`."""
    lookup = merchants.select("merchant_id", column)
    other_lookup = lookup.toDF("other_merchant_id", f"other_{column}")
    joined = skew_join(pairs, lookup, ["merchant_id"])
    return skew_join(joined, other_lookup, ["other_merchant_id"], like=pairs)


def _rank(overlaps: DataFrame, merchant_sizes: DataFrame, count: int) -> DataFrame:
    pairs_with_sizes = _join_merchant_column(
        materialize(overlaps.filter(col("shared") >= MIN_SHARED)),
        merchant_sizes,
        "size",
    )
    symmetric_pairs = pairs_with_sizes.select(
        stack(lit(2), *_PAIR, *reversed(_PAIR)).alias(*_PAIR),
        col("shared").alias("shared_customers"),
        expr("shared / (size + other_size - shared) as similarity"),
    )
    order = [desc("similarity"), "other_merchant_id"]
    return top_per_key(
        symmetric_pairs, ["merchant_id"], order, count, "affinity_rank"
    ).select(
        "merchant_id",
        "affinity_rank",
        "other_merchant_id",
        "shared_customers",
        "similarity",
    )


def _normalize_pair_order(pairs: DataFrame) -> DataFrame:
    return pairs.select(least(*_PAIR), greatest(*_PAIR)).toDF(*_PAIR)


def _add_row_number(df: DataFrame, *order: str) -> DataFrame:
    """Add a global row number as `turn`."""
    return materialize(
        with_window_measures(
            df.withColumn("everything", lit(0)),
            ["everything"],
            order,
            turn=row_number(),
        )
    )


def _rank_by_breadth(customers: DataFrame) -> DataFrame:
    with_sort_key = customers.withColumn("order", -col("breadth"))
    return _add_row_number(with_sort_key, "order", "customer_id").select(
        "customer_id", "turn"
    )


def _build_bitmaps(wide: DataFrame) -> DataFrame:
    """Build a sparse bitmap of each merchant's wide customers, one row per non-empty 64-bit block."""
    bit = expr("shiftleft(1L, int(turn % 64))")
    blocks = wide.groupBy("merchant_id", expr("turn div 64").alias("block"))
    return blocks.agg(bit_or(bit).alias("bits"))


def _build_wide_profiles(bitmaps: DataFrame) -> DataFrame:
    """Compute the size and a 128-bit fingerprint of each merchant's set of wide customers."""
    hash_parts = (
        bit_xor(xxhash64(lit(salt), "block", "bits")).alias(salt) for salt in "ab"
    )
    return bitmaps.groupBy("merchant_id").agg(
        F.sum(bit_count("bits")).alias("wide_count"),
        struct(*hash_parts).alias("clientele"),
        F.min("block").alias("first_block"),
        min_by("bits", "block").alias("first_bits"),
    )


def _get_sorted_neighbour_pairs(profiles: DataFrame, count: int) -> DataFrame:
    """Pair each merchant with the next `count` in bitmap order, as neighbours tend to be similar."""
    eligible = profiles.filter(col("wide_count") >= MIN_SHARED)
    numbered = _add_row_number(
        eligible, "first_block", "first_bits", "size", "merchant_id"
    )
    neighbour_positions = explode(sequence(col("turn") + 1, col("turn") + count)).alias(
        "turn"
    )
    neighbours = numbered.selectExpr("turn", "merchant_id as other_merchant_id")
    return _normalize_pair_order(
        numbered.select("merchant_id", neighbour_positions).join(neighbours, "turn")
    )


def proposals(
    wide: DataFrame, profiles: DataFrame, bars: DataFrame, count: int
) -> DataFrame:
    """Generate all candidate pairs that could reach the top `count` on wide customers alone.

    Each merchant's similarity threshold in `bars` implies a minimum overlap. With wide customers
    sorted by descending breadth, the last shared one has a position (`place`) of at least that
    overlap for both merchants, so earlier positions can be pruned. Among merchants with identical
    wide customers, only the `count + 1` smallest can be another merchant's top matches.
    """
    positions = materialize(
        with_window_measures(
            wide, ["merchant_id"], ["turn"], stored=True, place=row_number()
        )
    )
    merchant_thresholds = profiles.join(bars, "merchant_id", "left").select(
        "merchant_id", "size", "similarity"
    )
    probes = (
        skew_join(positions, materialize(merchant_thresholds), ["merchant_id"])
        .filter(f"place >= greatest({MIN_SHARED}, floor(similarity * size))")
        .drop("turn")
    )
    eligible = profiles.filter(col("wide_count") >= MIN_SHARED)
    smallest_merchants = top_per_key(
        eligible, ["clientele"], ["size", "merchant_id"], count + 1, "rank"
    )
    inverted_index = (
        skew_join(
            positions, smallest_merchants.select("merchant_id", "size"), ["merchant_id"]
        )
        .filter(col("place") >= MIN_SHARED)
        .select("customer_id", "merchant_id", "size", "place")
        .toDF("customer_id", "other_merchant_id", "other_size", "other_place")
    )
    min_overlap = expr(
        "zeroifnull(similarity / (1 + similarity) * (size + other_size))"
    )
    return _normalize_pair_order(
        fan_out_join(probes, materialize(inverted_index), ["customer_id"], like=wide)
        .filter("merchant_id != other_merchant_id")
        .filter(least("place", "other_place") >= min_overlap * (1 - _ROUNDING))
    )


def _add_wide_overlaps(
    pairs: DataFrame, bitmaps: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Add each pair's common wide customers to `shared`, probing with the smaller set's bitmap blocks."""
    first_is_smaller = col("wide_count") <= col("other_wide_count")
    ids_by_size = when(first_is_smaller, array(*_PAIR)).otherwise(
        array(*reversed(_PAIR))
    )
    oriented_pairs = _join_merchant_column(pairs, profiles, "wide_count").select(
        *_PAIR, ids_by_size[0].alias("poorer"), ids_by_size[1].alias("richer")
    )
    smaller_bitmaps = bitmaps.selectExpr("merchant_id poorer", "block", "bits")
    probes = materialize(
        fan_out_join(materialize(oriented_pairs), smaller_bitmaps, ["poorer"])
    )
    larger_bitmaps = bitmaps.selectExpr(
        "merchant_id richer", "block", "bits other_bits"
    )
    matched_blocks = skew_join(probes, larger_bitmaps, ["richer", "block"])
    return (
        pairs.unionByName(
            matched_blocks.selectExpr(*_PAIR, "bit_count(bits & other_bits) as shared")
        )
        .groupBy(*_PAIR)
        .agg(F.sum("shared").alias("shared"))
    )
