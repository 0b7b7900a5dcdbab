"""Mix sources to target weights using pivotal dependent rounding (Deville and Tillé, 1998).

A source sampled at a rate of 1.4 contributes every document once, plus a second copy with
probability 0.4. These draws are not independent: two documents with fractional probabilities
randomly exchange probability mass, preserving their expected word counts, until one reaches 0 or 1.
Each leaf of a reduction tree does this for about a thousand documents and passes the one left
undecided to its parent, as does every node above. The last is rounded to the nearest integer, so a
source misses its target by at most half a document, and no task has to hold a whole source.

Sizes are word counts, with no limit on text length. Null or empty texts have size 0 and are never
sampled. A null source is treated as its own source, and IDs may be null. Rows with the same ID,
source and text all count towards the size and share one draw. Draws depend only on content and
seed, so results are deterministic regardless of partitioning. Empty input gives empty output.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    nanvl,
    pmod,
    regexp_count,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
)

from strongroom.llm.batches import ship_library
from strongroom.llm.bloom import BloomFilter, anti_join
from strongroom.llm.tables import WHITE_SPACE, identity
from strongroom.operators.joins import skew_join
from strongroom.operators.ordered import row_number, with_window_measures
from strongroom.sources.scratch import materialize

_SAMPLING_KEY = ["origin", "lot"]


@dataclass(frozen=True, kw_only=True)
class MixConfig:
    """Settings for a mix of `share` times the corpus size, with at most `max_copies` per document.

    `fan_in` is the number of children per node in the reduction tree.
    """

    share: float = 1.0
    max_copies: int = 3
    seed: int = 0
    fan_in: int = 1024

    def __post_init__(self):
        if self.max_copies < 1:
            raise ValueError("max_copies must be at least 1")
        if self.fan_in < 2:
            raise ValueError("a reduction tree needs a fan_in of at least 2")


DEFAULT_MIX_CONFIG = MixConfig()


def assign_round_robin_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight` by cycling over `weights` in code point order, nulls last."""
    sources = docs.selectExpr(
        "source", "source is null as unnamed", "0 as corpus"
    ).distinct()
    ranked = with_window_measures(
        materialize(sources),
        ["corpus"],
        ["unnamed", "source"],
        stored=True,
        rank=row_number(),
    )
    weight_index = ((col("rank") - 1) % len(weights)).cast("int")
    return ranked.select("source", lit(list(weights))[weight_index].alias("weight"))


def plan_mix(
    docs: DataFrame, weights: DataFrame, config: MixConfig = DEFAULT_MIX_CONFIG
) -> DataFrame:
    """Return each row's `doc_id`, `size`, `source_size`, source `target` and words `taken`.

    Also returns `source` and `copies`. `weights` maps each `source` to a `weight`; sources without
    a positive weight are not sampled. A source's shortfall is redistributed to the rest by weight.
    """
    return _build_sampling_plan(docs, weights, config).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies taken",
        "origin.source",
        "copies",
    )


def mix(
    docs: DataFrame, weights: DataFrame, config: MixConfig = DEFAULT_MIX_CONFIG
) -> DataFrame:
    """Repeat each document as many times as `plan_mix` specifies, preserving arbitrary columns.

    Each document is exploded into all its possible copies. One Bloom filter holds the selected
    copies and another the rejected ones, so a text is shuffled only if it matches both.
    """
    copy_num = explode(sequence(lit(1), lit(config.max_copies))).alias("turn")
    copy_key = struct(*_SAMPLING_KEY, "turn")
    plan = materialize(
        _build_sampling_plan(docs, weights, config).select(*_SAMPLING_KEY, "copies")
    ).select("*", copy_num)
    exploded = docs.select(
        *_sampling_key_columns(config), struct("*").alias("row")
    ).select("*", copy_num)
    _, candidates = BloomFilter.of(plan.filter("turn <= copies"), copy_key).split(
        exploded, copy_key
    )
    return anti_join(
        candidates, copy_key, plan.filter("turn > copies").select(copy_key)
    ).select("row.*")


def pivot(
    masses: Sequence[float], probs: Sequence[float], draws: Sequence[float]
) -> list[float]:
    """Round all but at most one inclusion probability to 0 or 1, using one uniform draw each.

    Preserves the expected value of each probability and the sum of mass times probability.
    """
    probs = list(probs)
    pending = None
    for current, draw in enumerate(draws):
        if not 0 < probs[current] < 1:
            continue
        if pending is None:
            pending = current
            continue
        supply = {i: masses[i] * probs[i] for i in (pending, current)}
        capacity = {i: masses[i] * (1 - probs[i]) for i in (pending, current)}
        to_pending = min(capacity[pending], supply[current])
        to_current = min(capacity[current], supply[pending])
        dst, src = (
            (pending, current)
            if draw * (to_pending + to_current) < to_current
            else (current, pending)
        )
        if capacity[dst] <= supply[src]:
            probs[dst], probs[src] = 1.0, (supply[src] - capacity[dst]) / masses[src]
        else:
            probs[dst], probs[src] = (supply[dst] + supply[src]) / masses[dst], 0.0
        pending = next((i for i in (pending, current) if 0 < probs[i] < 1), None)
    return probs


def _sampling_key_columns(config: MixConfig) -> list[Column]:
    # Wrapping the source in a struct makes the join key null-safe.
    row_hash = xxhash64(lit(config.seed), identity("text", "source"))
    return [struct("source").alias("origin"), row_hash.alias("lot")]


def _build_sampling_plan(
    docs: DataFrame, weights: DataFrame, config: MixConfig
) -> DataFrame:
    word_count = coalesce(regexp_count("text", lit(f"[^{WHITE_SPACE}]+")), lit(0))
    doc_sizes = materialize(
        docs.select(
            "doc_id",
            *_sampling_key_columns(config),
            word_count.cast("bigint").alias("size"),
        )
    )
    sources = _compute_source_targets(doc_sizes, weights, config)
    doc_rates = materialize(skew_join(doc_sizes, sources, ["origin"]))

    extra_prob = col("rate") - floor("rate")
    n_leaves = ceil(col("source_rows") / config.fan_in)
    undecided = (
        doc_rates.filter((col("size") > 0) & (extra_prob > 0))
        .groupBy(
            *_SAMPLING_KEY,
            pmod("lot", n_leaves).alias("node"),
            extra_prob.alias("chance"),
        )
        .agg(F.sum("size").alias("mass"))
    )
    (max_leaves,) = sources.agg(F.max(n_leaves)).first()
    rounded_up = _tree_reduce_samples(
        undecided, max_leaves or 1, config.fan_in
    ).withColumn("extra", lit(1))

    copies = when(col("size") > 0, floor("rate") + coalesce("extra", lit(0))).otherwise(
        0
    )
    plan = skew_join(doc_rates, rounded_up, _SAMPLING_KEY, "left")
    return plan.withColumn("copies", copies.cast("int"))


def _compute_source_targets(
    doc_sizes: DataFrame, weights: DataFrame, config: MixConfig
) -> DataFrame:
    """Compute each source's `target` word count and sampling `rate` by water-filling."""
    source_weights = weights.groupBy(struct("source").alias("origin")).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    sources = materialize(
        doc_sizes.groupBy("origin")
        .agg(F.sum("size").alias("source_size"), count("*").alias("source_rows"))
        .join(source_weights, "origin", "left")
        .withColumn("weight", greatest(nanvl("weight", lit(0.0)), lit(0.0)))
    )
    capacity = (col("source_size") * config.max_copies).cast("double")

    # Raise the words per unit of weight until no additional source reaches its capacity.
    words_per_weight, prev_n_full = 0.0, None
    while True:
        is_full = col("weight") * words_per_weight >= capacity
        n_full, remaining_words, remaining_weight = sources.agg(
            count_if(is_full),
            F.sum("source_size") * config.share
            - F.sum(when(is_full, capacity).otherwise(0)),
            F.sum(when(~is_full, col("weight"))),
        ).first()
        if n_full == prev_n_full or not remaining_weight:
            break
        words_per_weight = max(words_per_weight, remaining_words / remaining_weight)
        prev_n_full = n_full

    target = least(col("weight") * words_per_weight, capacity)
    rate = coalesce(try_divide(target, "source_size"), lit(0.0))
    return sources.withColumns({"target": target, "rate": rate}).drop("weight")


def _tree_reduce_samples(undecided: DataFrame, n_nodes: int, fan_in: int) -> DataFrame:
    """Run pivotal sampling up each source's reduction tree and return the keys rounded to 1."""
    ship_library(undecided.sparkSession)
    rounded_up = []
    while True:
        level_input = undecided.withColumn("height", lit(len(rounded_up)))
        sampled = materialize(
            level_input.groupBy("origin.source", "node").applyInArrow(
                _sample_node, level_input.schema
            )
        )
        if n_nodes == 1:
            rounded_up.append(sampled.filter("chance >= 0.5"))
            return reduce(DataFrame.union, rounded_up).select(*_SAMPLING_KEY)
        rounded_up.append(sampled.filter("chance >= 1"))
        undecided = sampled.filter("chance > 0 and chance < 1")
        undecided = undecided.withColumn("node", expr(f"node div {fan_in}"))
        n_nodes = -(-n_nodes // fan_in)


def _sample_node(node: pa.Table) -> pa.Table:
    # Round large documents first so that smaller ones can absorb the rounding error.
    node = node.sort_by([("mass", "descending"), ("lot", "ascending")])
    seed = [node["height"][0].as_py(), node["lot"][0].as_py() % (1 << 64)]
    draws = np.random.default_rng(seed).random(len(node)).tolist()
    probs = pivot(node["mass"].to_pylist(), node["chance"].to_pylist(), draws)
    return node.set_column(
        node.schema.get_field_index("chance"), node.field("chance"), [probs]
    )
