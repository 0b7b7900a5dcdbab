import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from strongroom.llm.jobs import source_mix
from strongroom.llm.mixing import (
    MixConfig,
    assign_round_robin_weights,
    mix,
    pivot,
    plan_mix,
)
from tests.llm.support import (
    CONFLICTING_COLUMN_NAMES,
    to_multiset,
    documents,
    make_edge_case_documents,
    prose,
    read_rows,
    run_concurrently,
    with_conflicting_columns,
    split_on_whitespace,
)
from tests.support import make_df


def compute_reference_targets(sizes):
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[rank % 3] for rank, source in enumerate(sources)}
    capped_targets = {}
    while True:
        size_per_weight = (sum(sizes.values()) - sum(capped_targets.values())) / sum(
            weights.values()
        )
        sources_over_cap = [
            source
            for source in weights
            if size_per_weight * weights[source] > 3 * sizes[source]
        ]
        if not sources_over_cap:
            return capped_targets | {
                source: size_per_weight * weight for source, weight in weights.items()
            }
        for source in sources_over_cap:
            capped_targets[source] = 3 * sizes[source]
            del weights[source]


def assert_meets_targets(plan, rows):
    doc_counts = Counter(
        (doc_id, source, len(split_on_whitespace(text)))
        for doc_id, text, _, source in rows
    )
    assert Counter((row.doc_id, row.source, row.size) for row in plan) == doc_counts
    rows_by_source = defaultdict(list)
    for row in plan:
        rows_by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in source_rows)
        for source, source_rows in rows_by_source.items()
    }
    for source, target in compute_reference_targets(sizes).items():
        source_rows = rows_by_source[source]
        max_size = max(
            row.size * doc_counts[row.doc_id, source, row.size] for row in source_rows
        )
        assert (
            abs(sum(row.taken for row in source_rows) - target) <= max_size / 2 + 1e-6
        )
        for row in source_rows:
            assert (row.source_size, row.target) == (
                sizes[source],
                pytest.approx(target),
            )
            assert row.taken == row.copies * row.size and row.copies <= 3
            assert (
                abs(row.copies - target / sizes[source]) < 1
                if row.size
                else row.copies == 0
            )


def test_pivotal_sampling_preserves_total_and_inclusion_probabilities():
    sizes = [50, 7, 7, 3, 20, 1]
    probabilities = [0.3, 0.9, 0.5, 1.0, 0.25, 0.6]
    trial_draws = np.random.default_rng(0).random((20_000, 6)).tolist()
    outcomes = np.array([pivot(sizes, probabilities, draws) for draws in trial_draws])
    assert outcomes @ sizes == pytest.approx(np.dot(sizes, probabilities))
    assert ((outcomes > 0) & (outcomes < 1)).sum(axis=1).max() == 1
    assert outcomes.mean(axis=0) == pytest.approx(probabilities, abs=0.015)


def test_job_meets_source_targets(spark, data_dirs):
    rows = [
        tuple(row.values())[:4] for row in read_rows(data_dirs["small"], "documents")
    ]
    assert_meets_targets(source_mix(spark, data_dirs["small"]).collect(), rows)


def test_deep_sampling_tree_meets_targets_regardless_of_partitioning(
    spark, spark_at_scale
):
    rng = random.Random(1)
    rows = [
        (n, prose(n, rng.randint(1, 30)), "en", rng.choice("aaabbc"))
        for n in range(600)
    ]

    def collect_plan(session, input_rows, num_partitions, seed=0):
        docs_df = documents(session, input_rows, num_partitions)
        return plan_mix(
            docs_df,
            assign_round_robin_weights(docs_df, (5, 2, 1)),
            MixConfig(fan_in=8, seed=seed),
        ).collect()

    baseline, repartitioned, reseeded = run_concurrently(
        lambda: collect_plan(spark, rows, 1),
        lambda: collect_plan(spark_at_scale, rows[::-1], 5),
        lambda: collect_plan(spark, rows, 1, seed=1),
    )
    assert_meets_targets(baseline, rows)
    assert sorted(baseline) == sorted(repartitioned) != sorted(reseeded)


def test_handles_edge_case_rows(spark):
    docs_df = with_conflicting_columns(documents(spark, make_edge_case_documents()))
    weights_df = assign_round_robin_weights(docs_df, (5, 2, 1))
    plan, mixed_df = run_concurrently(
        lambda: plan_mix(docs_df, weights_df).collect(),
        lambda: mix(docs_df, weights_df),
    )
    assert_meets_targets(plan, make_edge_case_documents())
    assert to_multiset(mixed_df, "doc_id") == Counter(
        (r.doc_id,) for r in plan for _ in range(r.copies)
    )
    assert set(to_multiset(mixed_df, *CONFLICTING_COLUMN_NAMES)) == {
        tuple(CONFLICTING_COLUMN_NAMES)
    }


def test_unweighted_sources_are_not_sampled_even_when_others_are_capped(spark):
    docs_df = documents(
        spark, [(1, "w", "en", "wanted"), (2, "w " * 9, "en", "unlisted")]
    )
    weights_df = make_df(
        spark, [("wanted", 1.0), ("absent", 4.0)], source="string", weight="double"
    )
    assert to_multiset(plan_mix(docs_df, weights_df), "doc_id", "taken") == {
        (1, 3): 1,
        (2, 0): 1,
    }


def test_handles_empty_input(spark):
    docs_df = documents(spark, [])
    assert mix(docs_df, assign_round_robin_weights(docs_df, (1,))).isEmpty()
