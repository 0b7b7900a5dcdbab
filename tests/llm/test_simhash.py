import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit, xxhash64
from xxhash import xxh64_intdigest

from strongroom.llm.hamming_trie import find_close_pairs, find_hamming_links
from strongroom.llm.jobs import near_duplicates
from strongroom.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    find_simhash_groups,
)
from strongroom.sources.scratch import materialize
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

COLUMNS = ("doc_id", "fingerprint", "component_id")


def compute_reference_fingerprint(text):
    words = split_on_whitespace(
        re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        (2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def compute_reference_pairs(values, max_distance):
    values = np.array(values).astype(np.uint64)
    return {
        *zip(
            *np.nonzero(
                np.triu(np.bitwise_count(values[:, None] ^ values) <= max_distance, 1)
            )
        )
    }


def find_connected_components(num_nodes, edges):
    component_by_node = {node: {node} for node in range(num_nodes)}
    for left, right in edges:
        if component_by_node[left] is not component_by_node[right]:
            component_by_node[left] |= component_by_node[right]
            component_by_node |= dict.fromkeys(
                component_by_node[right], component_by_node[left]
            )
    return component_by_node


def compute_reference_groups(rows):
    fingerprints = [compute_reference_fingerprint(row[1]) for row in rows]
    components = find_connected_components(
        len(rows), compute_reference_pairs(np.array(fingerprints, np.uint64), 2)
    )
    group_doc_ids = (
        {rows[member][0] for member in components[node]} - {None}
        for node in range(len(rows))
    )
    return Counter(
        (row[0], f"{value:016x}", min(doc_ids, default=None))
        for row, value, doc_ids in zip(rows, fingerprints, group_doc_ids, strict=True)
    )


def generate_clustered_fingerprints(seed):
    """Generate random fingerprints, chains of 1-4 bit flips, and a cluster that varies in 12 bits."""
    rng = random.Random(seed)
    fingerprints = [0, 2**64 - 1, 2**63, *(rng.getrandbits(64) for _ in range(150))]
    for _ in range(900):
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
        fingerprints.append(rng.choice(fingerprints) ^ flip_mask)
    cluster_mask = sum(1 << bit for bit in rng.sample(range(64), 12))
    fingerprints += [
        fingerprints[5] ^ rng.getrandbits(64) & cluster_mask for _ in range(120)
    ]
    return np.unique(np.array(fingerprints, np.uint64)).view(np.int64)


def test_shingle_hash_matches_spark_xxhash64(spark):
    (expected,) = spark.range(1).select(xxhash64(lit("one two É"))).first()
    assert fingerprint("ONE \n two\tÉ".encode()) == expected


@pytest.mark.parametrize("distance", [0, 1, 2, 5])
def test_trie_search_matches_brute_force_pairs(distance):
    fingerprints = generate_clustered_fingerprints(distance)
    batches = find_close_pairs(fingerprints, np.zeros(len(fingerprints)), distance)
    pairs = [pair for left, right in batches for pair in zip(left, right, strict=True)]
    assert sorted(pairs) == sorted(compute_reference_pairs(fingerprints, distance))


@pytest.mark.parametrize(("distance", "max_trie_size"), [(2, 100_000), (2, 8), (3, 20)])
def test_splitting_tries_preserves_connected_components(spark, distance, max_trie_size):
    fingerprints = generate_clustered_fingerprints(7).tolist()
    fingerprints_df = materialize(
        make_df(spark, zip(fingerprints), fingerprint="bigint")
    )
    links = find_hamming_links(fingerprints_df, distance, max_trie_size).collect()
    components = find_connected_components(
        len(fingerprints), (map(fingerprints.index, link) for link in links)
    )
    assert components == find_connected_components(
        len(fingerprints), compute_reference_pairs(fingerprints, distance)
    )


def test_job_matches_brute_force(spark, data_dirs):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_rows(data_dirs["tiny"], "documents")
    ]
    assert to_multiset(
        near_duplicates(spark, data_dirs["tiny"]), *COLUMNS
    ) == compute_reference_groups(rows)


def test_handles_edge_case_rows(spark, spark_at_scale):
    edited_rows = [(30 + n, prose(9, 900) + f" edit {n}") for n in range(6)]
    rows = [*make_edge_case_documents(), *edited_rows, (40, prose(9, 900).upper())]
    expected = compute_reference_groups(rows)
    assert len({value for _, value, component_id in expected if component_id == 30}) > 1
    groups_df, deduplicated_df = run_concurrently(
        lambda: find_simhash_groups(
            with_conflicting_columns(documents(spark_at_scale, rows))
        ),
        lambda: drop_near_duplicates(with_conflicting_columns(documents(spark, rows))),
    )
    assert to_multiset(groups_df, *COLUMNS) == expected
    # Two unrelated documents share doc_id 6, so two separate groups get component_id 6.
    assert to_multiset(deduplicated_df, "doc_id") == {
        (component_id,): 1 for _, _, component_id in expected
    } | {(6,): 2}
    assert set(to_multiset(deduplicated_df, *CONFLICTING_COLUMN_NAMES)) == {
        tuple(CONFLICTING_COLUMN_NAMES)
    }


def test_handles_empty_input(spark):
    docs_df = documents(spark, [])
    assert all(
        run_concurrently(
            find_simhash_groups(docs_df).isEmpty,
            lambda: drop_near_duplicates(docs_df).isEmpty(),
        )
    )
