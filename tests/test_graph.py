import random
from collections import Counter

import pytest

from strongroom.analytics.affinity import get_similar_merchants
from strongroom.definitions import load_sql_definition
from strongroom.graph.communities import detect_communities
from strongroom.graph.components import connected_components
from strongroom.ingest.raw import read_raw
from tests.support import assert_same_rows, make_df, collect_sorted_rows, run_sql


def test_long_chain_forms_single_component(spark):
    chain = random.Random(0).sample(range(300), 300)
    edges = [*zip(chain, chain[1:], strict=False), (300, 301), (301, 300), (302, 302)]
    edges_df = make_df(spark, edges, a="bigint", b="bigint")
    components_df = connected_components(spark.range(304), edges_df)
    sizes = Counter(collect_sorted_rows(components_df, "component", "size"))
    assert sizes == {(0, 300): 300, (300, 2): 2, (302, 1): 1, (303, 1): 1}


def test_communities_stay_separate_despite_shared_supernode(spark):
    rng = random.Random(0)
    edges = [
        (f"{cluster}{customer}", merchant)
        for cluster in "abcd"
        for customer in range(40)
        for merchant in ["giant", *(f"{cluster}{i}" for i in rng.sample(range(10), 4))]
    ]
    communities_df = detect_communities(
        make_df(spark, edges, customer_id="string", merchant_id="string")
    )
    members = collect_sorted_rows(
        communities_df.filter("node_id != 'giant'"), "node_id", "community_id"
    )
    assignments = {(node[0], community) for node, community in members}
    assert len(assignments) == len({community for _, community in assignments}) == 4


@pytest.mark.job("merchant_communities")
@pytest.mark.parametrize(
    ("data", "least_modularity"), [("medium", 0.3), ("hostile", 0.2)]
)
def test_communities_meet_minimum_modularity(data, least_modularity, data_dir, result):
    edges_sql = "SELECT DISTINCT customer_id, merchant_id FROM raw_transactions"
    edges = collect_sorted_rows(run_sql(data_dir, edges_sql))
    nodes = collect_sorted_rows(result, "node_type", "node_id", "community_id")
    community_by_node = {
        (node_type, node): community for node_type, node, community in nodes
    }
    assert len(nodes) == sum(len(set(side)) for side in zip(*edges, strict=True))

    edge_communities = [
        (community_by_node["customer", src], community_by_node["merchant", dst])
        for src, dst in edges
    ]
    out_degrees, in_degrees = (
        Counter(side) for side in zip(*edge_communities, strict=True)
    )
    expected_internal_edges = sum(
        out_degrees[community] * in_degrees[community] for community in out_degrees
    ) / len(edge_communities)
    internal_edges = sum(src == dst for src, dst in edge_communities)
    assert (internal_edges - expected_internal_edges) / len(
        edge_communities
    ) >= least_modularity


@pytest.mark.parametrize(("data", "narrow_breadth"), [("small", 8), ("hostile", 0)])
def test_affinity_is_exact_regardless_of_customer_degree_threshold(
    spark, data_dirs, data, narrow_breadth
):
    affinity_df = get_similar_merchants(
        read_raw(spark, data_dirs[data]), 5, narrow_breadth
    )
    assert_same_rows(
        affinity_df, run_sql(data_dirs[data], load_sql_definition("merchant_affinity"))
    )
