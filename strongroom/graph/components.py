"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each iteration contracts every node into its leader: the node with the lowest hash among itself and
its neighbours. The graph shrinks by a constant factor each time, so even a path graph needs only
O(log n) iterations.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    struct,
    xxhash64,
)

from strongroom.operators.joins import skew_join
from strongroom.sources.scratch import materialize


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each `node` with its `component` (the smallest node ID in it) and component `size`.

    `nodes` has one column of distinct values. `edges` has two endpoint columns and is undirected.
    """
    edges = _simplify_edges(edges.toDF("node", "other"))
    leader_mappings = []
    while not edges.isEmpty():
        leaders = materialize(_choose_leaders(edges, seed=len(leader_mappings)))
        edges = _simplify_edges(_replace_with_leaders(edges, leaders, "node", "other"))
        leader_mappings.append(leaders)

    # Compose the mappings in reverse order so that most joins are between the smallest tables.
    while len(leader_mappings) > 1:
        last_mapping = leader_mappings.pop()
        leader_mappings[-1] = materialize(
            _replace_with_leaders(leader_mappings[-1], last_mapping, "leader")
        )
    members = nodes.toDF("node")
    leaders = leader_mappings[0] if leader_mappings else edges.toDF("node", "leader")
    members = materialize(
        members.join(leaders, "node", "left").withColumn(
            "leader", coalesce("leader", "node")
        )
    )
    components = members.groupBy("leader").agg(
        F.min("node").alias("component"), count("*").alias("size")
    )
    return skew_join(members, components, ["leader"]).drop("leader")


def _simplify_edges(edges: DataFrame) -> DataFrame:
    """Remove self-loops and deduplicate undirected edges."""
    ordered = edges.selectExpr(
        "least(node, other) as node", "greatest(node, other) as other"
    )
    return materialize(ordered.filter("node != other").distinct())


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    def build_sort_key(endpoint: str) -> Column:
        return struct(
            xxhash64(lit(seed), endpoint).alias("lot"), col(endpoint).alias("leader")
        )

    endpoints = edges.select(
        least(build_sort_key("node"), build_sort_key("other")).alias("lowest"),
        explode(array("node", "other")).alias("node"),
    )
    return endpoints.groupBy("node").agg(F.min("lowest")["leader"].alias("leader"))


def _replace_with_leaders(
    df: DataFrame, leaders: DataFrame, *columns: str
) -> DataFrame:
    """Replace the nodes in `columns` with their leaders, leaving unmapped nodes unchanged."""
    remapped = df
    for column in columns:
        remapped = (
            skew_join(remapped, leaders.toDF(column, "next"), [column], "left", like=df)
            .withColumn(column, coalesce("next", column))
            .select(*df.columns)
        )
    return remapped
