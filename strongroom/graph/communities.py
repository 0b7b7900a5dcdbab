"""Customer and merchant community detection using bipartite modularity (Barber, 2007).

Modularity is the fraction of edges within communities minus the fraction expected by chance. With
one side's assignments fixed, all nodes on the other side can be optimised in parallel, so the
algorithm alternates sides and modularity never decreases. Subtracting the expected edges prevents a
high-degree merchant from pulling every node into one community. Merging pairs of communities
escapes local optima that single-node moves cannot (Liu and Murata, 2010).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, least, struct

from strongroom.operators.joins import SaltedFrame, skew_join
from strongroom.operators.pick import first_per_key
from strongroom.sources.scratch import materialize

# Convergence threshold: stop once an iteration improves modularity by less than this.
MIN_GAIN = 0.01

_OTHER_SIDE = {"customer_id": "merchant_id", "merchant_id": "customer_id"}


class _CommunitySearch:
    """Modularity optimisation steps. Assignments hold a side's ID, `degree` and `community`."""

    def __init__(self, edges: DataFrame):
        self.edges = edges
        self.edge_count = max(edges.count(), 1)
        self.edges_by = {side: SaltedFrame(edges, [side]) for side in _OTHER_SIDE}

    def choose(self, side: str, other_assignments: DataFrame) -> DataFrame:
        """Assign each node on `side` to the community that maximises its modularity gain."""
        other_side = _OTHER_SIDE[side]
        volumes = other_assignments.groupBy("community").agg(
            F.sum("degree").alias("volume")
        )
        neighbour_communities = skew_join(
            other_assignments.select(other_side, "community"), volumes, ["community"]
        )
        candidates = (
            self.edges_by[other_side]
            .join(neighbour_communities)
            .groupBy(side, col(f"{side}_degree").alias("degree"), "community", "volume")
            .count()
        )
        shortfall = col("degree") * (col("volume") / self.edge_count) - col("count")
        scored = candidates.select(
            side, "degree", "community", shortfall.alias("shortfall")
        )
        return materialize(first_per_key(scored, [side], ["shortfall", "community"]))

    def modularity(self, assignments: DataFrame) -> float:
        """Compute the modularity of the assignments returned by `choose`."""
        return -(assignments.agg(F.sum("shortfall")).first()[0] or 0) / self.edge_count

    def merge(self, customers: DataFrame, merchants: DataFrame) -> DataFrame:
        """Merge communities that are mutual best matches and return the merchant assignments."""

        def with_volumes(side: str, assignments: DataFrame) -> DataFrame:
            members = skew_join(
                assignments.select(side, "community"), volumes, ["community"]
            )
            return members.select(side, struct(*volumes.columns).alias(f"{side}_in"))

        volumes = materialize(
            customers.selectExpr("community", "degree as buys", "0 as sells")
            .union(merchants.selectExpr("community", "0", "degree"))
            .groupBy("community")
            .agg(
                F.sum("buys").alias("buys"),
                (F.sum("sells") / self.edge_count).alias("sells"),
            )
        )
        inter_community_edges = (
            skew_join(
                self.edges_by["merchant_id"].join(
                    with_volumes("merchant_id", merchants)
                ),
                materialize(with_volumes("customer_id", customers)),
                ["customer_id"],
                like=self.edges,
            )
            .filter("customer_id_in != merchant_id_in")
            .selectExpr(
                "stack(2, customer_id_in, merchant_id_in, merchant_id_in, customer_id_in) as (a, b)"
            )
            .groupBy("a", "b")
            .count()
        )
        merge_candidates = inter_community_edges.selectExpr(
            "a.community",
            "b.community as partner",
            "a.buys * b.sells + b.buys * a.sells - count as shortfall",
        ).filter("shortfall < 0")
        mutual_matches = (
            first_per_key(merge_candidates, ["community"], ["shortfall", "partner"])
            .select(greatest("community", "partner"), least("community", "partner"))
            .toDF("community", "united")
            .groupBy("community", "united")
            .count()
            .filter("count = 2")
        )
        joined = skew_join(
            merchants, materialize(mutual_matches), ["community"], "left"
        )
        return joined.selectExpr(
            "merchant_id", "degree", "coalesce(united, community) as community"
        )


def detect_communities(raw: DataFrame) -> DataFrame:
    """Return each customer and merchant with its degree, community and community size.

    A community's ID is the ID of one of its seed merchants.
    """
    edges = materialize(raw.select(*_OTHER_SIDE).distinct())
    degrees = {
        side: edges.groupBy(side).agg(count("*").alias("degree"))
        for side in _OTHER_SIDE
    }
    edges_with_degrees = edges
    for side, side_degrees in degrees.items():
        edges_with_degrees = skew_join(
            edges_with_degrees,
            side_degrees.toDF(side, f"{side}_degree"),
            [side],
            like=edges,
        )
    search = _CommunitySearch(materialize(edges_with_degrees))

    merchants = materialize(
        degrees["merchant_id"].withColumn("community", col("merchant_id"))
    )
    modularity = float("-inf")
    while True:
        customers = search.choose("customer_id", merchants)
        merchants = search.choose("merchant_id", customers)
        previous_modularity = modularity
        modularity = search.modularity(merchants)
        if modularity - previous_modularity < MIN_GAIN:
            return _build_membership_table(customers, merchants)
        merchants = search.merge(customers, merchants)


def _build_membership_table(customers: DataFrame, merchants: DataFrame) -> DataFrame:
    def to_member_rows(assignments: DataFrame, node_type: str) -> DataFrame:
        return assignments.selectExpr(
            f"'{node_type}' as node_type",
            f"{node_type}_id as node_id",
            "degree as partner_count",
            "community as community_id",
        )

    members = to_member_rows(customers, "customer").union(
        to_member_rows(merchants, "merchant")
    )
    sizes = members.groupBy("community_id").agg(
        count_if(col("node_type") == "customer").alias("community_customers"),
        count_if(col("node_type") == "merchant").alias("community_merchants"),
    )
    members_with_sizes = skew_join(members, sizes, ["community_id"])
    return members_with_sizes.select(
        *members.columns, "community_customers", "community_merchants"
    )
