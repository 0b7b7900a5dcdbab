"""Personalised PageRank over the customer-merchant payment graph."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, stack, struct

from strongroom.operators.joins import SaltedFrame, skew_join
from strongroom.sources.scratch import materialize

DAMPING = 0.85
STEPS_PER_PLAN = 5


def _node_struct(node_type: str) -> Column:
    return struct(
        lit(node_type).alias("node_type"), col(f"{node_type}_id").alias("node_id")
    )


def propagate_risk(raw: DataFrame, sources: DataFrame, steps: int) -> DataFrame:
    """Score every customer and merchant by propagating risk from the source customers.

    An initial risk of 1 is split evenly among the sources. In each step, every node distributes a
    `DAMPING` fraction of its risk evenly to its neighbours, and the rest teleports to the sources.
    """
    customer = _node_struct("customer")
    merchant = _node_struct("merchant")
    bidirectional_edges = stack(lit(2), customer, merchant, merchant, customer).alias(
        "node", "neighbour"
    )
    edges = materialize(
        raw.select("customer_id", "merchant_id").distinct().select(bidirectional_edges)
    )
    weights = materialize(
        edges.groupBy("node").agg((DAMPING / count("*")).alias("share"))
    )
    weighted_edges = SaltedFrame(
        materialize(skew_join(edges, weights, ["node"])), ["node"]
    )

    seeds = materialize(sources.select(customer.alias("node")))
    initial_risk = 1 / max(seeds.count(), 1)
    teleport_risks = seeds.withColumn("risk", lit((1 - DAMPING) * initial_risk))
    risks = seeds.withColumn("risk", lit(initial_risk))
    for step in range(1, steps + 1):
        contributions = weighted_edges.join(risks).selectExpr(
            "neighbour as node", "risk * share as risk"
        )
        risks = (
            contributions.union(teleport_risks)
            .groupBy("node")
            .agg(F.sum("risk").alias("risk"))
        )
        # Steps within the same query plan reuse a single shuffle of the edges.
        if step % STEPS_PER_PLAN == 0:
            risks = materialize(risks)
    return weights.join(risks, "node", "left").select("node.*", "risk").fillna(0.0)
