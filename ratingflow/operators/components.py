"""Connected components by randomized contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratingflow.operators.joins import balanced_join
from ratingflow.workspace import keeps_only_result, materialize, release


@keeps_only_result
def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, component) for the undirected ``edges`` (node, other).

    Each component is identified by its minimum node ID. Every iteration rehashes the nodes and
    maps each one to the lowest-hash node among itself and its neighbours. The graph shrinks by a
    constant factor regardless of topology, so even a long chain takes a logarithmic number of
    iterations. Nodes with only self-loops are omitted.
    """
    mappings: list[DataFrame] = []
    remaining = _simplify_edges(edges)
    while not remaining.isEmpty():
        min_rank = F.least(
            _node_rank("node", len(mappings)), _node_rank("other", len(mappings))
        )
        leaders = materialize(
            remaining.select(
                min_rank.alias("first"),
                F.explode(F.array("node", "other")).alias("end"),
            )
            .groupBy(F.col("end").alias("node"))
            .agg(F.min("first")["id"].alias("leader"))
        )
        mappings.append(leaders)
        joined = balanced_join(remaining, leaders, "node", "inner")
        joined = balanced_join(
            joined, leaders.toDF("other", "other_leader"), "other", "inner"
        )
        contracted = _simplify_edges(
            joined.select("leader", "other_leader").toDF("node", "other")
        )
        release(remaining)
        remaining = contracted

    # Propagate labels back through the contractions. The same leader ID can represent different
    # groups in different iterations, so each component is keyed by its final iteration and leader.
    groups = remaining.select("node", _group_key(0, "other"))
    for iteration, leaders in reversed(list(enumerate(mappings))):
        groups = balanced_join(
            leaders, groups.toDF("leader", "later"), "leader"
        ).select(
            "node", F.coalesce("later", _group_key(iteration, "leader")).alias("group")
        )
    groups = materialize(groups)
    component_ids = groups.groupBy("group").agg(F.min("node").alias("component"))
    return balanced_join(groups, component_ids, "group", "inner").drop("group")


def _simplify_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops and deduplicate undirected edges."""
    endpoints = F.least("node", "other").alias("node"), F.greatest(
        "node", "other"
    ).alias("other")
    return materialize(
        edges.where(F.col("node") != F.col("other")).select(*endpoints).distinct()
    )


def _node_rank(node_col: str, iteration: int) -> Column:
    return F.struct(
        F.xxhash64(F.lit(iteration), node_col).alias("rank"),
        F.col(node_col).alias("id"),
    )


def _group_key(iteration: int, leader_col: str) -> Column:
    return F.struct(
        F.lit(iteration).alias("step"), F.col(leader_col).alias("leader")
    ).alias("group")
