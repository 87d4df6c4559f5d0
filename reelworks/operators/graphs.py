"""Algorithms for undirected graphs, represented as edge lists with endpoint columns ``a`` and ``b``."""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelworks.operators.joins import join_lookup
from reelworks.operators.linear import solve
from reelworks.sources.scratch import materialize


def connected_components(edges: DataFrame, steps_by_id: int = 0) -> DataFrame:
    """Label each ``node`` with a representative node of its ``component``. Self-loops are ignored.

    In each step, every node merges into the node with the lowest hash among itself and its neighbours.
    The graph shrinks by a constant factor per step, so even a long chain takes few steps and the
    total cost is a small multiple of the first step (Bögeholz, Brand and Todor, ICDE 2020).
    The first ``steps_by_id`` steps use the lowest id instead, which contracts a star graph in one or two steps.
    """
    merge_maps = []
    for step in count():
        edges = materialize(
            edges.where(F.col("a") != F.col("b"))
            .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
            .distinct()
        )
        if edges.isEmpty():
            break
        a_priority, b_priority, choice_priority = (
            _priority(name, step, steps_by_id) for name in ("a", "b", "choice")
        )
        preferred = F.when(a_priority <= b_priority, F.col("a")).otherwise(F.col("b"))
        candidates = edges.select(
            F.explode(F.array("a", "b")).alias("node"), preferred.alias("choice")
        )
        merge_map = candidates.groupBy("node").agg(
            F.min_by("choice", choice_priority).alias("into")
        )
        merge_maps.append(merge_map)
        for endpoint in ("a", "b"):
            edges = (
                join_lookup(edges, merge_map.toDF(endpoint, "into"), [endpoint])
                .withColumn(endpoint, F.col("into"))
                .drop("into")
            )

    components = edges.toDF("node", "component")
    for merge_map in reversed(merge_maps):
        joined_df = join_lookup(
            merge_map, components.toDF("into", "component"), ["into"], "left"
        )
        components = joined_df.select(
            "node", F.coalesce("component", "into").alias("component")
        )
    return components


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-4
) -> DataFrame:
    """Compute the ``degree`` and weighted PageRank of each ``node``. The ``rank`` values sum to 1.

    Each edge must appear once, with a positive ``weight``. On an undirected graph, PageRank is a node's
    share of the total weight plus a correction that solves a symmetric linear system. Iterating until no
    residual exceeds ``tolerance`` times the per-node teleport probability bounds every relative error
    by ``tolerance``.
    """
    edges = materialize(edges)
    nodes = (
        edges.select(F.explode(F.array("a", "b")).alias("id"), "weight")
        .groupBy("id")
        .agg(F.sum("weight").alias("diagonal"), F.count(F.lit(1)).alias("degree"))
    )
    num_nodes, total_weight = nodes.agg(F.count(F.lit(1)), F.sum("diagonal")).first()
    teleport = (1 - damping) / max(num_nodes, 1)
    weight_share = F.col("diagonal") / F.lit(total_weight)
    solution = solve(
        nodes.withColumn("target", teleport - (1 - damping) * weight_share),
        edges.withColumn("value", -damping * F.col("weight")),
        tolerance=tolerance * teleport,
    )
    return solution.select(
        F.col("id").alias("node"),
        "degree",
        (weight_share + F.col("x") * F.col("diagonal")).alias("rank"),
    )


def _priority(node_col: str, step: int, steps_by_id: int) -> Column:
    return F.col(node_col) if step < steps_by_id else F.xxhash64(node_col, F.lit(step))
