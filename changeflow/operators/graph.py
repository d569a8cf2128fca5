"""Iterative graph algorithms on DataFrames of edges from ``src`` to ``dst``.

Each iteration consists of joins and aggregations and replaces the previous checkpoint on shared
storage, so lineage stays short and losing an executor recomputes only part of one iteration.
A node's neighbours are never collected into a single row.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeflow.operators.columns import enable_exchange_reuse
from changeflow.operators.joins import join_on_keys, with_group_size
from changeflow.sources.scratch import (
    IterationCheckpointer,
    materialize,
    materialize_with_count,
)


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, leader)`` for each non-isolated node, with one leader per component.

    In each iteration, every node selects its highest-degree neighbour (or itself), breaking ties
    by hash, and merges into that neighbour's selection. Hubs contract immediately and long paths
    shrink by a constant factor, until no edges remain.
    """
    checkpointer = IterationCheckpointer()
    leader_maps = []
    arcs, arc_count = checkpointer.advance(_simplify_edges(_symmetrize_edges(edges)))
    while arc_count:
        leaders = materialize(
            _compress_leader_paths(_select_best_neighbours(arcs, seed=len(leader_maps)))
        )
        leader_maps.append(leaders)
        arcs, arc_count = checkpointer.advance(
            _simplify_edges(_relabel_arcs(arcs, leaders))
        )
    return _resolve_final_leaders(leader_maps, edges)


def communities(edges: DataFrame) -> DataFrame:
    """Detect communities by modularity optimization and return ``(node, leader)`` rows.

    In each iteration, every community selects the neighbour with the highest modularity gain, and
    all merges are applied at once. The graph shrinks to about a third each time, until no merge
    improves modularity. This is parallel greedy agglomeration (Clauset, Newman and Moore, 2004).
    """
    arc_checkpointer = IterationCheckpointer()
    partner_checkpointer = IterationCheckpointer()
    leader_maps = []
    arcs, total_weight = arc_checkpointer.advance(
        _simplify_edges(_symmetrize_edges(edges)).withColumn("weight", F.lit(1))
    )
    while total_weight:
        partners, merge_count = partner_checkpointer.advance(
            _select_merge_partners(arcs, total_weight),
            F.count_if(F.col("node") != F.col("partner")),
        )
        if not merge_count:
            break
        leader_maps.append(materialize(_resolve_merge_leaders(partners)))
        grouped_arcs = _relabel_arcs(arcs, leader_maps[-1]).groupBy("src", "dst")
        arcs, _ = arc_checkpointer.advance(
            grouped_arcs.agg(F.sum("weight").alias("weight"))
        )
    return _resolve_final_leaders(leader_maps, edges)


def find_root_ancestors(links: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Resolve each ``(node, ancestor, distance)`` link of a forest to its root.

    Uses pointer jumping: each iteration extends a link by its ancestor's link, so a path of
    n links takes about log2(n) iterations.
    """
    links = links.select(
        *keys, "node", "ancestor", "distance", F.lit(True).alias("is_open")
    )
    checkpointer = IterationCheckpointer()
    links, unresolved_count = checkpointer.advance(links)
    while unresolved_count:
        next_link = F.struct("ancestor", "distance", "is_open").alias("onward")
        targets = links.select(*keys, F.col("node").alias("ancestor"), next_link)
        updated = join_on_keys(
            links.where("is_open"), targets, [*keys, "ancestor"], "left"
        ).select(
            *keys,
            "node",
            F.coalesce("onward.ancestor", "ancestor").alias("ancestor"),
            (F.col("distance") + F.zeroifnull("onward.distance")).alias("distance"),
            F.coalesce("onward.is_open", F.lit(False)).alias("is_open"),
        )
        links, unresolved_count = checkpointer.advance(
            updated.unionByName(links.where(~F.col("is_open"))), F.count_if("is_open")
        )
    return links.drop("is_open")


def page_rank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return ``(node, score)`` after a fixed number of PageRank iterations. Scores sum to 1.

    Duplicate edges and self-loops are ignored. The score of a dangling node (one without outgoing
    edges) is distributed evenly across all nodes.
    """
    edges = materialize(_simplify_edges(edges.select("src", "dst")))
    nodes, node_count = materialize_with_count(
        edges.select(F.explode(F.array("src", "dst")).alias("src")).distinct()
    )
    if node_count == 0:
        return nodes.select(F.col("src").alias("node"), F.lit(0.0).alias("score"))

    # Zero-weight self-loops keep nodes without incoming edges in every aggregation.
    weights = with_group_size(edges, ["src"], "degree").select(
        "src", "dst", 1 / F.col("degree")
    )
    self_loops = nodes.select("src", "src", F.lit(0.0))
    weights = materialize(weights.union(self_loops).toDF("src", "dst", "share"))

    scores = nodes.withColumn("score", F.lit(1 / node_count))
    contribution_sum = F.sum(damping * F.col("score") * F.col("share")).alias(
        "received"
    )
    checkpointer = IterationCheckpointer()
    for _ in range(iterations):
        contributions, total = checkpointer.advance(
            weights.join(scores, "src").groupBy("dst").agg(contribution_sum),
            F.sum("received"),
        )
        # Distribute the remaining score (teleportation and dangling nodes) evenly.
        score = F.col("received") + (1 - total) / node_count
        scores = contributions.select(F.col("dst").alias("src"), score.alias("score"))
    return scores.withColumnRenamed("src", "node")


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    reversed_edge = F.struct(F.col("dst").alias("src"), F.col("src").alias("dst"))
    return edges.select(F.inline(F.array(F.struct("src", "dst"), reversed_edge)))


def _simplify_edges(edges: DataFrame) -> DataFrame:
    return edges.where(F.col("src") != F.col("dst")).distinct()


def _select_best_neighbours(arcs: DataFrame, seed: int) -> DataFrame:
    degrees = arcs.groupBy("dst").agg(F.count("*").alias("degree"))
    self_loops = degrees.withColumn("src", F.col("dst"))
    candidates = join_on_keys(arcs, degrees, ["dst"], "inner").unionByName(self_loops)
    sort_key = F.struct("degree", F.xxhash64("dst", F.lit(seed)), "dst")
    return candidates.groupBy(F.col("src").alias("node")).agg(
        F.max(sort_key)["dst"].alias("leader")
    )


def _compress_leader_paths(leaders: DataFrame) -> DataFrame:
    leaders = enable_exchange_reuse(leaders)
    joined = join_on_keys(leaders, leaders.toDF("leader", "next"), ["leader"], "inner")
    return joined.select("node", F.col("next").alias("leader"))


def _select_merge_partners(arcs: DataFrame, total_weight: int) -> DataFrame:
    """Select each node's ``partner`` by highest modularity gain, or itself if none is positive."""
    degrees = arcs.groupBy("src").agg(F.sum("weight"))
    for endpoint in ("src", "dst"):
        arcs = join_on_keys(
            arcs, degrees.toDF(endpoint, f"{endpoint}_degree"), [endpoint], "inner"
        )
    gain = (
        F.col("weight")
        - F.col("src_degree").cast("double") * F.col("dst_degree") / total_weight
    )
    # Both endpoints rank an edge identically, so partner cycles have at most two nodes.
    sort_key = F.struct(
        gain, F.xxhash64(F.least("src", "dst"), F.greatest("src", "dst")), "dst"
    )
    best_partner = F.max(F.when((gain > 0) & (F.col("src") != F.col("dst")), sort_key))[
        "dst"
    ]
    return (
        arcs.groupBy("src").agg(F.coalesce(best_partner, "src")).toDF("node", "partner")
    )


def _resolve_merge_leaders(partners: DataFrame) -> DataFrame:
    """Map each node to its partner's partner, or the smaller of those two if they are mutual."""
    second_hop = partners.toDF("partner", "second")
    third_hop = partners.toDF("second", "third")
    is_mutual = F.col("third") == F.col("partner")
    leader = F.when(is_mutual, F.least("partner", "second")).otherwise(F.col("second"))
    joined = partners.join(second_hop, "partner").join(third_hop, "second")
    return joined.select("node", leader.alias("leader"))


def _resolve_final_leaders(
    leader_maps: Sequence[DataFrame], edges: DataFrame
) -> DataFrame:
    """Compose the ``(node, leader)`` maps of all iterations, starting from the last (smallest)."""
    result = edges.select("src", "dst").toDF("node", "leader").limit(0)
    for leaders in reversed(leader_maps):
        joined = join_on_keys(
            leaders, result.toDF("leader", "final"), ["leader"], "left"
        )
        result = joined.select("node", F.coalesce("final", "leader").alias("leader"))
    return result


def _relabel_arcs(arcs: DataFrame, leaders: DataFrame) -> DataFrame:
    for endpoint in ("src", "dst"):
        joined = arcs.join(leaders.withColumnRenamed("node", endpoint), endpoint)
        arcs = joined.drop(endpoint).withColumnRenamed("leader", endpoint)
    return arcs
