"""Community detection using the Louvain method (Blondel et al., 2008) with synchronous node moves."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsweir.operators.graph import Graph
from newsweir.operators.joins import join_lookup, with_group_stats
from newsweir.scratch import materialize_with_metrics


@dataclass(frozen=True)
class _Partitioning:
    """An assignment of nodes to communities, with its modularity and each node's best move.

    ``nodes`` holds (node, strength, community, wish), where ``wish`` is the best target community. ``promise`` is the
    sum of the moves' modularity gains, each evaluated independently. ``keenest_node`` has the largest gain.
    """

    nodes: DataFrame
    modularity: float
    promise: float
    keenest_node: str


def detect_communities(links: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Return each ``node`` with its ``strength``, its ``community`` and the overall ``modularity``.

    ``links`` holds ``(left, right, weight)``. Nodes move between communities while modularity improves; then each
    community is contracted to one node and the search repeats on the smaller graph. It stops when a level gains less
    than ``tolerance``. Each community is labelled with its smallest node.
    """
    graph = original_graph = Graph.of(links)
    members = graph.nodes.select("node", "strength", F.col("node").alias("community"))
    if not graph.n_nodes:
        return members.withColumn("modularity", F.lit(0.0))
    while True:
        with graph.cached() as cached_graph:
            singletons = _evaluate_partitioning(
                cached_graph,
                cached_graph.nodes.select(
                    "node", "strength", F.col("node").alias("community")
                ),
            )
            partitioning = _optimise_modularity(cached_graph, singletons, tolerance)
        assignments = partitioning.nodes.select("node", "community")
        members = join_lookup(
            members,
            assignments.toDF("community", "merged"),
            ["community"],
            max_bytes=graph.state_bytes,
        )
        members = members.select("node", "strength", F.col("merged").alias("community"))
        if partitioning.modularity - singletons.modularity < tolerance:
            break
        graph = _contract(graph, assignments)
    labelled = with_group_stats(
        members, ["community"], original_graph.state_bytes, smallest=F.min("node")
    )
    modularity = F.lit(partitioning.modularity).alias("modularity")
    return labelled.select(
        "node", "strength", F.col("smallest").alias("community"), modularity
    )


def _optimise_modularity(
    graph: Graph, partitioning: _Partitioning, tolerance: float
) -> _Partitioning:
    """Move nodes to their best communities while modularity improves.

    Simultaneous moves can conflict. A sweep with no gain is discarded and retried with half as many nodes moving. The
    node with the largest gain always moves, and moving it alone is guaranteed to improve modularity.
    """
    move_fraction, sweep = 1.0, 0
    while partitioning.promise >= tolerance:
        sweep += 1
        uniform_hash = F.xxhash64(F.lit(sweep), "node") / 2.0**64 + 0.5
        should_move = (uniform_hash < move_fraction) | (
            F.col("node") == partitioning.keenest_node
        )
        community = (
            F.when(should_move, F.col("wish"))
            .otherwise(F.col("community"))
            .alias("community")
        )
        candidate = _evaluate_partitioning(
            graph, partitioning.nodes.select("node", "strength", community)
        )
        gain = candidate.modularity - partitioning.modularity
        if gain <= 0:
            move_fraction /= 2
            continue
        partitioning = candidate
        if gain < tolerance * move_fraction:
            break
    return partitioning


def _evaluate_partitioning(graph: Graph, nodes: DataFrame) -> _Partitioning:
    """Compute the modularity of ``nodes`` (node, strength, community) and each node's best neighbouring community."""
    state = with_group_stats(
        nodes,
        ["community"],
        graph.state_bytes,
        n_members=F.count("*"),
        volume=F.sum("strength"),
    )
    is_self_loop = F.col("node") == F.col("partner")
    candidates = (
        graph.send(state)
        .groupBy(F.col("partner").alias("node"), F.col("community").alias("option"))
        .agg(
            F.sum(F.when(~is_self_loop, F.col("weight")).otherwise(0)).alias("pull"),
            F.sum(F.when(is_self_loop, F.col("weight"))).alias("loop"),
            F.max("volume").alias("option_volume"),
        )
    )
    is_current = F.col("option") == F.col("community")
    total_strength = float(graph.total_strength)
    strength_share = F.col("strength") / total_strength
    volume_without_node = F.col("option_volume") - F.when(
        is_current, F.col("strength")
    ).otherwise(0)
    move_score = (F.col("pull") - strength_share * volume_without_node) / total_strength
    # A singleton may only join a larger community; otherwise two singletons would just swap.
    is_larger = F.struct("option_volume", "option") > F.struct("volume", "community")
    best_moves = (
        graph.send(state, along=candidates)
        .filter(is_current | is_larger | (F.col("n_members") > 1))
        .groupBy("node", "strength", "community")
        .agg(
            F.max(F.struct(move_score, is_current, "option"))["option"].alias("wish"),
            (2 * (F.max(move_score) - F.max(F.when(is_current, move_score)))).alias(
                "gain"
            ),
            F.max(
                F.when(
                    is_current,
                    move_score
                    + F.col("loop") / total_strength
                    - strength_share * strength_share,
                )
            ).alias("contribution"),
        )
    )
    max_gain_node = F.max(F.struct("gain", "node"))["node"]
    return _Partitioning(
        *materialize_with_metrics(
            best_moves, F.sum("contribution"), F.sum("gain"), max_gain_node
        )
    )


def _contract(graph: Graph, communities: DataFrame) -> Graph:
    """Contract each of the ``communities`` (node, community) to one node; its internal edges become a self-loop."""
    edges = graph.edges
    for _ in ("node", "partner"):
        labelled_edges = graph.send(communities, along=edges)
        edges = labelled_edges.select(
            F.col("partner").alias("node"),
            F.col("community").alias("partner"),
            "weight",
        )
    return Graph.of_edges(
        edges.groupBy("node", "partner").agg(F.sum("weight").alias("weight"))
    )
