"""Weighted PageRank with a guaranteed error bound for every score."""

from collections.abc import Callable
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsweir.operators import crowds
from newsweir.operators.graph import Graph, symmetrize_edges
from newsweir.operators.pairs import count_cooccurrences
from newsweir.scratch import materialize_with_metrics

# Number of iterations chained into one query plan before materializing and checking convergence.
_STEPS_PER_CHECKPOINT = 6


def rank_by_cooccurrence(articles: DataFrame, column: str) -> DataFrame:
    """Run :func:`page_rank` on the co-occurrence graph of an array column's values."""
    is_long = F.size(column) >= crowds.MIN_CROWD
    links = count_cooccurrences(articles.filter(~is_long), column)
    if not articles.filter(is_long).count():
        return page_rank(Graph.of(links))
    members = crowds.materialize_clique_members(articles.filter(is_long), column)
    graph = Graph.of_edges(
        symmetrize_edges(links).unionByName(crowds.build_clique_self_loops(members))
    )
    neighbor_counts = crowds.count_clique_neighbors(graph, members).withColumnRenamed(
        "n_partners", "n_recounted"
    )
    scores = page_rank(graph, members).join(neighbor_counts, "node", "left")
    return scores.withColumn(
        "n_partners", F.coalesce("n_recounted", "n_partners")
    ).drop("n_recounted")


def page_rank(
    graph: Graph,
    members: DataFrame | None = None,
    damping: float = 0.85,
    tolerance: float = 0.001,
) -> DataFrame:
    """Return the nodes with their PageRank ``score``, accurate to a relative error of ``tolerance``.

    ``members`` lists the members of any cliques that the graph represents with placeholder self-loops.

    Iterations use 64-bit hashes instead of node names. A hash collision triggers a retry with a new seed.
    """
    if not graph.n_nodes:
        return graph.nodes.withColumn("score", F.lit(0.0))
    for hash_node in map(_hash_function, count()):
        hashed_members = (
            None if members is None else members.withColumn("node", hash_node("node"))
        )
        with graph.renamed(hash_node).cached() as hashed_graph:
            scores = _solve(hashed_graph, hashed_members, damping, tolerance)
        if scores is not None:
            return (
                graph.nodes.withColumn("number", hash_node("node"))
                .join(scores, "number")
                .drop("number")
            )


def _hash_function(seed: int) -> Callable[[str], Column]:
    return lambda column: F.xxhash64(F.lit(seed), column)


def _solve(
    graph: Graph, members: DataFrame | None, damping: float, tolerance: float
) -> DataFrame | None:
    """Return the converged ``score`` for each node hash (``number``), or None on a hash collision."""
    teleport = (1 - damping) / graph.n_nodes
    step = _build_step_function(graph, members, damping, teleport)
    convergence_check = _has_converged(damping, teleport, tolerance)
    # Without teleportation, scores would be proportional to strength (weighted degree).
    initial_guess = teleport + damping * F.col("strength") / graph.total_strength
    state = graph.nodes.withColumns(
        {
            "guess": initial_guess,
            "earlier": initial_guess,
            "boost": F.lit(None).cast("double"),
        }
    )
    while True:
        # With cliques, each step reads the state twice, so every chained step would double the plan size.
        for _ in range(_STEPS_PER_CHECKPOINT if members is None else 1):
            state = step(state)
        state, n_hashes, has_converged = materialize_with_metrics(
            state, F.count("*"), convergence_check
        )
        if n_hashes < graph.n_nodes:
            return None
        if has_converged:
            return state.select(F.col("node").alias("number"), "score")


def _build_step_function(
    graph: Graph, members: DataFrame | None, damping: float, teleport: float
) -> Callable[[DataFrame], DataFrame]:
    """Build the iteration step, which computes each ``score`` from the current ``guess`` and updates the guess.

    The transition matrix of an undirected graph has real eigenvalues, so Chebyshev acceleration applies and needs under
    a third of the steps of power iteration. The acceleration factor is stored in the ``boost`` column so that every
    step reuses the same generated code. It is null on the first step, which is not accelerated.
    """
    is_self_loop = F.col("node") == F.col("partner")
    state_aggs = [
        F.max(F.when(is_self_loop, F.col(name))).alias(name)
        for name in ("strength", "guess", "earlier", "boost")
    ]
    flow = F.col("guess") / F.col("strength")
    score = (teleport + damping * F.sum("inflow")).alias("score")
    state_updates = {
        "guess": F.coalesce(
            F.col("earlier") + F.col("boost") * (F.col("score") - F.col("earlier")),
            "score",
        ),
        "earlier": F.col("guess"),
        "boost": 1 / (1 - damping**2 * F.coalesce("boost", F.lit(2.0)) / 4),
    }

    def step(state: DataFrame) -> DataFrame:
        messages = graph.send(state).withColumn("inflow", flow * F.col("weight"))
        if members is not None:
            correction_columns = F.col("node").alias(
                "partner"
            ), crowds.clique_flow_correction(flow).alias("inflow")
            messages = messages.unionByName(
                graph.send(state, along=members).select(*correction_columns),
                allowMissingColumns=True,
            )
        return (
            messages.groupBy(F.col("partner").alias("node"))
            .agg(*state_aggs, score)
            .withColumns(state_updates)
        )

    return step


def _has_converged(damping: float, teleport: float, tolerance: float) -> Column:
    """Return an aggregate that is true if the last step's residuals guarantee every score is within ``tolerance``.

    The errors are the residuals times a non-negative matrix. That matrix maps the teleport term to the exact scores,
    and scales the strengths by ``1 / (1 - damping)``. A residual may therefore include a small fraction of both, so
    hubs do not need the same absolute precision as the lowest-scoring node.
    """
    residual_tolerance = tolerance / (2 + tolerance)
    excess = F.abs(F.col("score") - F.col("earlier")) - residual_tolerance * teleport
    return F.max(excess / F.col("strength")) <= residual_tolerance * (
        1 - damping
    ) * F.min(F.col("earlier") / F.col("strength"))
