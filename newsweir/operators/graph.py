"""An undirected graph backed by DataFrames. Each message-passing step is one join and one aggregation."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsweir.functions.aggregates import total
from newsweir.operators.joins import Salting, join_lookup, repartition_for_expansion
from newsweir.operators.sizes import fits_broadcast, materialize_with_size
from newsweir.scratch import materialize
from newsweir.session import get_shuffle_partitions

# Size of a node's per-step state (two node names and a few numbers) relative to its row in the node table.
_STATE_PER_NODE_ROW = 2
_MIN_EDGES_PER_TASK = 50_000


def symmetrize_edges(links: DataFrame) -> DataFrame:
    """Expand each undirected link ``(left, right)`` into two directed edges ``(node, partner)``."""
    endpoints = (("left", "right"), ("right", "left"))
    directions = F.array(
        [
            F.struct(F.col(src).alias("node"), F.col(dst).alias("partner"))
            for src, dst in endpoints
        ]
    )
    return links.select(F.inline(directions), "*").drop("left", "right")


def _build_hub_salting(nodes: DataFrame) -> Salting:
    return Salting.by_weight(nodes, ["node"], "n_partners")


@dataclass(frozen=True)
class Graph:
    """A graph with materialized ``edges`` (node, partner, weight) and ``nodes`` (node, n_partners, strength).

    Every edge is stored in both directions. Each node also receives its own state through a zero-weight self-loop,
    which avoids a second join per step. ``hubs`` is set if the total node state is too large to broadcast.
    """

    edges: DataFrame
    nodes: DataFrame
    n_nodes: int
    n_edges: int
    total_strength: int
    state_bytes: int
    hubs: Salting | None

    @classmethod
    def of(cls, links: DataFrame) -> "Graph":
        """Build a graph from ``(left, right, weight)`` rows that list each edge once."""
        return cls.of_edges(symmetrize_edges(links))

    @classmethod
    def of_edges(cls, edges: DataFrame) -> "Graph":
        """Build a graph from ``(node, partner, weight)`` rows that list each edge in both directions."""
        edges = materialize(edges)
        degrees = edges.groupBy("node").agg(
            F.count("*").alias("n_partners"), F.sum("weight").alias("strength")
        )
        nodes, size, n_edges, total_strength = materialize_with_size(
            degrees, total("n_partners"), total("strength")
        )
        self_loops = nodes.select(
            "node", F.col("node").alias("partner"), F.lit(0).alias("weight")
        )
        state_bytes = _STATE_PER_NODE_ROW * size.n_bytes
        hub_salting = (
            None
            if fits_broadcast(edges.sparkSession, state_bytes)
            else _build_hub_salting(nodes)
        )
        return cls(
            edges.unionByName(self_loops),
            nodes,
            size.n_rows,
            n_edges,
            total_strength,
            state_bytes,
            hub_salting,
        )

    def renamed(self, relabel: Callable[[str], Column]) -> "Graph":
        """Return a copy with nodes renamed by ``relabel``, which maps a node column's name to the new label."""
        edges = self.edges.withColumns(
            {endpoint: relabel(endpoint) for endpoint in ("node", "partner")}
        )
        nodes = self.nodes.withColumn("node", relabel("node"))
        return replace(
            self, edges=edges, nodes=nodes, hubs=self.hubs and _build_hub_salting(nodes)
        )

    @contextmanager
    def cached(self) -> Iterator["Graph"]:
        """Yield the graph with its edges partitioned for :meth:`send` and cached, so no step reshuffles them.

        If the state is broadcast, edges are partitioned by ``partner``, the aggregation key; skew is bounded because
        a hub has no more edges than there are nodes. Otherwise they are partitioned by ``node``, the join key, with
        hubs salted. Lost cache partitions are recomputed from the materialized edges.
        """
        if self.hubs:
            edges = repartition_for_expansion(
                self.hubs.split(self.edges), "node", "salt"
            ).sortWithinPartitions("node", "salt")
        else:
            n_partitions = min(
                get_shuffle_partitions(self.edges.sparkSession),
                self.n_edges // _MIN_EDGES_PER_TASK + 1,
            )
            edges = self.edges.repartition(n_partitions, "partner")
        try:
            edges.persist().count()
            yield replace(self, edges=edges)
        finally:
            edges.unpersist()

    def send(self, state: DataFrame, along: DataFrame | None = None) -> DataFrame:
        """Join the ``state`` of each ``node`` to its edges, or to the edge-derived rows in ``along`` if given."""
        edges = self.edges if along is None else along
        if not self.hubs:
            return edges.join(F.broadcast(state), "node")
        return self.hubs.join(
            edges if "salt" in edges.columns else self.hubs.split(edges), state
        )


def find_nearest_seeds(
    links: DataFrame, seeds: DataFrame, group_column: str
) -> DataFrame:
    """Run a breadth-first search over ``links`` (left, right) from the ``seeds`` (group, node) of all groups at once.

    Returns one row per group and ``node`` reachable at any depth, with its distance in ``hops`` and its nearest seed
    in ``origin``. Ties go to the smallest seed.
    """
    keys = [group_column, "node"]
    edges = symmetrize_edges(materialize(links.select("left", "right")))
    frontier, size = materialize_with_size(
        seeds.select(*keys, F.lit(0).alias("hops"), F.col("node").alias("origin"))
    )
    layers = [frontier]
    while size.n_rows:
        messages = join_lookup(edges, frontier, ["node"], max_bytes=size.n_bytes)
        candidates = messages.select(
            group_column,
            F.col("partner").alias("node"),
            (F.col("hops") + 1).alias("hops"),
            "origin",
        )
        # The graph is undirected, so any neighbour already visited is in one of the last two layers.
        combined = reduce(DataFrame.unionByName, layers[-2:], candidates)
        nearest = combined.groupBy(keys).agg(
            F.min("hops").alias("hops"), F.min("origin").alias("origin")
        )
        frontier, size = materialize_with_size(
            nearest.filter(F.col("hops") == len(layers))
        )
        layers.append(frontier)
    return reduce(DataFrame.unionByName, layers)
