"""Connected components and tree roots, with an iteration count logarithmic in the length of the longest path."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsweir.operators.graph import symmetrize_edges
from newsweir.operators.joins import join_lookup
from newsweir.operators.sizes import Size, materialize_with_size
from newsweir.scratch import materialize_with_metrics


def connected_components(links: DataFrame) -> DataFrame:
    """Label each ``node`` in ``links`` (left, right) with its ``component``, identified by a representative node.

    Uses randomized contraction (Boegeholz, Brand and Todor, 2020): every node merges into the node with the lowest
    hash among itself and its neighbours, until no edges remain.
    """
    rounds = []
    links, n_links = materialize_with_metrics(
        links.select("left", "right"), F.count("*")
    )
    while n_links or not rounds:
        hashed_endpoints = [
            F.struct(
                F.xxhash64(F.lit(len(rounds)), endpoint), F.col(endpoint).alias("end")
            )
            for endpoint in ("node", "partner")
        ]
        representative = F.min(F.least(*hashed_endpoints))["end"].alias("component")
        mapping, size = materialize_with_size(
            symmetrize_edges(links).groupBy("node").agg(representative)
        )
        rounds.append((mapping, size))
        for endpoint in ("left", "right"):
            links = _merged(links, endpoint, mapping, size)
        cross_links = links.filter(F.col("left") != F.col("right"))
        cross_links = cross_links.select(
            F.least("left", "right").alias("left"),
            F.greatest("left", "right").alias("right"),
        )
        links, n_links = materialize_with_metrics(cross_links.distinct(), F.count("*"))

    # Mappings from later rounds are smaller, so compose them first.
    resolved, resolved_size = rounds.pop()
    for mapping, size in reversed(rounds):
        resolved = _merged(mapping, "component", resolved, resolved_size)
        resolved_size = size
    return resolved


def _merged(df: DataFrame, column: str, mapping: DataFrame, size: Size) -> DataFrame:
    """Replace each node in ``column`` with its representative in ``mapping``, if it has one."""
    joined = join_lookup(
        df, mapping.toDF(column, "merged"), [column], "left", max_bytes=size.n_bytes
    )
    return joined.withColumn(column, F.coalesce("merged", column)).select(df.columns)


def with_component(
    df: DataFrame, node_column: str, links: DataFrame, output_column: str
) -> DataFrame:
    """Add the connected component of ``node_column`` as ``output_column``. An isolated node is its own component."""
    joined = df.join(
        connected_components(links).toDF(node_column, output_column),
        node_column,
        "left",
    )
    return joined.withColumn(output_column, F.coalesce(output_column, node_column))


def find_roots(parents: DataFrame) -> DataFrame:
    """Return the ``root`` of each node in a forest given as ``(node, parent)`` rows.

    Uses pointer jumping: each iteration replaces a node's ancestor with that ancestor's ancestor, doubling the
    distance covered.
    """
    ancestors, size = materialize_with_size(
        parents.select("node", F.col("parent").alias("root"))
    )
    n_updated = size.n_rows
    while n_updated:
        joined = join_lookup(
            ancestors,
            ancestors.toDF("root", "higher"),
            ["root"],
            "left",
            max_bytes=size.n_bytes,
        )
        joined, size, n_updated = materialize_with_size(joined, F.count("higher"))
        ancestors = joined.select("node", F.coalesce("higher", "root").alias("root"))
    return ancestors
