"""Very long lists as parts of a graph, without ever forming their pairs.

A *crowd* is one article's list, given as rows ``(crowd, node, n_members)``. It links each two of its members with
weight 1, but a step over it costs time in proportion to the members, not to those links.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newsweir.functions.lists import distinct_values
from newsweir.operators.graph import Graph
from newsweir.operators.joins import join_lookup
from newsweir.operators.mentions import explode_distinct_values
from newsweir.scratch import materialize

# Shorter lists are cheaper to expand into pairs, as a step over crowds takes more jobs.
MIN_CROWD = 300


def materialize_clique_members(articles: DataFrame, column: str) -> DataFrame:
    """Each article's list as a crowd, written down."""
    described = F.col("gkg_record_id").alias("crowd"), F.size(
        distinct_values(column)
    ).alias("n_members")
    return materialize(
        explode_distinct_values(articles, column, "node", *described).filter(
            F.col("n_members") > 1
        )
    )


def build_clique_self_loops(members: DataFrame) -> DataFrame:
    """Edges from each member to itself that weigh as much as its links in the crowd, and so give it its strength."""
    return members.select(
        "node", F.col("node").alias("partner"), (F.col("n_members") - 1).alias("weight")
    )


def clique_flow_correction(flow: Column) -> Column:
    """What a member gets if all send ``flow`` along each link, less what its stand-in loop gave it already."""
    # A crowd was one row's list, so one task can hold it.
    return F.sum(flow).over(Window.partitionBy("crowd")) - F.col("n_members") * flow


def count_clique_neighbors(graph: Graph, members: DataFrame) -> DataFrame:
    """The true ``n_partners`` of each ``node`` that is in a crowd.

    Members of the same crowds form a *circle*, known by a hash, and reach the same nodes through them. Those are
    listed once per circle; a member adds only its other partners.
    """
    circles = materialize(
        members.groupBy("node").agg(F.bit_xor(F.xxhash64("crowd")).alias("circle"))
    )
    crowds_of_circle = (
        join_lookup(members, circles, ["node"]).select("crowd", "circle").distinct()
    )
    reached = join_lookup(members, crowds_of_circle, ["crowd"]).select(
        "circle", F.col("node").alias("partner")
    )
    reached = materialize(reached.distinct())
    n_reached = reached.groupBy("circle").agg((F.count("*") - 1).alias("n_partners"))

    others = join_lookup(graph.edges, circles, ["node"]).join(
        reached, ["circle", "partner"], "left_anti"
    )
    counted = join_lookup(circles, n_reached, ["circle"]).select("node", "n_partners")
    return (
        counted.union(others.select("node", F.lit(1)))
        .groupBy("node")
        .agg(F.sum("n_partners").alias("n_partners"))
    )
