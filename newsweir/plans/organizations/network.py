"""Co-occurrence networks of organizations and persons."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsweir.operators.centrality import rank_by_cooccurrence
from newsweir.operators.graph import find_nearest_seeds
from newsweir.operators.joins import join_lookup
from newsweir.operators.mentions import count_values
from newsweir.operators.pairs import count_cooccurrences, explode_pairs
from newsweir.operators.ranking import top_n_per_group
from newsweir.sources.snapshot import Snapshot


def link_persons(
    articles: DataFrame, min_articles: int = 2, limit: int = 5
) -> DataFrame:
    """Return the top ``limit`` persons for each organization by co-occurrence count.

    ``person_share`` is the fraction of the person's articles that also mention the organization.
    """
    pairs = (
        explode_pairs(
            articles,
            "organization_names",
            "person_names",
            ["published_at"],
            min_articles,
        )
        .groupBy(F.col("left").alias("organization"), F.col("right").alias("person"))
        .agg(
            F.count("*").alias("n_articles"),
            F.min("published_at").alias("first_seen"),
            F.max("published_at").alias("last_seen"),
        )
        .filter(F.col("n_articles") >= min_articles)
    )
    top_pairs = top_n_per_group(
        pairs, ["organization"], [F.desc("n_articles"), "person"], limit, "link_rank"
    )
    person_counts = count_values(articles, "person_names", "person", min_articles).toDF(
        "person", "n_person"
    )
    share = (F.col("n_articles") / F.col("n_person")).alias("person_share")
    links = join_lookup(top_pairs, person_counts, ["person"], weight="n_person")
    return links.select(
        "organization",
        "person",
        "link_rank",
        "n_articles",
        share,
        "first_seen",
        "last_seen",
    )


def person_organization_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the persons most often mentioned with each organization, for corporate governance research."""
    return link_persons(Snapshot(spark, data_dir).articles())


def rank_organizations(articles: DataFrame) -> DataFrame:
    """Compute weighted PageRank for organizations that co-occur with at least one other organization."""
    return rank_by_cooccurrence(articles, "organization_names").withColumnRenamed(
        "node", "organization"
    )


def organization_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank organizations by centrality in the co-occurrence graph."""
    return rank_organizations(Snapshot(spark, data_dir).articles())


def expand_organization_lists(
    articles: DataFrame, rules: DataFrame, min_articles: int = 2
) -> DataFrame:
    """Find the organizations reachable from each category's curated seed list in the co-occurrence graph.

    An edge requires at least ``min_articles`` shared articles. ``hops`` is the distance to the nearest seed and
    ``origin`` is that seed, with ties broken by name in ascending order.
    """
    curated = (
        rules.filter(F.col("kind") == "organization")
        .select("category", F.col("value").alias("node"))
        .distinct()
    )
    seeds = curated.join(
        count_values(articles, "organization_names", "node"), "node", "left_semi"
    )
    edges = count_cooccurrences(articles, "organization_names", min_articles)
    return find_nearest_seeds(edges, seeds, "category").withColumnRenamed(
        "node", "organization"
    )


def category_organization_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return candidates for each category's organization list, with their graph distance from it."""
    snapshot = Snapshot(spark, data_dir)
    return expand_organization_lists(snapshot.articles(), snapshot.rules())
