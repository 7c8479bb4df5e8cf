"""Approximate nearest-neighbor search for organizations with similar themes, avoiding an all-pairs comparison.

An organization's initial candidates are the top organizations for its highest-weighted themes. Each iteration then
scores neighbors of neighbors until the results converge (NN-Descent: Dong, Charikar and Li, 2011). Every score is the
exact cosine similarity of two full profiles. Organizations and themes are encoded as numeric IDs during the search.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsweir.functions.aggregates import total
from newsweir.operators.joins import join_lookup, with_group_stats
from newsweir.operators.mentions import count_values, explode_distinct_values
from newsweir.operators.ranking import top_n_per_group
from newsweir.operators.vectors import SparseVectors
from newsweir.scratch import materialize, materialize_with_metrics
from newsweir.sources.snapshot import Snapshot

_N_TOP_THEMES = 5
# Stop once an iteration improves the total similarity by no more than this fraction.
_TOLERANCE = 0.005
_PAIR_COLUMNS = ["organization", "peer"]


def find_peers(
    articles: DataFrame, n_peers: int = 5, min_articles: int = 10
) -> DataFrame:
    """Find each organization's ``n_peers`` approximate nearest neighbors by TF-IDF theme profile.

    A theme's weight is the organization's article count for it times its log inverse document frequency in the store.
    Only organizations with at least ``min_articles`` articles and a theme of positive weight are included.
    """
    organizations = _assign_ordered_ids(
        count_values(articles, "organization_names", "name", min_articles),
        "organization",
    )
    profiles = materialize(_build_normalized_profiles(articles, organizations))
    n_neighbors = 2 * n_peers
    by_similarity = [F.desc("similarity"), "peer"]
    vectors = SparseVectors.of(
        profiles.select("organization", "theme", "weight"),
        pairs_per_vector=(2 * n_neighbors) ** 2,
    )
    candidates = _initial_candidate_pairs(profiles, n_neighbors)
    previous_total = None
    while True:
        scored = _score_pairs(candidates, vectors)
        nearest = top_n_per_group(
            scored, ["organization"], by_similarity, n_neighbors, "peer_rank"
        )
        nearest, total_similarity = materialize_with_metrics(
            nearest, total("similarity")
        )
        if (
            previous_total is not None
            and total_similarity <= (1 + _TOLERANCE) * previous_total
        ):
            return _attach_names(
                nearest.filter(F.col("peer_rank") <= n_peers), organizations
            )
        reverse_nearest = top_n_per_group(
            nearest,
            ["peer"],
            [F.desc("similarity"), "organization"],
            n_neighbors,
            "rank",
        )
        neighbors = nearest.select(_PAIR_COLUMNS).union(
            reverse_nearest.select(_PAIR_COLUMNS[::-1])
        )
        two_hop_pairs = neighbors.toDF("organization", "via").join(
            neighbors.toDF("via", "peer"), "via"
        )
        candidates = neighbors.union(two_hop_pairs.select(_PAIR_COLUMNS))
        previous_total = total_similarity


def organization_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five peers for each organization with sufficient news coverage."""
    return find_peers(Snapshot(spark, data_dir).articles())


def _assign_ordered_ids(names: DataFrame, id_column: str) -> DataFrame:
    """Add a numeric ``id_column`` that sorts in ``name`` order, so tie-breaking is deterministic on any cluster."""
    return materialize(
        names.orderBy("name").withColumn(id_column, F.monotonically_increasing_id())
    )


def _attach_names(pairs: DataFrame, organizations: DataFrame) -> DataFrame:
    """Replace the IDs in ranked pairs with names and add the organization's ``n_articles``."""
    pairs = join_lookup(pairs, organizations, ["organization"])
    pairs = join_lookup(
        pairs,
        organizations.select("organization", "name").toDF("peer", "peer_name"),
        ["peer"],
    )
    organization = F.col("name").alias("organization")
    peer = F.col("peer_name").alias("peer")
    return pairs.select(organization, "peer_rank", peer, "similarity", "n_articles")


def _build_normalized_profiles(
    articles: DataFrame, organizations: DataFrame
) -> DataFrame:
    """Build an L2-normalized TF-IDF vector per organization, as ``(organization, n_articles, theme, weight)`` rows."""
    mentions = explode_distinct_values(
        articles, "organization_names", "name", "theme_codes"
    )
    mentions = join_lookup(mentions, organizations, ["name"], weight="n_articles")
    theme_mentions = explode_distinct_values(
        mentions, "theme_codes", "name", "organization", "n_articles"
    )
    themes = count_values(articles, "theme_codes", "name").toDF("name", "n_themed")
    themes = themes.withColumn(
        "rarity", F.log(articles.agg(F.count("*")).scalar() / F.col("n_themed"))
    )
    themes = _assign_ordered_ids(themes.filter("rarity > 0"), "theme")
    tf_idf = join_lookup(
        theme_mentions.groupBy(theme_mentions.columns).count(),
        themes,
        ["name"],
        weight="n_themed",
    )
    tf_idf = tf_idf.select(
        "organization",
        "n_articles",
        "theme",
        (F.col("count") * F.col("rarity")).alias("weight"),
    )
    weight = F.col("weight")
    with_squared_norms = with_group_stats(
        tf_idf, ["organization"], squares=F.sum(weight * weight)
    )
    return with_squared_norms.withColumn("weight", weight / F.sqrt("squares")).drop(
        "squares"
    )


def _initial_candidate_pairs(profiles: DataFrame, peers_per_theme: int) -> DataFrame:
    """Pair each organization with the top organizations for its highest-weighted themes.

    Each is also paired with the most mentioned organizations, so none ends up with too few peers.
    """
    top_themes = top_n_per_group(
        profiles, ["organization"], [F.desc("weight"), "theme"], _N_TOP_THEMES, "rank"
    )
    # Theme IDs are never negative, so -1 is a safe sentinel for a theme shared by every organization.
    sentinel_rows = top_themes.filter("rank = 1").withColumns(
        {"theme": F.lit(-1), "weight": F.col("n_articles")}
    )
    candidates = profiles.unionByName(sentinel_rows.drop("rank"))
    top_peers = top_n_per_group(
        candidates,
        ["theme"],
        [F.desc("weight"), "organization"],
        peers_per_theme,
        "rank",
    )
    top_peers = top_peers.select("theme", F.col("organization").alias("peer"))
    return join_lookup(
        top_themes.unionByName(sentinel_rows), top_peers, ["theme"]
    ).select(_PAIR_COLUMNS)


def _score_pairs(pairs: DataFrame, vectors: SparseVectors) -> DataFrame:
    """Compute the cosine ``similarity`` of each distinct pair of organizations, excluding self-pairs."""
    scored = vectors.dot_products(
        pairs.filter(F.col("organization") != F.col("peer"))
    ).toDF(*_PAIR_COLUMNS, "similarity")
    return scored.withColumn("similarity", F.least("similarity", F.lit(1.0)))
