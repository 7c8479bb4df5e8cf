"""Theme co-occurrence, frequent itemsets and community detection."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsweir.operators.communities import detect_communities
from newsweir.operators.itemsets import find_frequent_itemsets
from newsweir.operators.joins import join_lookup
from newsweir.operators.mentions import count_values
from newsweir.operators.pairs import count_cooccurrences
from newsweir.operators.sizes import materialize_with_size
from newsweir.sources.snapshot import Snapshot


def measure_cooccurrence(articles: DataFrame, min_articles: int = 2) -> DataFrame:
    """Compute lift and Jaccard similarity for theme pairs that co-occur in at least ``min_articles`` articles."""
    pairs = count_cooccurrences(articles, "theme_codes", min_articles).toDF(
        "theme_a", "theme_b", "n_both"
    )
    counts, size = materialize_with_size(
        count_values(articles, "theme_codes", "theme", min_articles)
    )
    for side in "ab":
        theme_col = f"theme_{side}"
        count_col = f"n_{side}"
        pairs = join_lookup(
            pairs,
            counts.toDF(theme_col, count_col),
            [theme_col],
            weight=count_col,
            max_bytes=size.n_bytes,
        )
    n_both = F.col("n_both")
    n_a = F.col("n_a")
    n_b = F.col("n_b")
    lift = n_both / n_a * articles.agg(F.count("*")).scalar() / n_b
    jaccard = n_both / (n_a + n_b - n_both)
    return pairs.select(
        "theme_a",
        "theme_b",
        n_both,
        n_a,
        n_b,
        lift.alias("lift"),
        jaccard.alias("jaccard"),
    )


def theme_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often theme pairs co-occur relative to chance."""
    return measure_cooccurrence(Snapshot(spark, data_dir).articles())


def mine_theme_sets(
    articles: DataFrame, min_articles: int = 5, min_support: Fraction = Fraction(1, 200)
) -> DataFrame:
    """Find all itemsets of two or more themes that meet both the ``min_articles`` and ``min_support`` thresholds."""
    n_total = articles.count()
    itemsets = find_frequent_itemsets(
        articles, "theme_codes", max(min_articles, math.ceil(min_support * n_total))
    )
    return itemsets.select(
        F.array_join(F.sort_array("members"), ";").alias("themes"),
        F.size("members").alias("set_size"),
        "n_articles",
        F.try_divide("n_articles", F.lit(n_total)).alias("support"),
    )


def frequent_theme_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report frequent theme combinations as candidate category definitions."""
    return mine_theme_sets(Snapshot(spark, data_dir).articles())


def detect_theme_communities(articles: DataFrame, min_articles: int = 2) -> DataFrame:
    """Cluster the theme co-occurrence graph into high-modularity communities, each labeled with its smallest theme."""
    communities = detect_communities(
        count_cooccurrences(articles, "theme_codes", min_articles)
    )
    return communities.select(
        F.col("node").alias("theme"), "strength", "community", "modularity"
    )


def theme_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report theme communities, based only on co-occurrence, as candidates for new categories."""
    return detect_theme_communities(Snapshot(spark, data_dir).articles())
