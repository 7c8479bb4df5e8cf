"""Pairs of values that co-occur in an article.

Pairs are generated from each article's own lists, never by joining on a value, so a theme or name that appears in a
third of all articles causes no join skew. Callers aggregate the pairs before they are shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsweir.functions.lists import distinct_values
from newsweir.operators.joins import repartition_for_expansion
from newsweir.operators.mentions import count_values
from newsweir.scratch import materialize

# No input row expands to more than TILE * TILE pairs.
TILE = 512


def explode_pairs(
    articles: DataFrame,
    left: str,
    right: str,
    keep_columns: Sequence[str] = (),
    min_articles: int = 1,
) -> DataFrame:
    """Return one row per article and pair of values from the array columns ``left`` and ``right``.

    If both name the same column, each pair appears once, smaller value first. Articles with long lists are split into
    tiles and distributed across the cluster, after dropping values found in fewer than ``min_articles`` articles.
    """
    is_long = F.size(left).cast("long") * F.size(right) > TILE * TILE
    tiles = articles.filter(~is_long).select(
        *keep_columns,
        distinct_values(left).alias("lefts"),
        distinct_values(right).alias("rights")
    )
    long_lists = articles.filter(is_long).select(
        F.col("gkg_record_id").alias("owner"), *keep_columns, *{left, right}
    )
    if long_lists.count():
        long_lists = materialize(long_lists)
        left_chunks = _chunk_long_lists(
            long_lists, articles, left, keep_columns, min_articles
        ).withColumnRenamed("piece", "lefts")
        right_chunks = _chunk_long_lists(
            long_lists, articles, right, (), min_articles
        ).withColumnRenamed("piece", "rights")
        long_tiles = repartition_for_expansion(
            left_chunks.join(right_chunks, "owner"), "owner", "lefts", "rights"
        )
        tiles = tiles.unionByName(long_tiles.drop("owner"))

    pairs = tiles.withColumn("left", F.explode_outer("lefts")).withColumn(
        "right", F.explode_outer("rights")
    )
    is_valid_pair = (
        F.col("left") < F.col("right")
        if left == right
        else F.isnotnull("left") & F.isnotnull("right")
    )
    return pairs.filter(is_valid_pair).select("left", "right", *keep_columns)


def _chunk_long_lists(
    long_lists: DataFrame,
    articles: DataFrame,
    column: str,
    keep_columns: Sequence[str],
    min_articles: int,
) -> DataFrame:
    """Split each long list into chunks of at most ``TILE`` values, one per row in the ``piece`` column."""
    entries = long_lists.select(
        "owner",
        *keep_columns,
        F.posexplode(distinct_values(column)).alias("at", "value")
    )
    if min_articles > 1:
        entries = entries.join(
            count_values(articles, column, "value", min_articles), "value", "left_semi"
        )
    chunks = entries.groupBy(
        "owner", *keep_columns, F.floor(F.col("at") / TILE).alias("number")
    )
    return chunks.agg(F.sort_array(F.collect_list("value")).alias("piece")).drop(
        "number"
    )


def count_cooccurrences(
    articles: DataFrame, column: str, min_articles: int = 1
) -> DataFrame:
    """Count articles (``weight``) per value pair ``left`` < ``right``, keeping counts of at least ``min_articles``."""
    pairs = explode_pairs(articles, column, column, min_articles=min_articles)
    return (
        pairs.groupBy("left", "right")
        .agg(F.count("*").alias("weight"))
        .filter(F.col("weight") >= min_articles)
    )
