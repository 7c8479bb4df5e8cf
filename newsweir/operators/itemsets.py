"""Frequent itemset mining over array columns."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsweir.functions.lists import string_array
from newsweir.operators.joins import join_lookup
from newsweir.operators.mentions import count_values
from newsweir.operators.sizes import materialize_with_size
from newsweir.scratch import materialize


def find_frequent_itemsets(
    articles: DataFrame, column: str, min_articles: int
) -> DataFrame:
    """Return every itemset of two or more ``members`` whose support, ``n_articles``, is at least ``min_articles``.

    Itemsets grow by one item per iteration. Each keeps the suffixes (``rest``) of the lists that contain it, pruned
    to the items that can still extend it, so no list is ever expanded into all its subsets. Rare items are added
    first, so suffixes consist of common items, and identical suffixes are merged into one row with a count. Unlike a
    prefix tree, these rows stay distributed across the cluster however frequent an itemset is.

    ``min_articles`` should be derived from a fraction of all articles. The average list length divided by that
    fraction then bounds the number of frequent items, which are collected to the driver to assign integer ids.
    """
    counts = count_values(articles, column, "value", min_articles).collect()
    frequent_items = [
        row.value for row in sorted(counts, key=lambda row: -row.n_articles)
    ]
    items_by_frequency = string_array(frequent_items)
    article_items = F.filter(column, lambda value: value.isin(frequent_items))
    item_ids = F.transform(
        article_items,
        lambda value: F.array_position(items_by_frequency, value).cast("int"),
    )
    suffix = F.sort_array(F.array_distinct(item_ids), asc=False)
    suffixes = articles.select(F.array().cast("array<int>"), suffix, F.lit(1)).toDF(
        "members", "rest", "n_articles"
    )

    itemsets_by_level, n_extendable = [], 1
    while n_extendable:
        suffixes = materialize(_extend_itemsets(suffixes))
        extensions, size, n_extendable = materialize_with_size(
            _find_frequent_extensions(suffixes, min_articles), F.count_if("can_grow")
        )
        itemsets_by_level.append(
            extensions.select("members", F.inline(F.arrays_zip("values", "counts")))
        )
        extendable = extensions.filter("can_grow").select("members", "values")
        suffixes = join_lookup(
            suffixes, extendable, ["members"], max_bytes=size.n_bytes
        )
        suffixes = suffixes.withColumn(
            "rest", F.array_intersect("values", "rest")
        ).drop("values")

    members = F.transform(
        F.array_append("members", F.col("values")),
        lambda item_id: items_by_frequency[item_id - 1],
    )
    return reduce(DataFrame.union, itemsets_by_level).select(
        members.alias("members"), F.col("counts").alias("n_articles")
    )


def _extend_itemsets(suffixes: DataFrame) -> DataFrame:
    """Extend each itemset by each item in its suffix.

    The more frequent items that follow become the new suffix. Rows with an empty suffix are dropped.
    """
    exploded = suffixes.select(
        "*", F.posexplode_outer("rest").alias("position", "value")
    )
    members = F.array_append("members", F.col("value")).alias("members")
    suffix = F.slice("rest", F.col("position") + 2, F.size("rest")).alias("rest")
    has_suffix = F.col("position") + 1 < F.size("rest")
    return (
        exploded.filter(has_suffix)
        .groupBy(members, suffix)
        .agg(F.sum("n_articles").alias("n_articles"))
    )


def _find_frequent_extensions(suffixes: DataFrame, min_articles: int) -> DataFrame:
    """Return each itemset's frequent extensions (``values``) and their support (``counts``), rarest first."""
    support_counts = (
        suffixes.select("members", F.explode("rest").alias("value"), "n_articles")
        .groupBy("members", "value")
        .agg(F.sum("n_articles").alias("n_articles"))
        .filter(F.col("n_articles") >= min_articles)
    )
    sorted_extensions = F.sort_array(F.collect_list(F.struct("n_articles", "value")))
    return support_counts.groupBy("members").agg(
        sorted_extensions["value"].alias("values"),
        sorted_extensions["n_articles"].alias("counts"),
        (F.count("*") > 1).alias("can_grow"),
    )
