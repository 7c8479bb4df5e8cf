"""Aggregations and name attribution for amounts mentioned in articles."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newsweir.functions.logic import is_true
from newsweir.operators.mentions import (
    explode_mentions,
    is_first_occurrence,
    explode_sorted_entries,
)
from newsweir.operators.ranking import exact_median, with_cumulative_counts
from newsweir.sources.snapshot import Snapshot

# Maximum number of pairwise amount-name comparisons per article before switching to a window-based lookup.
MAX_COMPARISONS = 20_000


def summarize_amounts(articles: DataFrame) -> DataFrame:
    """Compute counts, min, max, exact median and sum of amounts per object and year. Units are not converted."""

    def to_entry(mention: Column) -> Column:
        return F.struct(
            F.trim(F.lower(mention["object"])).alias("object_name"),
            mention["amount"].alias("amount"),
        )

    def is_valid(mention: Column) -> Column:
        return mention["amount"].isNotNull() & (F.trim(mention["object"]) != "")

    group_keys = ["object_name", "published_year"]
    valid_articles = articles.dropna(subset=["published_at", "mentioned_amounts"])
    entries = F.transform(F.filter("mentioned_amounts", is_valid), to_entry)
    amount_counts = (
        explode_sorted_entries(
            valid_articles, entries, F.year("published_at").alias("published_year")
        )
        .groupBy("entry.object_name", "published_year", "entry.amount")
        .agg(
            F.count("*").alias("n_times"),
            F.count_if(is_first_occurrence("object_name")).alias("n_opening"),
        )
    )
    ranked = with_cumulative_counts(
        amount_counts, group_keys, "amount", weight="n_times"
    )
    return ranked.groupBy(group_keys).agg(
        F.sum("n_times").alias("n_mentions"),
        F.sum("n_opening").alias("n_articles"),
        F.min("amount").cast("double").alias("min_amount"),
        exact_median("amount").alias("median_amount"),
        F.max("amount").cast("double").alias("max_amount"),
        F.sum(F.col("amount").cast("double") * F.col("n_times")).alias("total_amount"),
    )


def amounts_by_object(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return amount statistics per object and year for all stored articles."""
    return summarize_amounts(Snapshot(spark, data_dir).articles())


def attribute_amounts(articles: DataFrame, max_distance: int = 300) -> DataFrame:
    """Match each amount that has an offset to the nearest name in its article within ``max_distance``, if any.

    Ties are broken by lowest offset, then by name. Most articles are matched in-row with array functions. Those with
    very large arrays are sorted by offset instead, so each amount is compared with at most its two adjacent names.
    """
    n_comparisons = F.array_size("mentioned_amounts").cast("long") * F.array_size(
        "additional_names"
    )
    is_large = is_true(n_comparisons > MAX_COMPARISONS)
    amounts = explode_mentions(
        articles.filter(~is_large),
        "mentioned_amounts",
        "gkg_record_id",
        "additional_names",
    )
    amounts = amounts.unionByName(_with_adjacent_names(articles.filter(is_large)))
    amounts = amounts.dropna(subset=["amount", "char_offset"])

    def to_candidate(name: Column) -> Column:
        distance = F.abs(name["char_offset"].cast("long") - F.col("char_offset"))
        sort_key = F.struct(
            distance.alias("distance"),
            name["char_offset"].alias("offset"),
            name["name"].alias("name"),
        )
        return F.when((distance <= max_distance) & (name["name"] != ""), sort_key)

    return amounts.withColumn(
        "nearest", F.array_min(F.transform("additional_names", to_candidate))
    ).select(
        "gkg_record_id",
        "mention_index",
        F.col("amount").cast("double"),
        "object",
        F.col("nearest.name").alias("nearest_name"),
        F.col("nearest.distance").cast("int").alias("distance"),
    )


def _with_adjacent_names(articles: DataFrame) -> DataFrame:
    """Explode amounts into rows, reducing ``additional_names`` to the nearest name on either side."""
    zipped = explode_mentions(
        articles, F.arrays_zip("mentioned_amounts", "additional_names"), "gkg_record_id"
    )
    # Each index of the zipped arrays yields one row for its amount and one for its name.
    tagged = zipped.withColumn("is_name", F.explode(F.lit([False, True])))
    is_name = F.col("is_name")
    name = F.col("additional_names")
    amount = F.col("mentioned_amounts")
    mentions = tagged.select(
        "gkg_record_id",
        "mention_index",
        F.when(~is_name, amount["amount"]).alias("amount"),
        amount["object"].alias("object"),
        F.when(is_name, name["char_offset"])
        .otherwise(amount["char_offset"])
        .alias("char_offset"),
        F.when(is_name & (name["name"] != ""), name).alias("named"),
    )

    def forward_fill_name(sort_order: Column) -> Column:
        # At equal offsets, names sort before amounts, and the lexicographically smallest name is the last of them.
        window = Window.partitionBy("gkg_record_id").orderBy(
            sort_order, F.desc_nulls_last("named")
        )
        return F.last("named", ignorenulls=True).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        )

    adjacent_names = F.array(
        forward_fill_name(F.asc("char_offset")),
        forward_fill_name(F.desc("char_offset")),
    )
    return (
        mentions.filter(F.isnotnull("char_offset"))
        .withColumn("additional_names", adjacent_names)
        .drop("named")
    )


def amount_nearest_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored amount with the name it most likely refers to, based on proximity."""
    return attribute_amounts(Snapshot(spark, data_dir).articles())
