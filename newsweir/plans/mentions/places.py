"""Geographic aggregations. Each article is counted once per place, regardless of how often it mentions it."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newsweir.functions.aggregates import most_frequent_value, weighted_mean_tone, tone
from newsweir.functions.lists import select_struct_fields
from newsweir.functions.logic import all_hold
from newsweir.functions.parsing import null_if_empty
from newsweir.operators.mentions import is_first_occurrence, explode_sorted_entries
from newsweir.sources.snapshot import Snapshot

_COUNTRY_LOCATION_TYPE = 1


def _has_valid_coordinates(lat: Column, long: Column) -> Column:
    return lat.between(-90, 90) & long.between(-180, 180)


def _mention_totals(is_first_in_article: Column) -> list[Column]:
    """Build aggregates for the mention count, and for article counts and tone totals deduplicated by article."""
    return [
        F.count("*").alias("n_mentions"),
        F.count_if(is_first_in_article).alias("n_articles"),
        F.sum(F.when(is_first_in_article, tone())).alias("tone_sum"),
        F.count_if(is_first_in_article & F.isnotnull("tone_avg")).alias("n_toned"),
    ]


def summarize_places(articles: DataFrame) -> DataFrame:
    """Aggregate mentions, articles, outlets and tone per country and region, with its share of the country's articles."""

    def to_region(mention: Column) -> Column:
        adm1_code = F.coalesce(mention["adm1_code"], F.lit(""))
        return F.struct(
            mention["country_code"].alias("country_code"), adm1_code.alias("adm1_code")
        )

    mentions = select_struct_fields("location_mentions", "country_code", "adm1_code")
    regions = F.transform(
        F.filter(mentions, lambda mention: mention["country_code"] != ""), to_region
    )
    by_outlet = (
        explode_sorted_entries(articles, regions, "media_outlet", tone())
        .groupBy("entry.country_code", "entry.adm1_code", "media_outlet")
        .agg(
            *_mention_totals(is_first_occurrence("country_code", "adm1_code")),
            F.count_if(is_first_occurrence("country_code")).alias("n_opening_country"),
        )
    )
    places = by_outlet.groupBy("country_code", "adm1_code").agg(
        F.sum("n_mentions").alias("n_mentions"),
        F.sum("n_articles").alias("n_articles"),
        F.count("media_outlet").alias("n_outlets"),
        weighted_mean_tone().alias("mean_tone"),
        F.sum("n_opening_country").alias("n_opening_country"),
    )
    n_country_articles = F.sum("n_opening_country").over(
        Window.partitionBy("country_code")
    )
    return places.withColumn(
        "country_share", F.col("n_articles") / n_country_articles
    ).drop("n_opening_country")


def place_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mention counts and mean tone per country and region for all stored articles."""
    return summarize_places(Snapshot(spark, data_dir).articles())


def aggregate_by_grid_cell(articles: DataFrame) -> DataFrame:
    """Aggregate mentions, articles, tone and the top name per one-degree cell, excluding country-level mentions."""

    def is_point(mention: Column) -> Column:
        return (
            mention["location_type"] > _COUNTRY_LOCATION_TYPE
        ) & _has_valid_coordinates(mention["lat"], mention["long"])

    def to_grid_cell(mention: Column) -> Column:
        return F.struct(
            F.floor(mention["lat"]).cast("int").alias("cell_lat"),
            F.floor(mention["long"]).cast("int").alias("cell_long"),
            null_if_empty(mention["name"]).alias("name"),
        )

    points = F.filter(
        select_struct_fields(
            "location_mentions", "location_type", "lat", "long", "name"
        ),
        is_point,
    )
    by_name = (
        explode_sorted_entries(articles, F.transform(points, to_grid_cell), tone())
        .groupBy("entry.cell_lat", "entry.cell_long", "entry.name")
        .agg(*_mention_totals(is_first_occurrence("cell_lat", "cell_long")))
    )
    return by_name.groupBy("cell_lat", "cell_long").agg(
        F.sum("n_mentions").alias("n_mentions"),
        F.sum("n_articles").alias("n_articles"),
        weighted_mean_tone().alias("mean_tone"),
        most_frequent_value("name", "n_mentions").alias("top_name"),
    )


def location_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return coverage and mean tone per grid cell for all stored articles."""
    return aggregate_by_grid_cell(Snapshot(spark, data_dir).articles())


def build_gazetteer(articles: DataFrame) -> DataFrame:
    """Return each place's most frequent name and coordinates, with measures of how much its mentions vary.

    Ingestion keeps each block's coordinates as is, even if they are wrong. Join mentions to this table on
    ``country_code`` and ``feature_id`` to map them with the most frequent coordinates instead.
    """
    place_keys = ["country_code", "feature_id"]
    lat = F.col("lat")
    long = F.col("long")
    mentions = articles.select(
        F.inline(
            select_struct_fields(
                "location_mentions", *place_keys, "name", "lat", "long"
            )
        )
    )
    is_valid = all_hold(
        F.col(column) != "" for column in (*place_keys, "name")
    ) & _has_valid_coordinates(lat, long)
    variants = mentions.filter(is_valid).groupBy(*place_keys, "name", lat, long).count()
    variants = variants.withColumn("reading", F.struct("name", lat, long))
    places = variants.groupBy(place_keys).agg(
        most_frequent_value("reading", "count").alias("usual"),
        F.sum("count").alias("n_mentions"),
        (F.max("count") / F.sum("count")).alias("usual_share"),
        F.greatest(F.max(lat) - F.min(lat), F.max(long) - F.min(long))
        .cast("double")
        .alias("spread_degrees"),
    )
    coordinates = [
        F.col(f"usual.{axis}").cast("double").alias(axis) for axis in ("lat", "long")
    ]
    return places.select(
        *place_keys,
        "usual.name",
        *coordinates,
        "n_mentions",
        "usual_share",
        "spread_degrees",
    )


def place_gazetteer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the canonical name and coordinates of every place in the store."""
    return build_gazetteer(Snapshot(spark, data_dir).articles())
