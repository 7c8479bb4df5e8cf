"""Catalog of searchable entities."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsweir.functions.aggregates import most_frequent_value
from newsweir.functions.lists import NAME_COLUMNS
from newsweir.operators.mentions import explode_values_by_kind
from newsweir.sources.snapshot import Snapshot

SEARCHABLE_COLUMNS = {
    "theme": "theme_codes",
    **NAME_COLUMNS,
    "location": "location_mentions.name",
}


def list_entities(articles: DataFrame) -> DataFrame:
    """List each theme, organization, person and location with article and outlet counts, time range and top outlet."""
    mentions = explode_values_by_kind(
        articles, SEARCHABLE_COLUMNS, "value", "media_outlet", "published_at"
    )
    by_outlet = mentions.groupBy("kind", "value", "media_outlet").agg(
        F.count("*").alias("n_here"),
        F.min("published_at").alias("first"),
        F.max("published_at").alias("last"),
    )
    entities = by_outlet.groupBy("value", "kind").agg(
        F.sum("n_here").alias("n_articles"),
        F.count("media_outlet").alias("n_outlets"),
        F.min("first").alias("first_seen"),
        F.max("last").alias("last_seen"),
        most_frequent_value("media_outlet", "n_here").alias("top_outlet"),
    )
    return entities.select(
        "kind",
        "value",
        "n_articles",
        "n_outlets",
        "first_seen",
        "last_seen",
        "top_outlet",
    )


def entity_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the searchable entity names with their coverage statistics."""
    return list_entities(Snapshot(spark, data_dir).articles())
