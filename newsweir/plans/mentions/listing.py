"""Mention-level view of the stored articles."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsweir.functions.lists import map_by_kind
from newsweir.operators.mentions import explode_mentions
from newsweir.sources.snapshot import Snapshot

# Maps each mention kind to its array column and the struct field that holds the mention text.
_MENTION_LISTS = {
    "location": ("location_mentions", "name"),
    "amount": ("mentioned_amounts", "object"),
    "name": ("additional_names", "name"),
}


def list_mentions(articles: DataFrame) -> DataFrame:
    """Return one row per location, amount and name mention, with its ``text`` and character offset."""

    def zip_with_offsets(column: str, field: str) -> Column:
        return F.arrays_zip(
            F.col(column)[field].alias("text"),
            F.col(column)["char_offset"].alias("char_offset"),
        )

    mention_arrays = map_by_kind(
        {kind: zip_with_offsets(*source) for kind, source in _MENTION_LISTS.items()}
    )
    by_kind = articles.select(
        "gkg_record_id", F.explode(mention_arrays).alias("kind", "mentions")
    )
    return explode_mentions(by_kind, "mentions", "gkg_record_id", "kind")


def article_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all stored mentions and their offsets as a flat table for proximity analysis."""
    return list_mentions(Snapshot(spark, data_dir).articles())
