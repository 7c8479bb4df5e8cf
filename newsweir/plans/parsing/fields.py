"""Parse the raw fields of every feed row with the same expressions as a load, flattening the output for inspection."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsweir.functions import parsing
from newsweir.functions.casts import safe_timestamp
from newsweir.functions.lists import map_by_kind
from newsweir.operators.mentions import explode_value_counts
from newsweir.sources.schemas import NUMBER
from newsweir.sources.snapshot import Snapshot

_RAW_LISTS = {
    "theme": "v2themes",
    "organization": "v2organizations",
    "person": "v2persons",
}


def parse_tone_and_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each record's publication time, average tone and quotations into their stored format."""
    feed = Snapshot(spark, data_dir).feed()
    return feed.select(
        "gkgrecordid",
        safe_timestamp(F.col("date")).alias("published_at"),
        parsing.average_tone(F.col("v2tone")).cast("double").alias("tone_avg"),
        F.col("v2tone").alias("tone_raw"),
        parsing.null_if_empty(F.col("quotations")).alias("mentioned_quotes"),
    )


def parse_name_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's distinct themes, organizations and persons with their mention counts."""
    raw_lists = map_by_kind(
        {kind: F.col(column) for kind, column in _RAW_LISTS.items()}
    )
    by_kind = (
        Snapshot(spark, data_dir)
        .feed()
        .select("gkgrecordid", F.explode(raw_lists).alias("kind", "text"))
    )
    return explode_value_counts(
        by_kind, parsing.list_values(F.col("text")), "gkgrecordid", "kind"
    )


def _explode_blocks(feed: DataFrame, column: str) -> DataFrame:
    """Explode a raw column into one row per ``block``, with a 1-based index within each record."""
    rows = feed.select(
        "gkgrecordid",
        F.posexplode(parsing.blocks(F.col(column))).alias("position", "block"),
    )
    return rows.select(
        "gkgrecordid", (F.col("position") + 1).alias("mention_index"), "block"
    )


def _flatten_mention(rows: DataFrame, mention: Column) -> DataFrame:
    """Flatten the ``mention`` struct into columns, casting ``NUMBER`` fields to double."""
    flattened = rows.withColumn("mention", mention).select(
        "gkgrecordid", "mention_index", "mention.*"
    )
    numeric_columns = [
        field.name for field in flattened.schema if field.dataType == NUMBER
    ]
    return flattened.withColumns(
        {name: F.col(name).cast("double") for name in numeric_columns}
    )


def parse_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each location mention into nine typed fields; in a malformed block, only unparseable values become null."""
    rows = _explode_blocks(Snapshot(spark, data_dir).feed(), "v2locations")
    rows = rows.withColumn("fields", parsing.location_fields(F.col("block")))
    return _flatten_mention(rows, parsing.location(F.col("fields")))


def parse_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each amount mention into its value, object and offset; a malformed block yields a row of nulls."""
    return _flatten_mention(
        _explode_blocks(Snapshot(spark, data_dir).feed(), "amounts"),
        parsing.amount(F.col("block")),
    )


def parse_all_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each additional name and its offset; a malformed block yields a row of nulls."""
    return _flatten_mention(
        _explode_blocks(Snapshot(spark, data_dir).feed(), "allnames"),
        parsing.name(F.col("block")),
    )
