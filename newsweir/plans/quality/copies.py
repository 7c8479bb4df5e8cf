"""Audits of duplicate feed records and duplicate URLs in the store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsweir.functions.periods import truncate_to_month
from newsweir.functions.records import content_chars, has_themes, row_digest
from newsweir.operators.copies import deduplicate_records
from newsweir.operators.keys import semi_join_keys
from newsweir.operators.sizes import materialize_with_size
from newsweir.sources.schemas import RAW_COLUMNS
from newsweir.sources.snapshot import Snapshot

# Content length is a 32-bit integer, so a record with themes always outranks one without.
_HAS_THEMES_WEIGHT = 1 << 32


def best_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most complete record for each ID in the feed, regardless of relevance."""
    deduplicated = deduplicate_records(
        Snapshot(spark, data_dir).feed().filter(F.isnotnull("gkgrecordid"))
    )
    return deduplicated.select(
        "gkgrecordid",
        "n_copies",
        content_chars().alias("content_chars"),
        "date",
        "documentidentifier",
        "v2tone",
        "v2themes",
        "ingest_date",
    )


def compare_duplicates(feed: DataFrame) -> DataFrame:
    """Summarize how each ID's duplicates differ and whether a more complete one arrived after the first month.

    Such late-arriving records are not stored, because loads never overwrite an existing article. Only digests and
    sizes are shuffled, not the text columns.
    """
    records_with_id = feed.filter(F.isnotnull("gkgrecordid"))
    duplicate_ids = (
        records_with_id.groupBy("gkgrecordid")
        .count()
        .filter(F.col("count") > 1)
        .drop("count")
    )
    duplicates = semi_join_keys(
        records_with_id, *materialize_with_size(duplicate_ids)
    ).select(
        "gkgrecordid",
        row_digest(RAW_COLUMNS).alias("version"),
        truncate_to_month(F.col("ingest_date")).alias("month"),
        has_themes().alias("themed"),
        content_chars().alias("chars"),
    )
    completeness = F.col("themed").cast("long") * _HAS_THEMES_WEIGHT + F.col("chars")
    # Pack month and completeness into one key that is smallest for the earliest month's most complete record.
    sort_key = (
        F.unix_date("month").cast("long") * (2 * _HAS_THEMES_WEIGHT) - completeness
    )
    stats_by_id = duplicates.groupBy("gkgrecordid").agg(
        F.count("*").alias("n_copies"),
        F.count_distinct("version").alias("n_versions"),
        F.count_distinct("month").alias("n_months"),
        F.count_if(~F.col("themed")).alias("n_without_themes"),
        F.min("chars").alias("min_chars"),
        F.max("chars").alias("max_chars"),
        (F.max(completeness) > F.min_by(completeness, sort_key)).alias("richer_later"),
    )
    return stats_by_id.filter(F.col("n_copies") > 1)


def copy_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the record IDs that appear more than once in the feed."""
    return compare_duplicates(Snapshot(spark, data_dir).feed())


def find_repeated_urls(articles: DataFrame) -> DataFrame:
    """Find URLs stored under multiple IDs, with the earliest published ID and the tone spread."""
    sort_key = F.struct(F.isnull("published_at"), "published_at", "gkg_record_id")
    with_url = articles.filter(F.col("url") != "")
    url_stats = with_url.groupBy("url").agg(
        F.count("*").alias("n_articles"),
        F.min(sort_key)["gkg_record_id"].alias("first_id"),
        F.min("published_at").alias("first_published_at"),
        F.max("published_at").alias("last_published_at"),
        (F.max("tone_avg") - F.min("tone_avg")).cast("double").alias("tone_spread"),
    )
    return url_stats.filter(F.col("n_articles") > 1)


def repeated_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate URLs that would be double-counted in downstream analysis."""
    return find_repeated_urls(Snapshot(spark, data_dir).articles())
