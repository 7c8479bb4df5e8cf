"""Completeness metrics for the articles written by each load."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsweir.functions.logic import is_non_empty
from newsweir.sources.snapshot import Snapshot


def _malformed_mention_flags() -> dict[str, Column]:
    """Return a flag per mention kind, true if any mention has a null numeric field or out-of-range coordinates."""

    def build_null_checks(column: str, *numeric_fields: str) -> list[Column]:
        return [
            F.exists(f"{column}.{field}", F.isnull)
            for field in (*numeric_fields, "char_offset")
        ]

    def is_out_of_range(axis: str, limit: int) -> Column:
        return F.exists(
            f"location_mentions.{axis}", lambda degrees: F.abs(degrees) > limit
        )

    range_checks = [is_out_of_range("lat", 90), is_out_of_range("long", 180)]
    checks_by_kind = {
        "location": build_null_checks(
            "location_mentions", "location_type", "lat", "long"
        )
        + range_checks,
        "amount": build_null_checks("mentioned_amounts", "amount"),
        "name": build_null_checks("additional_names"),
    }
    return {kind: reduce(or_, checks) for kind, checks in checks_by_kind.items()}


def profile_loads(articles: DataFrame) -> DataFrame:
    """Summarize article counts, publication time range and missing or malformed values per batch and load day.

    Permissive parsing produces nulls instead of errors when the feed format changes; these metrics expose that drift.
    """
    malformed_flags = _malformed_mention_flags()
    return articles.groupBy(
        F.col("loaded_at").cast("date").alias("load_day"), "extraction_batch_id"
    ).agg(
        F.count("*").alias("n_articles"),
        F.min("published_at").alias("first_published_at"),
        F.max("published_at").alias("last_published_at"),
        F.count_if(F.isnull("published_at")).alias("n_undated"),
        F.count_if(~is_non_empty(F.col("media_outlet"))).alias("n_without_outlet"),
        F.count_if(F.isnull("tone_avg")).alias("n_without_tone"),
        F.count_if(F.size("theme_codes") == 0).alias("n_without_themes"),
        F.count_if(reduce(or_, malformed_flags.values())).alias(
            "n_with_damaged_mention"
        ),
        *[
            F.count_if(is_malformed).alias(f"n_with_damaged_{kind}")
            for kind, is_malformed in malformed_flags.items()
        ],
    )


def load_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing and malformed values for each load."""
    return profile_loads(Snapshot(spark, data_dir).articles())
