"""Daily time series per organization.

Articles are aggregated by day before windowing, so even the largest window partition has at most one row per day.
"""

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from newsweir.functions.aggregates import weighted_mean_tone, tone, tone_aggregates
from newsweir.operators.mentions import explode_distinct_values
from newsweir.sources.snapshot import Snapshot


def _daily_totals(articles: DataFrame) -> DataFrame:
    dated_articles = articles.filter(F.isnotnull("published_at"))
    day = F.col("published_at").cast("date").alias("published_day")
    mentions = explode_distinct_values(
        dated_articles, "organization_names", "organization", day, tone()
    )
    return mentions.groupBy("organization", "published_day").agg(*tone_aggregates())


def _day_range_window(start: int, end: int) -> WindowSpec:
    """Return a per-organization window from ``start`` to ``end`` days relative to the current row, inclusive."""
    return (
        Window.partitionBy("organization")
        .orderBy(F.unix_date("published_day"))
        .rangeBetween(start, end)
    )


def compute_rolling_tone(articles: DataFrame) -> DataFrame:
    """Compute daily and trailing 30-day article counts and mean tone for each day an organization is mentioned."""
    trailing_window = _day_range_window(-29, 0)
    return _daily_totals(articles).select(
        "organization",
        "published_day",
        "n_articles",
        F.try_divide("tone_sum", "n_toned").alias("mean_tone"),
        F.sum("n_articles").over(trailing_window).alias("n_articles_30d"),
        weighted_mean_tone(over=trailing_window).alias("mean_tone_30d"),
    )


def organization_rolling_tone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each organization's daily sentiment time series."""
    return compute_rolling_tone(Snapshot(spark, data_dir).articles())


def detect_spikes(
    articles: DataFrame,
    days_before: int = 28,
    days_after: int = 7,
    min_articles: int = 3,
    min_ratio: int = 5,
) -> DataFrame:
    """Find days when an organization reaches ``min_articles`` articles and ``min_ratio`` times its prior daily mean."""
    before_window = _day_range_window(-days_before, -1)
    after_window = _day_range_window(1, days_after)
    daily_stats = _daily_totals(articles).select(
        "organization",
        F.col("published_day").alias("spike_day"),
        "n_articles",
        F.coalesce(F.sum("n_articles").over(before_window), F.lit(0)).alias("n_before"),
        F.coalesce(F.sum("n_articles").over(after_window), F.lit(0)).alias("n_after"),
        F.try_divide("tone_sum", "n_toned").alias("tone_on_day"),
        weighted_mean_tone(over=before_window).alias("tone_before"),
        weighted_mean_tone(over=after_window).alias("tone_after"),
    )
    n_articles = F.col("n_articles")
    return daily_stats.filter(
        (n_articles >= min_articles)
        & (days_before * n_articles >= min_ratio * F.col("n_before"))
    )


def organization_news_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return news volume spikes with the tone before, on and after each spike day, for event studies."""
    return detect_spikes(Snapshot(spark, data_dir).articles())
