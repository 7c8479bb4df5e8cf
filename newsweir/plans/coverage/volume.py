"""Article volume over time, relative to the number of outlets."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsweir.functions.aggregates import weighted_mean_tone, tone_aggregates, total
from newsweir.functions.periods import truncate_to_month, unpartitioned_calendar_window
from newsweir.sources.snapshot import Snapshot

_ROLLUP_LEVELS = {
    "year_type": ["published_year", "media_type"],
    "year": ["published_year"],
    "total": [],
}


def describe_store(articles_df: DataFrame) -> DataFrame:
    """Summarize article and outlet counts, date range and tone overall, per year, and per year and media type.

    All three levels roll up from one shuffle at the finest grain. The total row is returned even for an empty store.
    """
    base_stats_df = articles_df.groupBy(
        F.year("published_at").alias("published_year"), "media_type", "media_outlet"
    ).agg(
        *tone_aggregates(),
        F.count_if(F.size("theme_codes") > 0).alias("n_with_themes"),
        F.min("published_at").alias("first"),
        F.max("published_at").alias("last"),
    )
    aggregates = [
        total("n_articles").alias("n_articles"),
        F.count_distinct("media_outlet").alias("n_outlets"),
        total("n_with_themes").alias("n_with_themes"),
        F.min("first").alias("first_published_at"),
        F.max("last").alias("last_published_at"),
        weighted_mean_tone().alias("mean_tone"),
    ]
    rollup_dfs = [
        base_stats_df.groupBy(keys)
        .agg(*aggregates)
        .select(F.lit(level).alias("level"), "*")
        for level, keys in _ROLLUP_LEVELS.items()
    ]
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), rollup_dfs
    )


def descriptive_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report descriptive statistics for the loaded store."""
    return describe_store(Snapshot(spark, data_dir).articles())


def _aggregate_volume(articles_df: DataFrame, period: Column) -> DataFrame:
    grouped_articles = articles_df.filter(F.isnotnull("published_at")).groupBy(period)
    return grouped_articles.agg(
        F.count("*").alias("n_articles"),
        F.count_distinct("media_outlet").alias("n_outlets"),
    )


def correlate_coverage(articles_df: DataFrame) -> DataFrame:
    """Compute yearly article and outlet counts and their Pearson correlation, which is null if either is constant."""
    yearly_df = _aggregate_volume(
        articles_df, F.year("published_at").alias("published_year")
    )
    covariance = F.covar_pop("n_articles", "n_outlets").over(
        unpartitioned_calendar_window()
    )
    stddev_product = F.stddev_pop("n_articles").over(
        unpartitioned_calendar_window()
    ) * F.stddev_pop("n_outlets").over(unpartitioned_calendar_window())
    return yearly_df.withColumns(
        {
            "articles_per_outlet": F.try_divide("n_articles", "n_outlets"),
            "correlation": F.try_divide(covariance, stddev_product),
        }
    )


def coverage_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how yearly volume correlates with the number of monitored outlets."""
    return correlate_coverage(Snapshot(spark, data_dir).articles())


def adjust_volume_for_coverage(articles_df: DataFrame) -> DataFrame:
    """Compare each month's volume with the prediction from a least-squares linear regression on outlet count."""
    monthly_df = _aggregate_volume(
        articles_df, truncate_to_month(F.col("published_at")).alias("month_start")
    )
    global_window = unpartitioned_calendar_window()
    slope = F.coalesce(
        F.regr_slope("n_articles", "n_outlets").over(global_window), F.lit(0.0)
    )
    intercept = F.avg("n_articles").over(global_window) - slope * F.avg(
        "n_outlets"
    ).over(global_window)
    expected_articles = F.col("intercept") + F.col("slope") * F.col("n_outlets")
    return monthly_df.withColumns({"slope": slope, "intercept": intercept}).withColumns(
        {
            "expected_articles": expected_articles,
            "volume_ratio": F.when(
                expected_articles > 0, F.col("n_articles") / expected_articles
            ),
        }
    )


def coverage_adjusted_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly volume adjusted for source coverage, to isolate changes in media attention."""
    return adjust_volume_for_coverage(Snapshot(spark, data_dir).articles())
