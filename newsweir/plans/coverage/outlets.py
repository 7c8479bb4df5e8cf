"""Reports that adjust for outlet turnover and for differences in baseline tone between outlets."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newsweir.functions.aggregates import (
    weighted_mean_tone,
    tone,
    tone_aggregates,
    total,
)
from newsweir.functions.periods import truncate_to_month, unpartitioned_calendar_window
from newsweir.operators.ranking import with_cumulative_counts
from newsweir.sources.snapshot import Snapshot


def measure_turnover(articles_df: DataFrame) -> DataFrame:
    """Count new, retained, returning and churned outlets per year, with the share of articles from new outlets."""
    year = F.col("published_year")
    outlet_years_df = (
        articles_df.dropna(subset=["published_at", "media_outlet"])
        .groupBy("media_outlet", F.year("published_at").alias("published_year"))
        .agg(F.count("*").alias("n_articles"))
        .withColumn(
            "years_since",
            year - F.lag(year).over(Window.partitionBy("media_outlet").orderBy(year)),
        )
    )
    years_since_active = F.col("years_since")
    yearly_df = outlet_years_df.groupBy(year).agg(
        F.count("*").alias("n_active"),
        F.count_if(years_since_active.isNull()).alias("n_new"),
        F.count_if(years_since_active == 1).alias("n_kept"),
        F.count_if(years_since_active > 1).alias("n_returned"),
        (
            total(F.when(years_since_active.isNull(), F.col("n_articles")))
            / F.sum("n_articles")
        ).alias("new_article_share"),
    )
    n_active_prev_year = F.sum("n_active").over(
        unpartitioned_calendar_window().orderBy(year).rangeBetween(-1, -1)
    )
    n_lost = (F.coalesce(n_active_prev_year, F.lit(0)) - F.col("n_kept")).alias(
        "n_lost"
    )
    return yearly_df.select(
        year, "n_active", "n_new", "n_kept", "n_returned", n_lost, "new_article_share"
    )


def outlet_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report year-over-year changes in the set of monitored outlets."""
    return measure_turnover(Snapshot(spark, data_dir).articles())


def summarize_stable_panel(articles_df: DataFrame) -> DataFrame:
    """Compute monthly volume and tone for all outlets and for the panel of outlets that published in every year."""
    dated_articles_df = articles_df.filter(F.isnotnull("published_at"))
    n_years = dated_articles_df.agg(F.count_distinct(F.year("published_at"))).scalar()
    outlet_window = Window.partitionBy("media_outlet")
    in_panel = F.col("in_panel")
    outlet_months_df = (
        dated_articles_df.groupBy(
            "media_outlet",
            truncate_to_month(F.col("published_at")).alias("month_start"),
        )
        .agg(*tone_aggregates())
        .withColumn(
            "years_active",
            F.size(F.collect_set(F.year("month_start")).over(outlet_window)),
        )
        .withColumn(
            "is_debut", F.col("month_start") == F.min("month_start").over(outlet_window)
        )
        .withColumn(
            "in_panel", F.isnotnull("media_outlet") & (F.col("years_active") == n_years)
        )
    )
    panel_articles = total(F.when(in_panel, F.col("n_articles")))
    monthly_df = outlet_months_df.groupBy("month_start").agg(
        F.sum("n_articles").alias("n_articles"),
        panel_articles.alias("panel_articles"),
        (panel_articles / F.sum("n_articles")).alias("panel_share"),
        weighted_mean_tone().alias("mean_tone"),
        weighted_mean_tone(where=in_panel).alias("panel_tone"),
        F.count_if(in_panel & F.col("is_debut")).alias("panel_debuts"),
    )
    return monthly_df.withColumn(
        "panel_outlets", F.sum("panel_debuts").over(unpartitioned_calendar_window())
    ).drop("panel_debuts")


def stable_panel_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report a monthly time series that controls for changes in source coverage."""
    return summarize_stable_panel(Snapshot(spark, data_dir).articles())


def score_against_peers(articles_df: DataFrame) -> DataFrame:
    """Compute the z-score and exact percentile of each article's tone within its outlet and year."""
    tone_df = articles_df.dropna(subset=["media_outlet", "published_at", "tone_avg"])
    tone_df = tone_df.select(
        "gkg_record_id",
        "media_outlet",
        F.year("published_at").alias("year"),
        "tone_avg",
    )
    has_variance = F.min("tone_avg") < F.max("tone_avg")
    ranked_df = with_cumulative_counts(
        tone_df,
        keys=["media_outlet", "year"],
        value="tone_avg",
        spread_by=["gkg_record_id"],
        group_stats=[
            F.avg(tone()).alias("peer_mean"),
            F.when(has_variance, F.stddev_samp(tone())).alias("peer_spread"),
        ],
    )
    return ranked_df.select(
        "gkg_record_id",
        "media_outlet",
        F.col("n_group").alias("n_peers"),
        "peer_mean",
        F.try_divide(tone() - F.col("peer_mean"), "peer_spread").alias("tone_z"),
        (F.col("n_at_most") / F.col("n_group")).alias("tone_percentile"),
    )


def outlet_adjusted_tone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report article tone normalized for comparison across outlets."""
    return score_against_peers(Snapshot(spark, data_dir).articles())
