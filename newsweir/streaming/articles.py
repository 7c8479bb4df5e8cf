"""Streaming aggregations over stored articles."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from newsweir.functions.aggregates import weighted_mean_tone, tone, tone_aggregates
from newsweir.operators.categories import RULE_COLUMNS, Categories
from newsweir.operators.mentions import explode_distinct_values
from newsweir.scratch import new_folder, tidy
from newsweir.sources.snapshot import Snapshot
from newsweir.streaming.runtime import replay, start
from newsweir.streaming.upserts import UpsertTable, keep_latest_by_key

WEEKS_PER_WINDOW = 4

_TONE_INPUT_COLUMNS = ("published_at", "loaded_at", "tone_avg")


def _sum_window_totals(totals: DataFrame) -> DataFrame:
    metric_columns = ("n_articles", "n_negative", "tone_sum", "n_toned")
    return totals.groupBy("category", "window_start").agg(
        *[F.sum(name).alias(name) for name in metric_columns]
    )


def _window_totals_table(spark: SparkSession, path: str) -> UpsertTable:
    schema = "category string, window_start date, n_articles long, n_negative long, tone_sum double, n_toned long"
    return UpsertTable(spark, path, schema, _sum_window_totals)


def read_category_tone(spark: SparkSession, path: str) -> DataFrame:
    """Read article volume and tone per category and four-week sliding window. A window starts every Monday."""
    mean_tone = F.try_divide("tone_sum", "n_toned")
    return (
        _window_totals_table(spark, path)
        .read()
        .withColumn("mean_tone", mean_tone)
        .drop("tone_sum", "n_toned")
    )


def start_category_tone(
    articles: DataFrame,
    checkpoint: str,
    path: str,
    categories: Categories,
    every: str | None = None,
) -> StreamingQuery:
    """Start a stream that updates the table at ``path`` read by :func:`read_category_tone`.

    Each micro-batch adds its totals to the table, so the stream is stateless and can be resumed with different rules.
    """
    table = _window_totals_table(articles.sparkSession, path)
    # Windows are aligned to 1970-01-01, a Thursday, so a four-day offset makes them start on Mondays.
    window = F.window("published_at", f"{WEEKS_PER_WINDOW} weeks", "1 week", "4 days")

    def upsert_batch_totals(batch_df: DataFrame, batch_id: int) -> None:
        with tidy():
            grouped = categories.members(batch_df).groupBy("category", window)
            totals_df = grouped.agg(
                *tone_aggregates(),
                F.count_if(F.col("tone_avg") < 0).alias("n_negative"),
            )
            table.upsert(
                totals_df.withColumn(
                    "window_start", F.col("window.start").cast("date")
                ),
                batch_id,
            )

    return start(
        articles.filter(F.isnotnull("published_at")),
        upsert_batch_totals,
        checkpoint,
        every,
    )


def stream_category_tone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all stored articles in load order and return the final windowed aggregates."""
    snapshot = Snapshot(spark, data_dir)
    path = new_folder(spark, "windows")
    categories = Categories(snapshot.rules())
    articles = snapshot.articles().select(
        "gkg_record_id", *_TONE_INPUT_COLUMNS, *RULE_COLUMNS.values()
    )
    replay(
        articles,
        "loaded_at",
        partial(start_category_tone, path=path, categories=categories),
    )
    return read_category_tone(spark, path)


def organization_days_table(spark: SparkSession, path: str) -> UpsertTable:
    """Return the table of first and last publication times and tone aggregates per organization and day."""
    schema = """organization string, day date, first_at timestamp_ntz, last_at timestamp_ntz,
        n_articles long, tone_sum double, n_toned long, min_tone double"""
    return UpsertTable(spark, path, schema, keep_latest_by_key("organization", "day"))


def start_organization_days(
    articles: DataFrame, checkpoint: str, path: str, every: str | None = None
) -> StreamingQuery:
    """Start a stream that updates the :func:`organization_days_table` at ``path``.

    State is keyed by day rather than by episode. This reduces skew by spreading a hot organization over many keys,
    and a late article that bridges two episodes updates one row instead of retracting two.
    """
    dated_df = articles.filter(F.isnotnull("published_at"))
    mentions_df = explode_distinct_values(
        dated_df, "organization_names", "organization", "published_at", tone()
    )
    daily_df = mentions_df.groupBy(
        "organization", F.col("published_at").cast("date").alias("day")
    ).agg(
        F.min("published_at").alias("first_at"),
        F.max("published_at").alias("last_at"),
        *tone_aggregates(),
        F.min("tone_avg").alias("min_tone"),
    )
    return start(
        daily_df,
        organization_days_table(articles.sparkSession, path).upsert,
        checkpoint,
        every,
    )


def sessionize_episodes(
    daily_df: DataFrame, gap: timedelta = timedelta(hours=72), min_articles: int = 2
) -> DataFrame:
    """Sessionize :func:`organization_days_table` rows into episodes, splitting on inactivity longer than ``gap``."""
    if gap < timedelta(days=1):
        raise ValueError("Pauses shorter than a day cannot be seen in daily totals.")
    window = Window.partitionBy("organization").orderBy("day")
    exceeds_gap = F.col("first_at") > F.lag("last_at").over(window) + F.lit(gap)
    flagged_df = daily_df.withColumn("after_pause", exceeds_gap)
    sessionized_df = flagged_df.withColumn(
        "episode", F.count_if("after_pause").over(window)
    )
    episodes_df = sessionized_df.groupBy("organization", "episode").agg(
        F.min("first_at").alias("episode_start"),
        F.max("last_at").alias("episode_end"),
        F.sum("n_articles").alias("n_articles"),
        weighted_mean_tone().alias("mean_tone"),
        F.min("min_tone").alias("min_tone"),
    )
    return episodes_df.filter(F.col("n_articles") >= min_articles).drop("episode")


def stream_organization_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all stored articles in load order and return each organization's news episodes."""
    path = new_folder(spark, "episodes")
    articles = (
        Snapshot(spark, data_dir)
        .articles()
        .select(*_TONE_INPUT_COLUMNS, "organization_names")
    )
    replay(articles, "loaded_at", partial(start_organization_days, path=path))
    return sessionize_episodes(organization_days_table(spark, path).read())
