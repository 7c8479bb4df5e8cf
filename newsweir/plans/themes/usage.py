"""Per-theme usage statistics and article samples."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newsweir.functions.aggregates import tone
from newsweir.functions.periods import truncate_to_month
from newsweir.operators.mentions import count_values, explode_distinct_values
from newsweir.operators.ranking import top_n_per_group
from newsweir.scratch import materialize
from newsweir.sources.snapshot import Snapshot


def rank_themes(articles: DataFrame) -> DataFrame:
    """Rank themes by article count, with outlet count, month count and mean tone for each. Ties share a rank."""
    month = truncate_to_month(F.col("published_at")).alias("month")
    theme_stats = materialize(
        explode_distinct_values(
            articles, "theme_codes", "theme", "media_outlet", month, tone()
        )
        .groupBy("theme")
        .agg(
            F.count("*").alias("n_articles"),
            F.count_distinct("media_outlet").alias("n_outlets"),
            F.count_distinct("month").alias("n_months"),
            F.avg("tone_avg").alias("mean_tone"),
        )
    )
    # Rank distinct counts instead of themes: n mentions yield at most sqrt(2n) counts, few enough to sort in one task.
    histogram = theme_stats.groupBy("n_articles").agg(F.count("*").alias("n_themes"))
    n_ranked_higher = F.sum("n_themes").over(
        Window.orderBy(F.desc("n_articles"))
    ) - F.col("n_themes")
    ranks = histogram.select(
        "n_articles", (n_ranked_higher + 1).alias("frequency_rank")
    )
    return theme_stats.join(F.broadcast(ranks), "n_articles").select(
        "theme",
        "n_articles",
        (F.col("n_articles") / articles.agg(F.count("*")).scalar()).alias(
            "article_share"
        ),
        "n_outlets",
        "n_months",
        "mean_tone",
        "frequency_rank",
    )


def theme_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report usage statistics that distinguish informative themes from generic ones."""
    return rank_themes(Snapshot(spark, data_dir).articles())


def sample_per_theme(
    articles: DataFrame, sample_size: int = 10, seed: int = 0
) -> DataFrame:
    """Uniformly sample ``sample_size`` articles per theme. The result depends on the seed but not on row order.

    Uses bottom-k sampling on a hash of the theme and article id, so a sample changes only where a new article
    displaces an existing one.
    """
    article_themes = explode_distinct_values(
        articles, "theme_codes", "theme", "gkg_record_id", "url"
    )
    sort_hash = F.xxhash64(F.lit(seed), "theme", "gkg_record_id")
    sampled = top_n_per_group(
        article_themes, ["theme"], [sort_hash, "gkg_record_id"], sample_size, "draw"
    ).drop("draw")
    return sampled.join(count_values(articles, "theme_codes", "theme"), "theme")


def curation_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample ten articles per theme for curators to review."""
    return sample_per_theme(Snapshot(spark, data_dir).articles())
