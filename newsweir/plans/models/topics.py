"""Latent topic model, fitted by expectation maximization over all articles and themes."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsweir.functions.aggregates import total, vector_sum
from newsweir.functions.lists import distinct_values, string_array
from newsweir.operators.joins import join_lookup
from newsweir.operators.ranking import top_n_per_group
from newsweir.operators.sizes import Size, materialize_with_size
from newsweir.plans.models.topic_batches import TOPIC_PRIOR, Batches
from newsweir.scratch import materialize_with_metrics
from newsweir.sources.snapshot import Snapshot

_THEMES_PER_LABEL = 5
# Dirichlet prior: the pseudocount added to each theme's count in a topic.
_THEME_PRIOR = 0.05


def fit_topic_model(
    articles: DataFrame, n_topics: int = 12, n_iterations: int = 12, seed: int = 0
) -> DataFrame:
    """Fit a topic model to the theme lists and return one row per article and ``topic``, with weights summing to 1.

    ``top_themes`` labels a topic with its highest-weighted themes, and ``is_main`` flags each article's dominant topic.
    Articles without themes get uniform weights and no main topic.
    """
    theme_lists = articles.select(
        "gkg_record_id", distinct_values("theme_codes").alias("themes")
    )
    theme_lists, n_occurrences = materialize_with_metrics(
        theme_lists.withColumn("n", F.size("themes")), total("n")
    )
    batches = Batches.of(theme_lists, n_occurrences * n_topics)
    random_topic_sql = f"pmod(xxhash64({seed:d}, gkg_record_id), {n_topics})"
    initial_shares = _build_topic_array(n_topics, f"double({random_topic_sql} = {{0}})")
    topics = _Topics.counted(
        _explode_themes(theme_lists.withColumn("shares", initial_shares)), n_topics
    )
    for _ in range(n_iterations):
        topics = _Topics.counted(
            batches.shares_by_theme(topics.rate(batches.themes())), n_topics
        )

    empty_lists = theme_lists.filter(F.col("n") == 0).drop("themes")
    shares = batches.shares_by_article(topics.rate(batches.themes())).unionByName(
        empty_lists, allowMissingColumns=True
    )
    mixtures = shares.groupBy("gkg_record_id", "n").agg(
        vector_sum("shares", n_topics).alias("mix")
    )
    return mixtures.select(
        "*", F.posexplode_outer("mix").alias("topic", "count")
    ).select(
        "gkg_record_id",
        "topic",
        F.get(string_array(topics.labels()), F.col("topic")).alias("top_themes"),
        ((F.col("count") + TOPIC_PRIOR) / (F.col("n") + n_topics * TOPIC_PRIOR)).alias(
            "weight"
        ),
        (
            (F.col("n") > 0)
            & (F.col("topic") + 1 == F.array_position("mix", F.array_max("mix")))
        ).alias("is_main"),
    )


def theme_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each article's topic mixture, for discovering categories that curators missed."""
    return fit_topic_model(Snapshot(spark, data_dir).articles())


def _explode_themes(theme_lists: DataFrame) -> DataFrame:
    return theme_lists.withColumn("theme", F.explode("themes")).drop("themes")


def _build_topic_array(n_topics: int, template: str) -> Column:
    """Build an array from ``template``, replacing ``{0}`` with each topic index. Unlike a lambda, this uses codegen."""
    return F.expr(
        f"array({', '.join(template.format(topic) for topic in range(n_topics))})"
    )


@dataclass(frozen=True)
class _Topics:
    """Model state: ``themes`` holds the per-topic ``counts`` of each ``theme``, and ``totals`` their sums per topic."""

    themes: DataFrame
    size: Size
    totals: list[float]

    @classmethod
    def counted(cls, df: DataFrame, n_topics: int) -> "_Topics":
        """Run the M-step by summing the topic responsibilities (``shares``) per theme."""
        themes = df.groupBy("theme").agg(
            vector_sum("shares", n_topics).alias("counts"), F.count("*").alias("n_rows")
        )
        return cls(*materialize_with_size(themes, vector_sum("counts", n_topics)))

    def rate(self, df: DataFrame) -> DataFrame:
        """Add ``chances``, the smoothed probability of the row's ``theme`` under each topic."""
        smoothed_totals = F.lit(
            [n + self.size.n_rows * _THEME_PRIOR for n in self.totals]
        )
        probs = F.zip_with(
            "counts", smoothed_totals, lambda n, n_total: (n + _THEME_PRIOR) / n_total
        ).alias("chances")
        lookup = self.themes.select("theme", "n_rows", probs)
        return join_lookup(
            df, lookup, ["theme"], weight="n_rows", max_bytes=self.size.n_bytes
        ).drop("n_rows")

    def labels(self) -> list[str]:
        """Return one label per topic, built from its highest-weighted themes."""
        counts = self.themes.select(
            "theme", F.posexplode("counts").alias("topic", "count")
        )
        top_themes = top_n_per_group(
            counts, ["topic"], [F.desc("count"), "theme"], _THEMES_PER_LABEL, "rank"
        )
        ranked = sorted(top_themes.select("rank", "topic", "theme").collect())
        return [
            ";".join(row.theme for row in ranked if row.topic == topic)
            for topic in range(len(self.totals))
        ]
