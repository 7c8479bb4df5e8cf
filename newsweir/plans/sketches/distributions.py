"""Approximate quantiles and heavy hitters."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsweir.functions.aggregates import tone
from newsweir.functions.lists import NAME_COLUMNS
from newsweir.operators.mentions import explode_values_by_kind
from newsweir.sources.snapshot import Snapshot

_QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}

# A frequent-items sketch with m slots and n input rows overcounts by at most this factor times n / m.
_OVERCOUNT_PER_SLOT = 3.5


def estimate_tone_quantiles(
    articles: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Estimate the 5th, 50th and 95th tone percentiles per outlet, with a rank error of at most ``rank_error``."""
    quantiles = F.percentile_approx(
        tone(), list(_QUANTILES.values()), math.ceil(1 / rank_error)
    )
    by_outlet = articles.dropna(subset=["media_outlet", "tone_avg"]).groupBy(
        "media_outlet"
    )
    by_outlet = by_outlet.agg(
        F.count("*").alias("n_articles"), quantiles.alias("quantiles")
    )
    estimates = [F.col("quantiles")[i].alias(name) for i, name in enumerate(_QUANTILES)]
    return by_outlet.select("media_outlet", "n_articles", *estimates)


def approx_tone_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each outlet's thresholds for unusually negative or positive tone."""
    return estimate_tone_quantiles(Snapshot(spark, data_dir).articles())


def find_frequent_names(
    articles: DataFrame, min_share: float = 0.005, max_error: float = 0.001
) -> DataFrame:
    """Find the names that account for at least ``min_share`` of all (article, name) pairs, per kind and year.

    There are no false negatives, and false positives are at most ``max_error`` below that share. Counts are accurate
    to within ``max_error`` times the number of pairs. Each task shuffles one sketch per kind and year, regardless of
    the number of distinct names.
    """
    cutoff = min_share - max_error / 2
    max_items_tracked = math.ceil(2 * _OVERCOUNT_PER_SLOT / max_error)
    k = math.ceil(1 / (min_share - max_error))
    dated_articles = articles.filter(F.isnotnull("published_at"))
    names = explode_values_by_kind(
        dated_articles,
        NAME_COLUMNS,
        "name",
        F.year("published_at").alias("published_year"),
    )
    top_k = F.call_function(
        "approx_top_k", F.col("name"), F.lit(k), F.lit(max_items_tracked)
    )
    by_year = names.groupBy("kind", "published_year").agg(
        F.count("*").alias("n_pairs"), top_k.alias("leaders")
    )
    top_names = by_year.select(
        "kind",
        "published_year",
        F.inline("leaders").alias("name", "approx_articles"),
        "n_pairs",
    )
    return top_names.filter(F.col("approx_articles") >= cutoff * F.col("n_pairs"))


def approx_frequent_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each year's most frequently mentioned organizations and persons."""
    return find_frequent_names(Snapshot(spark, data_dir).articles())
