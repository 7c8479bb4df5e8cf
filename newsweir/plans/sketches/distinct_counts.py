"""Approximate distinct counts of outlets, organizations and persons over any range of months, from monthly sketches."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsweir.functions.lists import map_by_kind
from newsweir.functions.parsing import null_if_empty
from newsweir.functions.periods import truncate_to_month
from newsweir.scratch import materialize
from newsweir.sources.snapshot import Snapshot

# 2**15 HyperLogLog registers: 16 KB per sketch, and a standard error of 0.6%.
_PRECISION = 15
_KINDS = ("outlets", "organizations", "persons")


def summarize_months(articles: DataFrame) -> DataFrame:
    """Compute each month's article count and one HLL sketch per kind. Summaries of later batches can be appended."""
    array_columns = (
        F.array("media_outlet"),
        F.col("organization_names"),
        F.col("person_names"),
    )
    exploded = (
        articles.filter(F.isnotnull("published_at"))
        .withColumn("month_start", truncate_to_month(F.col("published_at")))
        .select(
            "month_start",
            F.explode(map_by_kind(dict(zip(_KINDS, array_columns)))).alias(
                "kind", "values"
            ),
        )
        .withColumn("value", F.explode("values"))
    )

    def build_sketch(kind: str) -> Column:
        return F.hll_sketch_agg(
            F.when(F.col("kind") == kind, null_if_empty(F.col("value"))), _PRECISION
        ).alias(kind)

    # Every article has exactly one outlet row, even if its outlet is null.
    n_articles = F.count_if(F.col("kind") == "outlets").alias("n_articles")
    return exploded.groupBy("month_start").agg(n_articles, *map(build_sketch, _KINDS))


def estimate_coverage(summaries: DataFrame) -> DataFrame:
    """Estimate distinct counts per month, per year and overall ('all') by merging the monthly sketches."""
    month = F.col("month_start").cast("string")
    periods = F.array(
        F.substring_index(month, "-", 2), F.substring_index(month, "-", 1), F.lit("all")
    )
    estimates = [
        F.hll_sketch_estimate(F.hll_union_agg(kind)).alias(f"approx_{kind}")
        for kind in _KINDS
    ]
    by_period = summaries.withColumn("period", F.explode(periods)).groupBy("period")
    return by_period.agg(F.sum("n_articles").alias("n_articles"), *estimates)


def approx_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the monthly sketches and use them to estimate distinct counts for every period."""
    return estimate_coverage(
        materialize(summarize_months(Snapshot(spark, data_dir).articles()))
    )
