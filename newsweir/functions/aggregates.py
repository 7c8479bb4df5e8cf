"""Aggregates that support partial aggregation before a shuffle and merging after it."""

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F


def tone() -> Column:
    """Cast a stored article's tone to double so that sums cannot overflow."""
    return F.col("tone_avg").cast("double").alias("tone_avg")


def tone_aggregates() -> list[Column]:
    """Return the partial aggregates ``n_articles``, ``tone_sum`` and ``n_toned`` for :func:`weighted_mean_tone`."""
    return [
        F.count("*").alias("n_articles"),
        F.sum(tone()).alias("tone_sum"),
        F.count("tone_avg").alias("n_toned"),
    ]


def weighted_mean_tone(
    where: Column | None = None, over: WindowSpec | None = None
) -> Column:
    """Merge :func:`tone_aggregates` rows into a mean tone, weighting articles equally; null if none has a tone."""
    partials = [F.col("tone_sum"), F.col("n_toned")]
    sums = [
        F.sum(partial if where is None else F.when(where, partial))
        for partial in partials
    ]
    return F.try_divide(
        *[total if over is None else total.over(over) for total in sums]
    )


def total(counts: Column | str) -> Column:
    """Sum ``counts``, returning 0 instead of null when there are no values."""
    return F.coalesce(F.sum(counts), F.lit(0))


def most_frequent_value(value_col: str, count_col: str) -> Column:
    """Return the non-null value with the highest count, breaking ties by the smallest value."""
    return F.min_by(
        value_col,
        F.when(F.col(value_col).isNotNull(), F.struct(-F.col(count_col), value_col)),
    )


def vector_sum(column: str, width: int) -> Column:
    """Sum arrays of length ``width`` element-wise, returning zeros when there are no values."""
    return F.expr(
        f"array({', '.join(f'coalesce(sum(`{column}`[{i}]), 0)' for i in range(width))})"
    )
