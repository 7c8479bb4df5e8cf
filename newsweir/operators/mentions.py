"""Explode array columns into rows without shuffling the articles."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsweir.functions.lists import distinct_values, map_by_kind
from newsweir.functions.logic import all_hold


def explode_distinct_values(
    articles: DataFrame, column: str, output_column: str, *keep_columns: Column | str
) -> DataFrame:
    """Explode each article's distinct non-empty values of an array column into ``output_column``."""
    return (
        articles.select(*keep_columns, column)
        .withColumn(output_column, F.explode(distinct_values(column)))
        .drop(column)
    )


def count_values(
    articles: DataFrame, column: str, output_column: str, min_articles: int = 1
) -> DataFrame:
    """Count ``n_articles`` per non-empty value of an array column, keeping counts of at least ``min_articles``."""
    counts = (
        explode_distinct_values(articles, column, output_column)
        .groupBy(output_column)
        .agg(F.count("*").alias("n_articles"))
    )
    return counts.filter(F.col("n_articles") >= min_articles)


def explode_values_by_kind(
    articles: DataFrame,
    columns: Mapping[str, str],
    output_column: str,
    *keep_columns: Column | str
) -> DataFrame:
    """Explode several array columns in one scan, as :func:`explode_distinct_values` does for one.

    ``columns`` maps each ``kind`` to its column.
    """
    arrays_by_kind = map_by_kind(
        {kind: F.col(column) for kind, column in columns.items()}
    )
    by_kind = articles.select(
        *keep_columns, F.explode(arrays_by_kind).alias("kind", "values")
    )
    return by_kind.withColumn(output_column, F.explode(distinct_values("values"))).drop(
        "values"
    )


def explode_mentions(
    df: DataFrame, mentions: Column | str, *keep_columns: str
) -> DataFrame:
    """Explode an array of structs, flattening the fields into columns and adding a 1-based ``mention_index``."""
    exploded = df.select(
        *keep_columns, F.posexplode(mentions).alias("position", "mention")
    )
    return exploded.select(
        *keep_columns, (F.col("position") + 1).alias("mention_index"), "mention.*"
    )


def explode_sorted_entries(
    df: DataFrame, entries: Column, *keep_columns: Column | str
) -> DataFrame:
    """Sort and explode an array, pairing each ``entry`` with the ``previous`` one (null for the first)."""
    sorted_arrays = df.select(*keep_columns, F.sort_array(entries).alias("entries"))
    # posexplode_outer stops the optimizer from evaluating the array a second time just to check that it is non-empty.
    exploded = sorted_arrays.select(
        "*", F.posexplode_outer("entries").alias("position", "entry")
    )
    return (
        exploded.filter(F.col("position").isNotNull())
        .withColumn("previous", F.get("entries", F.col("position") - 1))
        .drop("entries", "position")
    )


def is_first_occurrence(*fields: str) -> Column:
    """Check whether a row from :func:`explode_sorted_entries` is its article's first with these leading struct fields.

    Counting such rows gives a distinct article count without shuffling article ids.
    """
    field_matches = [
        F.col("entry")[field].eqNullSafe(F.col("previous")[field]) for field in fields
    ]
    return F.isnull("previous") | ~all_hold(field_matches)


def explode_value_counts(
    df: DataFrame, values: Column, *keep_columns: str
) -> DataFrame:
    """Explode a null-free array into one row per distinct ``value``, with its occurrence count in ``n_mentions``.

    The sorted array is run-length encoded by keeping the last entry of each run, so no shuffle is needed.
    """
    sorted_values = F.col("ordered")
    value = F.col("value")
    position = F.col("position")
    sorted_arrays = df.select(*keep_columns, F.sort_array(values).alias("ordered"))
    exploded = sorted_arrays.select(
        "*", F.posexplode_outer(sorted_values).alias("position", "value")
    )
    is_repeated = value == F.get(sorted_values, position - 1)
    run_length = F.when(
        is_repeated, position + 2 - F.array_position(sorted_values, value)
    ).otherwise(1)
    run_ends = exploded.filter(~value.eqNullSafe(F.get(sorted_values, position + 1)))
    return run_ends.select(
        *keep_columns, value, run_length.cast("int").alias("n_mentions")
    )
