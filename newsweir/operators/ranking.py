"""Exact ranks and medians within groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from newsweir.scratch import materialize
from newsweir.session import get_shuffle_partitions

_BOUNDARIES_PER_TASK = 2
_MAX_BOUNDARIES = 4096


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``limit`` rows of each group, with a 1-based row number in ``rank_col``.

    For limits up to ``spark.sql.optimizer.windowGroupLimitThreshold``, each task applies the limit before the shuffle,
    which reduces the data shuffled for skewed groups.
    """
    ranked_df = df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked_df.filter(F.col(rank_col) <= limit)


def with_cumulative_counts(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    weight: str | None = None,
    spread_by: Sequence[str] = (),
    group_stats: Sequence[Column] = (),
) -> DataFrame:
    """Add ``n_at_most`` (cumulative weight by ``value`` per group, including ties) and ``n_group`` (total weight).

    A plain window would sort an entire group in one task. Instead, rows are range-bucketed on sampled boundaries,
    counted per bucket in one shuffle, and offset by the totals of the preceding buckets. Sampling only affects load
    balancing. A skewed value gets its own bucket, salted by the ``spread_by`` columns. ``group_stats`` are aggregates
    to attach to every row of a group. Keys must not be null, and null values must have zero weight.
    """
    keys = list(keys)
    n_partitions = get_shuffle_partitions(df.sparkSession)
    bucketed_df = df.withColumn(
        "slice",
        _range_bucket_id(
            df, value, [*keys, *spread_by], _BOUNDARIES_PER_TASK * n_partitions
        ),
    )
    is_boundary = F.col("slice") % 2 == 1
    bucketed_df = bucketed_df.withColumn(
        "part",
        F.when(is_boundary, F.pmod(F.hash(*keys, *spread_by), n_partitions)).otherwise(
            0
        ),
    )
    bucket_window = Window.partitionBy(*keys, "slice", "part").orderBy(value)
    local_counts_df = materialize(
        bucketed_df.withColumn(
            "within", F.sum(F.col(weight) if weight else F.lit(1)).over(bucket_window)
        )
    )

    partial_totals_df = local_counts_df.groupBy(*keys, "slice", "part").agg(
        F.max("within").alias("n")
    )
    group_window = Window.partitionBy(keys)
    bucket_totals_df = (
        partial_totals_df.groupBy(*keys, "slice")
        .agg(F.sum("n").alias("n_slice"))
        .withColumn("through", F.sum("n_slice").over(group_window.orderBy("slice")))
        .withColumn("n_group", F.sum("n_slice").over(group_window))
    )
    if group_stats:
        bucket_totals_df = bucket_totals_df.join(
            local_counts_df.groupBy(keys).agg(*group_stats), keys
        )
    n_greater_in_bucket = F.when(is_boundary, 0).otherwise(
        F.col("n_slice") - F.col("within")
    )
    return (
        local_counts_df.join(bucket_totals_df, [*keys, "slice"])
        .withColumn("n_at_most", F.col("through") - n_greater_in_bucket)
        .drop("slice", "part", "within", "n_slice", "through")
    )


def _range_bucket_id(
    df: DataFrame, value: str, hash_cols: list[str], n_boundaries: int
) -> Column:
    """Return the bucket ID: twice the number of sampled boundaries below ``value``, plus 1 if it equals a boundary."""
    sample_df = (
        df.filter(F.isnotnull(value))
        .orderBy(F.xxhash64(value, *hash_cols))
        .limit(min(n_boundaries, _MAX_BOUNDARIES))
    )
    boundaries_json = sample_df.agg(
        F.to_json(F.sort_array(F.collect_set(value)))
    ).first()[0]
    boundaries = F.from_json(
        F.lit(boundaries_json), ArrayType(df.schema[value].dataType)
    )

    def advance_binary_search(n_below: Column, step: Column) -> Column:
        return F.when(
            F.get(boundaries, n_below + step - 1) < F.col(value), n_below + step
        ).otherwise(n_below)

    def to_bucket_id(n_below: Column) -> Column:
        return 2 * n_below + F.when(
            F.get(boundaries, n_below) == F.col(value), 1
        ).otherwise(0)

    search_steps = [
        1 << power
        for power in reversed(range(min(n_boundaries, _MAX_BOUNDARIES).bit_length()))
    ]
    return F.aggregate(
        F.lit(search_steps), F.lit(0), advance_binary_search, to_bucket_id
    )


def exact_median(value: str) -> Column:
    """Return an aggregate expression for the exact median over the output of :func:`with_cumulative_counts`."""
    doubled_rank = 2 * F.col("n_at_most")
    group_size = F.col("n_group")
    lower, upper = (
        F.min(F.when(condition, F.col(value))).cast("double")
        for condition in (doubled_rank >= group_size, doubled_rank > group_size)
    )
    return (lower + upper) / 2
