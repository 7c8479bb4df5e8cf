"""Helpers for joining results computed on narrow DataFrames back to the full documents."""

from collections.abc import Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newsweir.functions.building import typed_literal
from newsweir.operators.ranking import top_n_per_group
from newsweir.operators.sizes import check_broadcastable, materialize_with_size
from newsweir.session import get_shuffle_partitions


def null_safe_key(*columns: str) -> Column:
    """Build a null-safe join key from ``columns``, aliased as ``key``."""
    return F.struct(*columns).alias("key")


def row_id() -> Column:
    """Build an id that distinguishes documents with null or duplicate ids. Sorts by ``doc_id``, nulls last."""
    return F.struct(
        F.col("doc_id").isNull().alias("unnamed"),
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
    )


def join_decisions(
    docs: DataFrame,
    key: Column,
    decisions: DataFrame,
    how: str,
    n_bytes: int | None = None,
) -> DataFrame:
    """Join ``decisions`` to ``docs`` on ``key``, wrapping each document in a ``row`` struct to avoid name collisions.

    Broadcasts ``decisions`` when small enough, to avoid shuffling the texts. Pass its size as ``n_bytes`` if known.
    """
    decisions, can_broadcast = check_broadcastable(decisions, n_bytes)
    wrapped = docs.select(key.alias("key"), F.struct("*").alias("row"))
    return wrapped.join(
        F.broadcast(decisions) if can_broadcast else decisions, "key", how
    )


def filter_documents(
    docs: DataFrame, keep_flags: DataFrame, *, once: bool = False
) -> DataFrame:
    """Filter ``docs`` by ``keep_flags``, preserving all columns. With ``once``, also deduplicate by id and text.

    ``keep_flags`` has one row per row of ``docs`` and two columns: the :func:`row_id` and whether to keep the row.
    """
    needs_dedup = ((F.count("*") > 1) & F.lit(once)).alias("repeated")
    flags = (
        keep_flags.toDF("key", "stays")
        .groupBy("key")
        .agg(F.bool_or("stays").alias("stays"), needs_dedup)
    )
    exceptions, size, n_duplicate_keys = materialize_with_size(
        flags.filter("NOT stays OR repeated"), F.count_if("stays")
    )
    joined = join_decisions(docs, row_id(), exceptions, "left", size.n_bytes)
    retained = joined.filter(F.col("stays").isNull())
    if n_duplicate_keys:
        deduplicated = top_n_per_group(
            joined.filter("stays"), ["key"], [F.col("row").cast("string")], 1, "copy"
        )
        retained = retained.unionByName(deduplicated.drop("copy"))
    return retained.select("row.*")


def with_random_offsets(
    df: DataFrame,
    group_col: str,
    key_cols: Sequence[str],
    length: Column,
    seed: int = 0,
) -> DataFrame:
    """Order each group pseudo-randomly and add ``offset``, the cumulative ``length`` of the preceding rows.

    Rows are ordered by a hash of the unique key ``key_cols``, so the order is deterministic. The hash's leading bits
    split each group into slices, spreading even a skewed group across all tasks. ``df`` is scanned twice, and
    ``group_col`` must not contain nulls.
    """
    slice_bits = get_shuffle_partitions(df.sparkSession).bit_length() + 1
    hashed = df.withColumn("lot", F.xxhash64(F.lit(seed), *key_cols))
    hashed = hashed.withColumn("slice", F.shiftright("lot", 64 - slice_bits))

    slice_totals = hashed.groupBy(group_col, "slice").agg(F.sum(length).alias("total"))
    slice_offset = F.sum("total").over(
        Window.partitionBy(group_col).orderBy("slice")
    ) - F.col("total")
    window = (
        Window.partitionBy(group_col, "slice")
        .orderBy("lot", *key_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        hashed.withColumn("offset", F.sum(length).over(window) - length)
        .join(
            slice_totals.select(group_col, "slice", slice_offset.alias("before")),
            [group_col, "slice"],
        )
        .withColumn("offset", F.col("offset") + F.col("before"))
        .drop("lot", "slice", "before")
    )


def collect_stratified_samples(
    df: DataFrame, limits: dict[str, int]
) -> dict[str, pa.Table]:
    """Collect training examples for each ``stratum`` up to its limit, taking the rows with the smallest ``lot``.

    ``lot`` is a 64-bit hash; rows of a stratum that share it are deduplicated. Rows are downsampled by this hash on the
    executors, so the driver collects about twice the limits regardless of the size of ``df``.
    """
    counts = dict(df.groupBy("stratum").count().collect())
    fractions = {
        name: (2 * limit + 100) / counts.get(name, 1) for name, limit in limits.items()
    }
    sampled = df.filter(
        F.col("lot") / 2.0**64 + 0.5
        <= typed_literal(fractions, "map<string, double>")[F.col("stratum")]
    )
    table = sampled.dropDuplicates(["stratum", "lot"]).toArrow().sort_by("lot")
    return {
        name: table.filter(pc.equal(table["stratum"], name))[:limit]
        for name, limit in limits.items()
    }
