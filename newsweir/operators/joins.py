"""Skew-aware joins that broadcast only after a size check and otherwise salt hot keys."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newsweir.operators.sizes import check_broadcastable
from newsweir.scratch import materialize
from newsweir.session import get_shuffle_partitions

# A key is hot, and is split into salt buckets, if its rows exceed this fraction of an average task's input.
_TASK_SHARE_PER_PART = 0.25


def repartition_for_expansion(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition small input that is costly to expand, with an explicit count so Spark does not coalesce it."""
    return df.repartition(get_shuffle_partitions(df.sparkSession), *keys)


@dataclass(frozen=True)
class Salting:
    """Splits each hot join key into ``salt`` buckets in proportion to its share of the rows.

    ``hot_keys`` holds each key's ``key_hash`` and bucket count, ``n_parts``. Shares sum to 1, so it has at most four
    rows per shuffle partition regardless of data size, and can be broadcast.
    """

    hot_keys: DataFrame
    keys: list[str]

    @classmethod
    def by_weight(
        cls, weights: DataFrame, keys: Sequence[str], weight: str
    ) -> "Salting":
        """Build from a table with one row per key, whose ``weight`` column increases with the key's row count."""
        share = F.try_divide(weight, weights.agg(F.sum(weight)).scalar())
        n_buckets = F.ceil(
            share * get_shuffle_partitions(weights.sparkSession) / _TASK_SHARE_PER_PART
        ).cast("int")
        bucket_counts = weights.select(
            F.xxhash64(*keys).alias("key_hash"), n_buckets.alias("n_parts")
        )
        return cls(
            materialize(
                bucket_counts.filter(F.col("n_parts") > 1).dropDuplicates(["key_hash"])
            ),
            list(keys),
        )

    def split(self, df: DataFrame) -> DataFrame:
        """Salt the skewed side by hashing each row's values, plus its partition id to spread duplicate rows.

        The salt is deterministic, so a retried task sends every row to the same partition as before.
        """
        return self._salted(
            df, F.pmod(F.xxhash64(F.spark_partition_id(), *df.columns), "n_parts")
        )

    def join(
        self, salted_df: DataFrame, lookup: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join the output of :meth:`split` with ``lookup``, replicating each lookup row across its key's buckets."""
        replicated = self._salted(
            lookup, F.explode(F.sequence(F.lit(0), F.col("n_parts") - 1))
        )
        return salted_df.join(replicated.hint("merge"), [*self.keys, "salt"], how).drop(
            "salt"
        )

    def _salted(self, df: DataFrame, salt: Column) -> DataFrame:
        hashed = df.withColumn("key_hash", F.xxhash64(*self.keys))
        with_bucket_counts = hashed.join(
            F.broadcast(self.hot_keys), "key_hash", "left"
        ).fillna(1, "n_parts")
        return with_bucket_counts.withColumn("salt", salt).drop("key_hash", "n_parts")


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    weight: str | None = None,
    max_bytes: int | None = None,
) -> DataFrame:
    """Join ``df``, whose keys may be heavily skewed, with a lookup table that is usually much smaller.

    A lookup that passes :func:`check_broadcastable` is broadcast. Otherwise hot keys are salted. They are detected by
    counting the rows of ``df`` per key, or from the lookup's ``weight`` column if given, which requires one lookup
    row per key.
    """
    lookup, can_broadcast = check_broadcastable(lookup, max_bytes)
    if can_broadcast:
        return df.join(F.broadcast(lookup), list(keys), how)
    weights = lookup if weight else materialize(df.groupBy(*keys).count())
    salting = Salting.by_weight(weights, keys, weight or "count")
    return salting.join(salting.split(df), lookup, how)


def with_group_stats(
    df: DataFrame, keys: Sequence[str], max_bytes: int | None = None, **stats: Column
) -> DataFrame:
    """Add the group-level aggregates ``stats`` to each row. Keys must not be null.

    A window shuffles each group to one task, so it is used only if all of ``df`` passes :func:`check_broadcastable`.
    """
    df, is_small = check_broadcastable(df, max_bytes)
    if is_small:
        return df.withColumns(
            {name: stat.over(Window.partitionBy(*keys)) for name, stat in stats.items()}
        )
    group_stats = df.groupBy(*keys).agg(
        F.count("*").alias("n_grouped"), *[stats[name].alias(name) for name in stats]
    )
    return join_lookup(df, group_stats, keys, weight="n_grouped").select(
        *df.columns, *stats
    )
