"""Hash keys for the deletion variants of a text, computed in time linear in its length."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newsweir.operators.joins import repartition_for_expansion
from newsweir.scratch import materialize


def assign_text_ids(texts: DataFrame) -> DataFrame:
    """Materialize ``texts`` with a unique ``text_id``, a fixed-size surrogate key for a text of any length."""
    return materialize(texts.withColumn("text_id", F.monotonically_increasing_id()))


def generate_deletion_keys(
    texts: DataFrame, column: str, n_lost: Sequence[int] = (1,)
) -> DataFrame:
    """Return a ``(text_id, cut, lost, key)`` row for each deletion of ``lost`` code points starting at ``cut``.

    Equal variants have equal keys. This includes the unmodified text, for which ``cut`` and ``lost`` are 0. A key is
    the XOR of the hashes of every (character, position) pair, so it is derived from running XORs without building the
    variant. Hashes can collide, so matches must be verified against the texts.
    """
    chars = repartition_for_expansion(texts, "text_id").select(
        "text_id", F.posexplode(F.split(column, "")).alias("place", "letter")
    )
    text_window = Window.partitionBy("text_id").orderBy("place")
    prefix_window, full_window = (
        text_window.rowsBetween(Window.unboundedPreceding, end)
        for end in (-1, Window.unboundedFollowing)
    )
    window_aggs = {}
    for n_deleted in (0, *n_lost):
        shifted_hash = F.bit_xor(F.xxhash64("letter", F.col("place") - n_deleted))
        before_suffix_window = text_window.rowsBetween(
            Window.unboundedPreceding, n_deleted - 1
        )
        window_aggs[f"after_{n_deleted}"] = shifted_hash.over(full_window).bitwiseXOR(
            F.coalesce(shifted_hash.over(before_suffix_window), F.lit(0))
        )
    window_aggs["head"] = F.coalesce(
        F.bit_xor(F.xxhash64("letter", "place")).over(prefix_window), F.lit(0)
    )
    window_aggs["n_left"] = F.count("*").over(full_window) - F.col("place")

    variants = [
        F.struct(
            F.lit(n_deleted).alias("lost"),
            F.col("head").bitwiseXOR(F.col(f"after_{n_deleted}")).alias("key"),
        )
        for n_deleted in (0, *n_lost)
    ]
    keys = chars.withColumns(window_aggs).select(
        "text_id", "place", "n_left", F.inline(F.array(variants))
    )
    keys = keys.filter(
        F.when(F.col("lost") == 0, F.col("place") == 0).otherwise(
            F.col("lost") <= F.col("n_left")
        )
    )
    return keys.select(
        "text_id",
        (F.col("place") + F.sign("lost").cast("int")).alias("cut"),
        "lost",
        "key",
    )
