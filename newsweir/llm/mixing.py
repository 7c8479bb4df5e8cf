"""Weighted sampling of sources into shuffled shards.

Each source's documents are concatenated in random order, and that stream is repeated up to the source's target word
count and split into blocks. A document belongs to the block it starts in, so documents are never split. Short documents
fill the remaining gap, so a source misses its target by at most half a document. A splitting tree assigns the blocks to
shards, and each shard is shuffled locally.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newsweir.functions.aggregates import total
from newsweir.llm.rows import join_decisions, null_safe_key, with_random_offsets
from newsweir.llm.splitting_tree import MAX_BLOCKS, draw_blocks
from newsweir.llm.texts import sanitise_text, word_count
from newsweir.operators.joins import join_lookup
from newsweir.operators.ranking import top_n_per_group, with_cumulative_counts
from newsweir.operators.sizes import materialize_with_size
from newsweir.scratch import materialize, materialize_with_metrics
from newsweir.session import get_shuffle_partitions

MAX_EPOCHS = 3
BLOCK_WORDS = 1 << 15
BLOCKS_PER_SHARD = 32

# Sources are hashed into buckets (urns) and the tree stores one quota per urn, which bounds the number of quotas for
# any number of sources. Sources that collide are permuted together, which splits them by the same distribution.
_MAX_URNS = 1 << 16
# Maximum number of documents past the end of a stream to consider for filling the gap to its target.
_MAX_FILLER_CANDIDATES = 64


def cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Return ``(source, weight)`` rows, assigning ``cycle`` round-robin to sources in code point order (nulls last)."""
    sort_key = F.struct(F.col("source").isNull().alias("unnamed"), "source").alias(
        "place"
    )
    sources = materialize(
        docs.select("source")
        .distinct()
        .select("source", sort_key, F.lit(0).alias("all"))
    )
    cycle_idx = ((F.col("n_at_most") - 1) % len(cycle)).cast("int")
    weight = F.get(F.lit([float(weight) for weight in cycle]), cycle_idx)
    return with_cumulative_counts(sources, ["all"], "place").select(
        "source", weight.alias("weight")
    )


@dataclass(frozen=True)
class Mix:
    """A sampling plan.

    Holds ``documents`` (doc_id, source, size, source_size, target) and their ``draws`` (doc_id, source, shard, lot),
    where ``lot`` is the pseudorandom sort key within a shard.
    """

    documents: DataFrame
    draws: DataFrame

    def _keyed_draws(self) -> DataFrame:
        return self.draws.select(null_safe_key("doc_id", "source"), "shard", "lot")

    def summary(self) -> DataFrame:
        """Return every document, sampled or not, with its ``shards`` and total words ``taken``, including repeats."""
        shards_by_doc = (
            self._keyed_draws()
            .groupBy("key")
            .agg(F.collect_list("shard").alias("shards"))
        )
        shards = F.sort_array(F.coalesce("shards", F.array()))
        return (
            self.documents.withColumn("key", null_safe_key("doc_id", "source"))
            .join(shards_by_doc, "key", "left")
            .withColumns({"taken": F.col("size") * F.size(shards), "shards": shards})
            .select(
                "doc_id", "size", "source_size", "target", "taken", "source", "shards"
            )
        )

    def apply(self, docs: DataFrame, shard_column: str | None = None) -> DataFrame:
        """Return each row of ``docs`` once per draw, partitioned by shard and randomly ordered within each shard.

        If ``shard_column`` is given, it is set to the shard number.
        """
        sampled = join_decisions(
            docs, null_safe_key("doc_id", "source"), self._keyed_draws(), "inner"
        )
        shuffled = sampled.repartition("shard").sortWithinPartitions("shard", "lot")
        if shard_column:
            shuffled = shuffled.withColumn(
                "row", F.col("row").withField(f"`{shard_column}`", F.col("shard"))
            )
        return shuffled.select("row.*")


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_epochs: int = MAX_EPOCHS,
    block_words: int = BLOCK_WORDS,
    blocks_per_shard: int = BLOCKS_PER_SHARD,
    seed: int = 0,
) -> Mix:
    """Plan a mix of ``share`` times the word count of ``docs`` (doc_id, source, text) by ``weights`` (source, weight).

    Each document is sampled at most ``max_epochs`` times; a source's shortfall is redistributed to the others by
    weight. Null is treated as a regular source. Sources without a weight and texts without words (including null) are
    not sampled. Rows with the same id and source count as one document of their combined size and are sampled together.
    The plan is deterministic for the given rows and parameters. Texts are never truncated, other columns are ignored,
    and empty input produces an empty mix.
    """
    sizes = docs.select("doc_id", "source", word_count(sanitise_text()).alias("size"))
    sizes = materialize(
        sizes.groupBy("doc_id", "source").agg(F.sum("size").alias("size"))
    )
    sizes = sizes.withColumn("key", null_safe_key("source"))

    quota = F.ceil(F.col("target") / block_words)
    urn = F.pmod(F.xxhash64("key"), _MAX_URNS)
    first_block = F.sum("quota").over(Window.partitionBy("urn").orderBy("key")) - F.col(
        "quota"
    )
    sources = _with_targets(sizes, weights, share, max_epochs).withColumns(
        {"quota": quota, "urn": urn}
    )
    sources, size = materialize_with_size(
        sources.withColumn("first_block", first_block)
    )

    doc_offsets = with_random_offsets(sizes, "key", ["doc_id"], F.col("size"), seed)
    doc_offsets = materialize(
        join_lookup(
            doc_offsets, sources, ["key"], weight="n_documents", max_bytes=size.n_bytes
        )
    )
    non_empty = doc_offsets.filter(F.col("size") > 0)
    start = F.col("epoch") * F.col("source_size") + F.col("offset")
    samples = non_empty.withColumn("epoch", F.explode(F.lit(list(range(max_epochs)))))
    samples = samples.filter(start + F.col("size") <= F.col("target")).unionByName(
        _select_fillers(non_empty)
    )
    block = F.least(F.floor(start / block_words), F.col("quota") - 1)
    samples = samples.withColumn("block", F.col("first_block") + block)

    quotas = dict(sources.groupBy("urn").agg(F.sum("quota")).collect())
    draws = samples.join(
        _assign_blocks_to_shards(docs.sparkSession, quotas, blocks_per_shard, seed),
        ["urn", "block"],
    )
    return Mix(
        doc_offsets.select("doc_id", "source", "size", "source_size", "target"),
        draws.select(
            "doc_id",
            "source",
            "shard",
            F.xxhash64(F.lit(seed), "epoch", "doc_id", "source").alias("lot"),
        ),
    )


def _select_fillers(doc_offsets: DataFrame) -> DataFrame:
    """Select the documents that fill the gap to each source's target, with their ``epoch``.

    Uses the document that crosses the target, unless greedily packing later documents gets at least as close.
    """
    size = F.col("size")
    last_epoch_words = F.try_mod("target", "source_size")
    overflow = doc_offsets.filter(F.col("offset") + size > last_epoch_words)
    candidates = top_n_per_group(
        overflow, ["key"], ["offset"], _MAX_FILLER_CANDIDATES, "turn"
    )
    source_window = Window.partitionBy("key").orderBy("offset")
    source_window = source_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    gap = last_epoch_words - F.min("offset").over(source_window)
    candidates = candidates.withColumns(
        {"room": gap, "sizes": F.collect_list(size).over(source_window)}
    )

    def get_remaining_gap(sizes: Column | str) -> Column:
        return F.aggregate(
            sizes,
            F.col("room"),
            lambda acc, n: F.when(n <= acc, acc - n).otherwise(acc),
        )

    overshoot_is_closer = F.get("sizes", 0) - F.col("room") < get_remaining_gap("sizes")
    fits = size <= get_remaining_gap(F.slice("sizes", 1, F.col("turn") - 1))
    selected = candidates.filter(
        F.when(overshoot_is_closer, F.col("turn") == 1).otherwise(fits)
    )
    return selected.select(
        *doc_offsets.columns,
        F.floor(F.col("target") / F.col("source_size")).alias("epoch"),
    )


def _with_targets(
    sizes: DataFrame, weights: DataFrame, share: float, max_epochs: int
) -> DataFrame:
    """Return one row per source with a ``target`` word count proportional to its weight, capped by ``max_epochs``."""
    sources = sizes.groupBy("key").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("n_documents")
    )
    source_weights = weights.filter("weight > 0").groupBy(null_safe_key("source"))
    source_weights = source_weights.agg(F.sum("weight").cast("double").alias("weight"))
    sources, n_words, uncapped_weight = materialize_with_metrics(
        sources.join(source_weights, "key", "left").fillna(0.0, "weight"),
        total("source_size"),
        total("weight"),
    )

    max_words = F.col("source_size") * max_epochs
    words_per_weight, capped_words = 0.0, 0
    while (
        uncapped_weight
        and (next_rate := (share * n_words - capped_words) / uncapped_weight)
        > words_per_weight
    ):
        words_per_weight = next_rate
        is_capped = F.col("weight") * words_per_weight > max_words
        capped_words, uncapped_weight = sources.agg(
            total(F.when(is_capped, max_words)),
            total(F.when(~is_capped, F.col("weight"))),
        ).first()
    return sources.withColumn(
        "target", F.least(F.col("weight") * words_per_weight, max_words.cast("double"))
    )


def _assign_blocks_to_shards(
    spark: SparkSession, quotas: dict[int, int], blocks_per_shard: int, seed: int
) -> DataFrame:
    """Assign every block of every urn to a shard, returning ``(urn, block, shard)`` rows."""
    urns, counts = np.array(sorted(quotas.items()), np.int64).reshape(-1, 2).T
    if counts.sum() > MAX_BLOCKS:
        raise ValueError(
            f"The mix has more than {MAX_BLOCKS} blocks; raise block_words."
        )
    n_shards = math.ceil(counts.sum() / blocks_per_shard)

    def generate_assignments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch["id"].to_pylist():
                urn_idx, blocks = draw_blocks(counts, shard, n_shards, seed)
                yield pa.record_batch(
                    {
                        "urn": urns[urn_idx],
                        "block": blocks,
                        "shard": np.full(len(blocks), shard),
                    }
                )

    shards = spark.range(
        n_shards, numPartitions=max(1, min(n_shards, get_shuffle_partitions(spark)))
    )
    # Force a sort-merge join: Spark underestimates the output size from the shard count and would broadcast it.
    return shards.mapInArrow(
        generate_assignments, "urn long, block long, shard long"
    ).hint("merge")
