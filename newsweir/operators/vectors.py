"""Exact dot products for selected pairs of sparse vectors, without exploding to one row per pair and entry.

Vectors are hash-partitioned into *blocks*, and the pairs between two blocks form a *tile*. A vector is shuffled once to
each tile that references it, regardless of its number of pairs there. No task holds more than two blocks, even if one
vector appears in every pair.
"""

import sys
from dataclasses import dataclass
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsweir.functions.aggregates import total
from newsweir.scratch import materialize_with_metrics

# Pickle this module by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_ENTRIES_PER_BLOCK = 1 << 22
_PAIRS_PER_TILE = 1 << 22
_TILES_PER_CORE = 2


@dataclass(frozen=True)
class SparseVectors:
    """Sparse vectors, one per row of ``packed``: an ID (``owner``) and arrays of indices (``axes``) and ``weights``."""

    packed: DataFrame
    n_blocks: int

    @classmethod
    def of(cls, entries_df: DataFrame, pairs_per_vector: int) -> "SparseVectors":
        """Build vectors from (numeric vector ID, index, weight) rows. ``pairs_per_vector`` only affects tile sizing."""
        grouped_entries = entries_df.toDF("owner", "axes", "weights").groupBy("owner")
        entry_arrays_df = grouped_entries.agg(
            F.sort_array(F.collect_list(F.struct("axes", "weights"))).alias("entries")
        )
        packed_df = entry_arrays_df.select("owner", "entries.axes", "entries.weights")
        packed_df, n_vectors, n_entries = materialize_with_metrics(
            packed_df, F.count("*"), total(F.size("axes"))
        )
        n_cores = entries_df.sparkSession.sparkContext.defaultParallelism
        n_tiles = max(
            _TILES_PER_CORE * n_cores, n_vectors * pairs_per_vector / _PAIRS_PER_TILE
        )
        return cls(
            packed_df, ceil(max(sqrt(2 * n_tiles), n_entries / _ENTRIES_PER_BLOCK))
        )

    def dot_products(self, pairs: DataFrame) -> DataFrame:
        """Return ``(left, right, product)`` for each distinct row of ``pairs``, which has two vector ID columns."""
        block_ids = [F.pmod(F.hash(side), self.n_blocks) for side in ("left", "right")]
        min_block = F.least(*block_ids)
        max_block = F.greatest(*block_ids)
        n_tiles = self.n_blocks * (self.n_blocks + 1) // 2
        pairs = pairs.toDF("left", "right").withColumn(
            "tile", (max_block * (max_block + 1) / 2 + min_block).cast("int")
        )
        pairs = pairs.repartitionById(n_tiles, "tile")
        required_ids_df = pairs.select(
            F.col("tile").alias("for_tile"),
            F.explode(F.array("left", "right")).alias("owner"),
        )
        vectors_df = (
            required_ids_df.distinct()
            .join(self.packed.hint("merge"), "owner")
            .repartitionById(n_tiles, "for_tile")
        )
        tiles = pairs.groupBy("tile").cogroup(vectors_df.groupBy("for_tile"))
        return tiles.applyInArrow(
            _multiply_tile, "left long, right long, product double"
        )


def _multiply_tile(pairs: pa.Table, vectors: pa.Table) -> pa.Table:
    """Compute a tile's dot products, densifying each right vector once and reusing it for all its left vectors."""
    vector_ids = vectors["owner"].combine_chunks()
    lengths = pc.list_value_length(vectors["axes"]).to_numpy()
    offsets = np.cumsum(lengths) - lengths
    encoded_axes = pc.list_flatten(vectors["axes"]).combine_chunks().dictionary_encode()
    dense_indices = encoded_axes.indices.to_numpy()
    weights = pc.list_flatten(vectors["weights"]).to_numpy()

    left_rows, right_rows = (
        pc.index_in(pairs[side], vector_ids).to_numpy().astype(np.int64)
        for side in ("left", "right")
    )
    right_rows, left_rows = np.divmod(
        np.unique(right_rows * len(vector_ids) + left_rows), len(vector_ids)
    )
    dense_vector = np.zeros(len(encoded_axes.dictionary))
    products = np.empty(len(left_rows))
    for right_row, first_pair, n_pairs in zip(
        *np.unique(right_rows, return_index=True, return_counts=True)
    ):
        right_slice = slice(offsets[right_row], offsets[right_row] + lengths[right_row])
        pair_slice = slice(first_pair, first_pair + n_pairs)
        left_lengths = lengths[left_rows[pair_slice]]
        segment_offsets = left_lengths.cumsum() - left_lengths
        entry_indices = (offsets[left_rows[pair_slice]] - segment_offsets).repeat(
            left_lengths
        ) + np.arange(left_lengths.sum())
        dense_vector[dense_indices[right_slice]] = weights[right_slice]
        products[pair_slice] = np.add.reduceat(
            weights[entry_indices] * dense_vector.take(dense_indices[entry_indices]),
            segment_offsets,
        )
        dense_vector[dense_indices[right_slice]] = 0
    return pa.table(
        {
            "left": vector_ids.take(left_rows),
            "right": vector_ids.take(right_rows),
            "product": products,
        }
    )
