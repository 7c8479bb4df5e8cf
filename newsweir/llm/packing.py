"""Bin-pack document pieces into as few training sequences as possible, with a lower bound on the optimum.

Pieces are hashed into partitions of bounded size, each packed with best-fit decreasing. A partition that meets its
lower bound is optimal and final. The others are paired up, repacked together and split again: one partition gets the
fullest sequences, which usually makes it optimal, and the other carries the unused capacity into the next round. These
rounds shuffle only lengths, not the pieces' contents.
"""

import math
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsweir.llm.arrays import run_offsets
from newsweir.llm.bins import best_fit_decreasing, lower_bound, repack
from newsweir.scratch import materialize_with_metrics

PIECES_PER_PARTITION = 20_000
MAX_ROUNDS = 4

_PLACEMENT_COLUMNS = (
    "sequence_id",
    "offset",
    "partition",
    "n_sequences",
    "lower_bound",
)
_LAYOUT_SCHEMA = ", ".join(
    f"{name} long" for name in ("key", "length", *_PLACEMENT_COLUMNS)
)


def pack_pieces(
    pieces: DataFrame,
    capacity: int,
    pieces_per_partition: int = PIECES_PER_PARTITION,
    max_rounds: int = MAX_ROUNDS,
) -> DataFrame:
    """Assign each row of ``pieces`` a ``sequence_id`` and an ``offset``, so that no sequence exceeds ``capacity``.

    Offsets are contiguous from 0. To show the optimality gap, each row also gets its ``partition`` and that partition's
    ``n_sequences`` and ``lower_bound``. Existing columns with these names are overwritten; all others are preserved.
    Duplicate rows are placed separately, and pieces of equal ``length`` are placed in input order. A null length is
    treated as 0, and a length outside 0 to ``capacity`` raises ``ValueError``. Empty input returns no rows.
    """
    length = F.coalesce(F.col("length").cast("long"), F.lit(0)).alias("length")
    key = F.monotonically_increasing_id().alias("key")
    keyed = pieces.drop(*_PLACEMENT_COLUMNS).select(
        key, length, F.struct("*").alias("row")
    )
    keyed, n_pieces, n_invalid = materialize_with_metrics(
        keyed, F.count("*"), F.count_if(~F.col("length").between(0, capacity))
    )
    if n_invalid:
        raise ValueError(f"{n_invalid} pieces have a length outside 0 to {capacity}.")

    n_partitions = max(1, math.ceil(n_pieces / pieces_per_partition))
    partitioned = keyed.select(
        "key", "length", F.pmod(F.xxhash64("key"), n_partitions).alias("partition")
    )
    layout = partitioned.groupBy("partition").applyInArrow(
        lambda group: _pack_partition(group, capacity), _LAYOUT_SCHEMA
    )

    optimal_layouts = []
    has_gap = F.col("n_sequences") > F.col("lower_bound")
    for round_index in range(min(max_rounds, (n_partitions - 1).bit_length())):
        partition_with_gap = F.when(has_gap, F.col("partition"))
        layout, min_partition, max_partition = materialize_with_metrics(
            layout, F.min(partition_with_gap), F.max(partition_with_gap)
        )
        if min_partition == max_partition:
            break
        optimal_layouts.append(layout.filter(~has_gap))
        pairs = layout.filter(has_gap).withColumn(
            "pair", F.col("partition").bitwiseAND(~(1 << round_index))
        )
        layout = pairs.groupBy("pair").applyInArrow(
            lambda group: _repack_partition_pair(group, capacity), _LAYOUT_SCHEMA
        )

    placements = reduce(DataFrame.unionByName, optimal_layouts, layout)
    return keyed.join(placements.drop("length"), "key").select(
        "row.*", *_PLACEMENT_COLUMNS
    )


def _pack_partition(pieces: pa.Table, capacity: int) -> pa.Table:
    pieces = pieces.sort_by("key")
    bins = best_fit_decreasing(pieces["length"].to_numpy(), capacity)
    return _build_layout(pieces, bins, pieces["partition"][0].as_py(), capacity)


def _repack_partition_pair(pieces: pa.Table, capacity: int) -> pa.Table:
    """Repack two partitions together. The first gets the least-filled sequences, up to half of the pieces."""
    partitions = sorted(pieces["partition"].unique().to_pylist())
    if len(partitions) == 1:
        return pieces.drop_columns("pair")
    pieces = pieces.sort_by("key")
    bins = repack(
        pieces["length"].to_numpy(), pieces["sequence_id"].to_numpy(), capacity
    )
    in_first_partition = (run_offsets(np.bincount(bins)) < len(bins) / 2)[bins]
    partition_masks = zip(partitions, (in_first_partition, ~in_first_partition))
    return pa.concat_tables(
        _build_layout(pieces.filter(mask), bins[mask], partition, capacity)
        for partition, mask in partition_masks
    )


def _build_layout(
    pieces: pa.Table, bins: np.ndarray, partition: int, capacity: int
) -> pa.Table:
    """Return the placement of each piece in a partition, with the partition's sequence count and lower bound."""
    order = np.argsort(bins, kind="stable")
    _, first_indices, sequence_indices = np.unique(
        bins[order], return_index=True, return_inverse=True
    )
    lengths = pieces["length"].to_numpy()[order]
    starts = run_offsets(lengths)[:-1]
    return pa.table(
        {
            "key": pieces["key"].take(order),
            "length": lengths,
            "sequence_id": (partition << 32) + sequence_indices,
            "offset": starts - starts[first_indices][sequence_indices],
            "partition": np.full(len(order), partition),
            "n_sequences": np.full(len(order), len(first_indices)),
            "lower_bound": np.full(len(order), lower_bound(lengths, capacity)),
        }
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence, with its concatenated ``ids`` and the ``doc_ids`` and ``offsets`` of its pieces."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("pieces")
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )
