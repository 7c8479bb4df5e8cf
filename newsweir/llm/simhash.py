"""Near-duplicate detection using SimHash fingerprints and Gray-order indexes.

Fingerprints are deduplicated, then assigned to size-bounded buckets so that every near-duplicate pair shares at least
one bucket. Each task indexes its buckets and emits one edge per fingerprint instead of every matching pair.
"""

from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from newsweir.llm.arrays import run_offsets, run_ids, concat_ranges
from newsweir.llm.gray_index import GrayIndex
from newsweir.llm.rows import filter_documents, row_id
from newsweir.llm.texts import byte_lengths, map_texts, split_words, utf8_bytes
from newsweir.operators.components import with_component
from newsweir.operators.joins import join_lookup
from newsweir.operators.sizes import materialize_with_size
from newsweir.scratch import materialize, materialize_with_metrics
from newsweir.session import get_shuffle_partitions

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
BUCKET_SIZE = 20_000

_HASH_SEED = 42
_FINGERPRINTS_PER_INDEX = 100_000
_BITS_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(
    np.float64
)


def fingerprint_documents(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return each row's ``doc_id`` and 64-bit ``fingerprint``: the bits set in over half of its XXH64 shingle hashes.

    ASCII letters are lowercased. A text shorter than a shingle counts as one shingle, and a text with no words gets 0.
    """
    fingerprint_fn = partial(_compute_fingerprints, shingle_words=shingle_words)
    return map_texts(
        docs.select("doc_id", "text"), fingerprint_fn, "fingerprint", "long"
    )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    words, n_words = split_words(pc.ascii_lower(texts))
    space_prefixed = pc.binary_replace_slice(words, 0, 0, " ")
    buffer = utf8_bytes(space_prefixed).tobytes()
    word_offsets = run_offsets(byte_lengths(space_prefixed))

    n_shingles = np.where(n_words > 0, np.maximum(n_words - shingle_words + 1, 1), 0)
    shingle_starts = concat_ranges(run_offsets(n_words)[:-1], n_shingles)
    shingle_ends = shingle_starts + np.minimum(n_words, shingle_words).repeat(
        n_shingles
    )
    byte_ranges = zip(
        (word_offsets[shingle_starts] + 1).tolist(), word_offsets[shingle_ends].tolist()
    )
    hashes = np.array(
        [xxh64_intdigest(buffer[start:end], _HASH_SEED) for start, end in byte_ranges],
        np.uint64,
    )

    fingerprint_bytes = np.empty((len(texts), 8), np.uint8)
    bin_offsets = run_ids(n_shingles) * 256
    for byte_index, byte_values in enumerate(hashes.view(np.uint8).reshape(-1, 8).T):
        bit_counts = (
            np.bincount(bin_offsets + byte_values, minlength=256 * len(texts)).reshape(
                -1, 256
            )
            @ _BITS_OF_BYTE
        )
        fingerprint_bytes[:, byte_index] = np.packbits(
            2 * bit_counts > n_shingles[:, None], axis=1
        )[:, 0]
    return pa.array(fingerprint_bytes.view(np.int64)[:, 0])


def cluster_fingerprints(
    df: DataFrame, max_distance: int = MAX_DISTANCE, bucket_size: int = BUCKET_SIZE
) -> DataFrame:
    """Add ``component_id`` to ``df`` (doc_id, fingerprint): the smallest id in the row's near-duplicate cluster.

    ``bucket_size`` limits the fingerprints per search. Oversized buckets are split again, so no match is lost.
    """
    if not 0 <= max_distance < bucket_size.bit_length():
        raise ValueError(
            "max_distance must not be negative, and bucket_size must be at least 2 ** max_distance."
        )
    df, size = materialize_with_size(df.select("doc_id", "fingerprint"))
    aggregated = df.groupBy("fingerprint").agg(
        F.min("doc_id").alias("first_id"), F.count("*").alias("n_rows")
    )
    distinct, n_distinct = materialize_with_metrics(aggregated, F.count("*"))

    edges = _link_fingerprints(
        distinct.select("fingerprint"), n_distinct, max_distance, bucket_size
    )
    members = materialize(with_component(distinct, "fingerprint", edges, "component"))
    components = members.groupBy("component").agg(
        F.min("first_id").alias("component_id"), F.count("*").alias("n")
    )
    component_lookup = join_lookup(
        members, components, ["component"], weight="n", max_bytes=2 * size.n_bytes
    )
    component_lookup = component_lookup.select("fingerprint", "component_id", "n_rows")
    clustered = join_lookup(
        df,
        component_lookup,
        ["fingerprint"],
        weight="n_rows",
        max_bytes=2 * size.n_bytes,
    )
    return clustered.select("doc_id", "fingerprint", "component_id")


def _link_fingerprints(
    fingerprints: DataFrame, n_fingerprints: int, max_distance: int, bucket_size: int
) -> DataFrame:
    """Return edges ``(left, right)`` with the same connected components as the graph of all near-duplicate pairs."""

    def find_spanning_edges(table: pa.Table) -> pa.Table:
        codes = table["fingerprint"].to_numpy()
        representatives = codes[
            GrayIndex(codes.view(np.uint64), table["bucket"].to_numpy()).leaders(
                max_distance
            )
        ]
        return pa.table({"left": representatives, "right": codes}).filter(
            representatives != codes
        )

    entries, n_entries = _assign_buckets(
        fingerprints, n_fingerprints, max_distance + 1, bucket_size
    )
    n_indexes = max(
        get_shuffle_partitions(entries.sparkSession),
        n_entries // _FINGERPRINTS_PER_INDEX,
    )
    grouped = entries.withColumn("index", F.pmod("bucket", n_indexes)).groupBy("index")
    return grouped.applyInArrow(find_spanning_edges, "left long, right long")


def _assign_buckets(
    fingerprints: DataFrame, n_rows: int, n_blocks: int, bucket_size: int
) -> tuple[DataFrame, int]:
    """Return ``(bucket, fingerprint)`` rows and an upper bound on their count.

    Two fingerprints that differ in fewer than ``n_blocks`` bits must match on a whole block, so each is assigned to one
    bucket per block. Oversized buckets are split by applying the same rule to the bits that are not yet fixed.
    """
    pending, masks = fingerprints.withColumn("fixed", F.lit(0).cast("long")), [0]
    assigned_dfs, n_entries = [], 0
    while masks:
        mask_literals = [
            F.lit(part)
            for mask in masks
            for part in (np.int64(mask), _extend_mask(mask, n_blocks))
        ]
        entries = pending.select(
            "fingerprint",
            F.explode(F.create_map(mask_literals)[F.col("fixed")]).alias("fixed"),
        )
        entries = entries.withColumn(
            "bucket",
            F.xxhash64("fixed", F.col("fingerprint").bitwiseAND(F.col("fixed"))),
        )
        n_entries += n_blocks * n_rows
        oversized = (
            entries.groupBy("fixed", "bucket")
            .count()
            .filter(F.col("count") > bucket_size)
        )
        oversized, size, n_rows, masks = materialize_with_size(
            oversized, F.sum("count"), F.collect_set("fixed")
        )
        if masks:
            joined = join_lookup(
                entries,
                oversized,
                ["fixed", "bucket"],
                "left",
                weight="count",
                max_bytes=size.n_bytes,
            )
            joined = materialize(joined)
            entries = joined.filter("count IS NULL")
            pending = joined.filter("count IS NOT NULL")
        assigned_dfs.append(entries.select("bucket", "fingerprint"))
    return reduce(DataFrame.unionByName, assigned_dfs), n_entries


def _extend_mask(mask: int, n_blocks: int) -> np.ndarray:
    """Split the unset bits of ``mask`` into ``n_blocks`` near-equal blocks and return ``mask`` ORed with each."""
    bits = np.int64(1) << np.arange(64)
    return np.array(
        [
            np.bitwise_or.reduce(block) | mask
            for block in np.array_split(bits[bits & mask == 0], n_blocks)
        ]
    )


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each row of ``docs`` (doc_id, text).

    Fingerprints within Hamming distance ``max_distance`` are linked, and each connected component is labelled with its
    smallest id. Null, empty and blank texts have fingerprint 0 and are matched like any other. Duplicate rows get the
    same result. Rows with a null id are clustered but never supply the component id. Texts are not truncated, other
    columns are ignored, and empty input produces empty output.
    """
    return cluster_fingerprints(
        fingerprint_documents(docs, shingle_words), max_distance
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep one row per :func:`find_near_duplicates` component, the one with the smallest id, with all its columns."""
    clustered = find_near_duplicates(
        docs.select(row_id().alias("doc_id"), "text"), shingle_words, max_distance
    )
    return filter_documents(
        docs,
        clustered.select("doc_id", F.col("doc_id") == F.col("component_id")),
        once=True,
    )
