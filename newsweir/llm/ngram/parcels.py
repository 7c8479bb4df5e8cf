"""Compact integer serialisation for shuffles. One row per n-gram would take several times the size of the text."""

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import zstandard
from pyspark.sql import SparkSession

from newsweir.llm.arrays import change_mask

_END_OF_BLOCK = zstandard.COMPRESSOBJ_FLUSH_BLOCK
_EARLY_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def pack_matrix(matrix: np.ndarray, ascending: bool = False) -> list[bytes]:
    """Compress rows of non-negative integers. With ``ascending``, the first row is delta-encoded.

    Values are split into byte planes before compression, since frequent words have small ids.
    """
    packed_rows = []
    compressor = zstandard.ZstdCompressor(level=1)
    for i, row in enumerate(matrix):
        is_delta = ascending and i == 0
        values = np.ascontiguousarray(
            np.diff(row, prepend=0) if is_delta else row, "<i8"
        )
        n_bytes = max(-(-int(values.max(initial=0)).bit_length() // 8), 1)
        stream = compressor.compressobj(n_bytes * len(values))
        planes = np.ascontiguousarray(values.view(np.uint8).reshape(-1, 8).T[:n_bytes])
        blocks = [
            stream.compress(plane.tobytes()) + stream.flush(_END_OF_BLOCK)
            for plane in planes
        ]
        packed_rows.append(
            b"".join([bytes([n_bytes, is_delta]), *blocks, stream.flush()])
        )
    return packed_rows


def unpack_matrix(packed_rows: list[bytes]) -> np.ndarray:
    """Decompress the output of :func:`pack_matrix` into an int64 matrix."""
    rows = []
    for packed_row in packed_rows:
        n_bytes, is_delta = packed_row[:2]
        planes = np.frombuffer(zstandard.decompress(packed_row[2:]), np.uint8).reshape(
            n_bytes, -1
        )
        values = sum(plane.astype(np.int64) << 8 * i for i, plane in enumerate(planes))
        rows.append(np.cumsum(values) if is_delta else values)
    return np.stack(rows)


class _SortKeys:
    """Encodes each matrix column as a single integer key that preserves lexicographic order."""

    def __init__(self, matrix: np.ndarray):
        self.keys = np.zeros(matrix.shape[1], np.int64)
        self._steps = []
        for row in matrix:
            bit_width = int(row.max(initial=0)).bit_length()
            dictionary = None
            if int(self.keys.max(initial=0)).bit_length() + bit_width > 63:
                dictionary, self.keys = np.unique(self.keys, return_inverse=True)
            self.keys <<= bit_width
            self.keys |= row
            self._steps.append((bit_width, dictionary))

    def columns(self, keys: np.ndarray) -> np.ndarray:
        matrix = np.empty((len(self._steps), len(keys)), np.int64)
        for row, (bit_width, dictionary) in zip(matrix[::-1], self._steps[::-1]):
            np.bitwise_and(keys, (1 << bit_width) - 1, out=row)
            keys = (
                keys >> bit_width
                if dictionary is None
                else dictionary[keys >> bit_width]
            )
        return matrix


def count_columns(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct columns in ascending order and their counts."""
    encoded = _SortKeys(matrix)
    encoded.keys.sort()
    run_starts = np.flatnonzero(change_mask(encoded.keys))
    return encoded.columns(encoded.keys[run_starts]), np.diff(
        run_starts, append=len(encoded.keys)
    )


def distinct_columns(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct columns in ascending order and the inverse indices that reconstruct the input."""
    encoded = _SortKeys(matrix)
    keys, inverse = np.unique(encoded.keys, return_inverse=True)
    return encoded.columns(keys), inverse


def sum_columns(matrix: np.ndarray, n_keys: int) -> np.ndarray:
    """Group columns by their first ``n_keys`` rows and sum the remaining rows. The result is sorted by key."""
    keys, inverse = distinct_columns(matrix[:n_keys])
    return np.vstack(
        [keys, *(np.bincount(inverse, row).astype(np.int64) for row in matrix[n_keys:])]
    )


def group_indices_by_shard(shards: np.ndarray) -> dict[int, np.ndarray]:
    """Map each shard to its indices in ``shards``, preserving input order."""
    order = np.argsort(
        shards.astype(np.min_scalar_type(shards.max(initial=0))), kind="stable"
    )
    starts = np.flatnonzero(change_mask(shards[order]))
    return dict(zip(shards[order[starts]].tolist(), np.split(order, starts[1:])))


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Within this context, let Spark clean up shuffle files as soon as each table write completes."""
    previous_value = spark.conf.get(_EARLY_CLEANUP_SETTING)
    spark.conf.set(_EARLY_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_EARLY_CLEANUP_SETTING, previous_value)
