"""Exact nearest-neighbour search over binary codes using multi-index hashing (Norouzi, Punjani and Fleet, 2012).

Codes are split into m segments, with one hash table per segment. Step t probes segment ``t % m`` at radius ``t // m``.
A code not found in steps 0 to t differs by more than the probed radius in every segment, and so by more than t bits in
total. A query can therefore terminate once its k-th verified distance is at most t.
"""

from collections.abc import Iterator

import numpy as np

from newsweir.llm.arrays import run_offsets, chunk_slices, concat_ranges

SEGMENT_BITS = 16

_N_KEYS = 1 << SEGMENT_BITS
_CANDIDATE_BATCH_SIZE = 1 << 18
# Each match is packed into one integer so that matches sort by distance, then by position.
_POSITION_BITS = 32
_NO_MATCH = np.iinfo(np.int64).max


class MultiIndex:
    """Per-segment hash tables over ``codes``, a matrix with one uint16 column per segment."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        self.members = [np.argsort(keys, kind="stable") for keys in codes.T]
        self.starts = [
            run_offsets(np.bincount(keys, minlength=_N_KEYS)) for keys in codes.T
        ]
        self.n_verified = 0

    def nearest(self, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and distances of each query's ``k`` nearest codes. Ties are broken by lowest index."""
        top_k = np.full((len(queries), min(k, len(self.codes))), _NO_MATCH)
        n_segments, step = self.codes.shape[1], 0
        active_idx = np.arange(len(queries))
        while len(active_idx):
            for query_idx, code_idx in self._probe(
                queries, active_idx, *divmod(step, n_segments)
            ):
                distances = np.bitwise_count(
                    queries[query_idx] ^ self.codes[code_idx]
                ).astype(np.int64)
                is_new = (distances * n_segments + np.arange(n_segments)).min(
                    axis=1
                ) == step
                matches = distances.sum(axis=1) << _POSITION_BITS | code_idx
                is_better = is_new & (matches < top_k[query_idx, -1])
                _merge_top_k(top_k, query_idx[is_better], matches[is_better])
                self.n_verified += len(code_idx)
            active_idx = active_idx[top_k[active_idx, -1] >> _POSITION_BITS > step]
            step += 1
        return top_k & (1 << _POSITION_BITS) - 1, top_k >> _POSITION_BITS

    def _probe(
        self, queries: np.ndarray, query_idx: np.ndarray, radius: int, segment: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield bounded batches of (query, code) index pairs that differ by exactly ``radius`` bits in ``segment``."""
        flip_masks = np.flatnonzero(np.bitwise_count(np.arange(_N_KEYS)) == radius)
        starts = self.starts[segment]
        for batch in chunk_slices(
            np.full(len(query_idx), len(flip_masks)), _CANDIDATE_BATCH_SIZE
        ):
            keys = (queries[query_idx[batch], segment, None] ^ flip_masks).ravel()
            key_query_idx = query_idx[batch].repeat(len(flip_masks))
            sizes = starts[keys + 1] - starts[keys]
            for chunk in chunk_slices(sizes, _CANDIDATE_BATCH_SIZE):
                yield key_query_idx[chunk].repeat(sizes[chunk]), self.members[segment][
                    concat_ranges(starts[keys[chunk]], sizes[chunk])
                ]


def _merge_top_k(top_k: np.ndarray, query_idx: np.ndarray, matches: np.ndarray) -> None:
    """Merge new matches into the sorted rows of ``top_k`` in place."""
    rows, k = np.unique(query_idx), top_k.shape[1]
    query_idx = np.concatenate([query_idx, rows.repeat(k)])
    matches = np.concatenate([matches, top_k[rows].ravel()])
    order = np.lexsort((matches, query_idx))
    top_k[rows] = matches[order][
        np.searchsorted(query_idx[order], rows)[:, None] + np.arange(k)
    ]
