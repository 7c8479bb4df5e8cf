"""A hierarchical index of 64-bit fingerprints in Gray code order (Tang, Yu, Aref, Malluhi and Ouzzani, 2015).

Fingerprints that are adjacent in Gray code order share many bits. Each node covers a few adjacent fingerprints and
stores their common bits, excluding those already stored by an ancestor. A search accumulates the Hamming distance as it
descends and prunes a subtree as soon as the distance exceeds the threshold.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from newsweir.llm.arrays import change_mask, concat_ranges

_FAN_OUT = 4
_PROBE_BATCH_SIZE = 1 << 16


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Return the rank of each unsigned code in the reflected Gray code sequence."""
    ranks = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        ranks ^= ranks >> shift
    return ranks


class Level(NamedTuple):
    """One tree level: each node's bit mask, bit pattern, child range and last fingerprint index."""

    mask: np.ndarray
    pattern: np.ndarray
    first_child: np.ndarray
    n_children: np.ndarray
    last_member: np.ndarray


class GrayIndex:
    """An index with one tree per fingerprint bucket. ``levels`` is ordered from the leaves to the roots."""

    def __init__(self, fingerprints: np.ndarray, buckets: np.ndarray):
        self.order = np.lexsort((gray_rank(fingerprints), buckets))
        self.fingerprints = fingerprints[self.order]
        self.tree_of = np.cumsum(change_mask(buckets[self.order])) - 1

        indices = np.arange(len(fingerprints))
        tree_ids = self.tree_of
        self.levels = [
            Level(
                ~np.zeros_like(fingerprints),
                self.fingerprints,
                indices,
                np.zeros_like(indices),
                indices,
            )
        ]
        while not change_mask(tree_ids).all():
            child_level = self.levels[-1]
            first_child = np.flatnonzero(
                concat_ranges(0, np.bincount(tree_ids)) % _FAN_OUT == 0
            )
            n_children = np.diff(first_child, append=len(tree_ids))
            common_ones = np.bitwise_and.reduceat(
                child_level.pattern & child_level.mask, first_child
            )
            common_zeros = np.bitwise_and.reduceat(
                ~child_level.pattern & child_level.mask, first_child
            )
            child_level.mask[:] &= ~np.repeat(common_ones | common_zeros, n_children)
            last_member = child_level.last_member[first_child + n_children - 1]
            self.levels.append(
                Level(
                    common_ones | common_zeros,
                    common_ones,
                    first_child,
                    n_children,
                    last_member,
                )
            )
            tree_ids = tree_ids[first_child]

    def close_pairs(self, max_distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the indices of each same-bucket pair within ``max_distance`` bits once, in bounded batches."""
        all_indices = np.arange(len(self.fingerprints))
        stack = [
            (
                len(self.levels) - 1,
                all_indices,
                self.tree_of,
                np.zeros(len(all_indices), np.uint8),
            )
        ]
        while stack:
            height, query_idx, nodes, distances = stack.pop()
            level = self.levels[height]
            diff_bits = (
                self.fingerprints[query_idx] ^ level.pattern[nodes]
            ) & level.mask[nodes]
            distances = distances + np.bitwise_count(diff_bits)
            candidates = np.flatnonzero(
                (distances <= max_distance) & (level.last_member[nodes] > query_idx)
            )
            if height == 0:
                yield self.order[query_idx[candidates]], self.order[nodes[candidates]]
                continue
            for start in range(0, len(candidates), _PROBE_BATCH_SIZE):
                batch = candidates[start : start + _PROBE_BATCH_SIZE]
                n_children = level.n_children[nodes[batch]]
                children = concat_ranges(level.first_child[nodes[batch]], n_children)
                stack.append(
                    (
                        height - 1,
                        query_idx[batch].repeat(n_children),
                        children,
                        distances[batch].repeat(n_children),
                    )
                )

    def leaders(self, max_distance: int) -> np.ndarray:
        """Return the smallest index in each fingerprint's connected component of same-bucket close pairs."""
        parents = np.arange(len(self.fingerprints))
        for left, right in self.close_pairs(max_distance):
            while (unmerged := parents[left] != parents[right]).any():
                left = parents[left[unmerged]]
                right = parents[right[unmerged]]
                np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
                while ((grandparents := parents[parents]) != parents).any():
                    parents = grandparents
        return parents
