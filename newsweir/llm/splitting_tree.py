"""Distribute exact block quotas across shards, as a uniform shuffle would, without coordination between shards.

The root of a binary tree holds all quotas. Each node assigns a multivariate hypergeometric sample of its blocks to its
left child and the rest to its right child. The sample depends only on the seed and the node's position, so each shard
can recompute the path to its own leaf, and a retried task gets the same blocks.
"""

import numpy as np

from newsweir.llm.arrays import run_ids, concat_ranges

# Largest population supported by NumPy's hypergeometric sampler.
MAX_BLOCKS = 10**9 - 1

_FEISTEL_ROUNDS = 6
# The multipliers of the SplitMix64 finaliser.
_HASH_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def leaf_quotas(
    quotas: np.ndarray, shard: int, n_shards: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return, per group, the number of blocks assigned to preceding shards and the number assigned to ``shard``.

    The per-shard counts sum to exactly ``quotas``, and shard totals differ by at most one block.
    """
    n_blocks = int(quotas.sum())
    offsets = np.zeros_like(quotas)
    low, high = 0, n_shards
    while high - low > 1:
        middle = (low + high) // 2
        left_capacity = n_blocks * middle // n_shards - n_blocks * low // n_shards
        left_quotas = np.random.default_rng(
            [seed, low, high]
        ).multivariate_hypergeometric(quotas, left_capacity)
        if shard < middle:
            high, quotas = middle, left_quotas
        else:
            low = middle
            quotas = quotas - left_quotas
            offsets = offsets + left_quotas
    return offsets, quotas


def draw_blocks(
    quotas: np.ndarray, shard: int, n_shards: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the group and within-group index of each block in ``shard``. Every block belongs to exactly one shard."""
    offsets, shard_quotas = leaf_quotas(quotas, shard, n_shards, seed)
    group_ids = run_ids(shard_quotas)
    keys = np.random.default_rng(seed).integers(1 << 63, size=len(quotas))
    return group_ids, permute(
        concat_ranges(offsets, shard_quotas), quotas[group_ids], keys[group_ids]
    )


def permute(indices: np.ndarray, sizes: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Map each index through the permutation of ``range(size)`` selected by its key.

    Uses a Feistel network over the next power of four, reapplied to out-of-range results (cycle walking).
    """
    indices, sizes, keys = (
        values.astype(np.uint64) for values in (indices, sizes, keys)
    )
    half_bits = ((np.frexp(sizes)[1] + 1) // 2).astype(np.uint64)
    pending = np.arange(len(indices))
    while len(pending):
        bits = half_bits[pending]
        mask = (np.uint64(1) << bits) - 1
        left = indices[pending] >> bits
        right = indices[pending] & mask
        for round_index in range(_FEISTEL_ROUNDS):
            round_hash = right + keys[pending] + (round_index << 40)
            for multiplier in _HASH_MULTIPLIERS:
                round_hash = (round_hash ^ round_hash >> 31) * multiplier
            left, right = right, left ^ (round_hash >> 32 & mask)
        indices[pending] = left << bits | right
        pending = pending[indices[pending] >= sizes[pending]]
    return indices.astype(np.int64)
