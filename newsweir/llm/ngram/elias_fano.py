"""Elias-Fano encoding of sorted integers, with vectorised search directly on the encoded data.

The low bits of each value are stored verbatim. The high bits are stored in unary: the i-th value sets the bit at
``high + i``, so zeros delimit buckets of equal high bits. This takes about ``2 + log2(last / count)`` bits per value.
"""

from functools import cached_property

import numpy as np

from newsweir.llm.arrays import run_offsets

_MAX_WIDTH = 56
# Lookup table of the set bit positions in each byte value, least significant first.
_SET_BITS = np.array(
    [sorted(range(8), key=lambda bit: -(byte >> bit & 1)) for byte in range(256)],
    np.uint8,
)


def encode(values: np.ndarray) -> np.ndarray:
    """Encode sorted values as 64-bit words: a header (count, low-bit width), the low bits, then the high bits."""
    values, count = values.astype(np.uint64), len(values)
    last = int(values[-1]) if count else 0
    width = min(max((last // max(count, 1)).bit_length() - 1, 0), _MAX_WIDTH)
    indices = np.arange(count, dtype=np.uint64)

    low, (word, shift) = np.zeros(_n_low_words(count, width), np.uint64), np.divmod(
        indices * width, 64
    )
    remainders = values & (1 << width) - 1
    np.add.at(low, word, remainders << shift)
    np.add.at(low, word + 1, remainders >> 1 >> 63 - shift)

    # Append an empty sentinel bucket for searches past the last value.
    high = np.zeros(-(-(count + (last >> width) + 2) // 64) * 64, bool)
    high[(values >> width) + indices] = True
    return np.concatenate(
        [
            np.uint64([count, width]),
            low,
            np.packbits(high, bitorder="little").view(np.uint64),
        ]
    )


def _n_low_words(count: int, width: int) -> int:
    return count * width // 64 + 2


class _SelectIndex:
    """Finds the n-th set bit of a bit vector in constant time, using a lookup table from rank to byte index."""

    def __init__(self, octets: np.ndarray):
        self.octets = octets
        popcounts = np.bitwise_count(octets)
        self.before = run_offsets(popcounts)
        self.holders = np.arange(
            len(octets), dtype=np.min_scalar_type(len(octets))
        ).repeat(popcounts)

    def __call__(self, ranks: np.ndarray) -> np.ndarray:
        byte_idx = self.holders.take(ranks).astype(np.intp)
        return 8 * byte_idx + _SET_BITS.take(
            8 * self.octets.take(byte_idx).astype(np.intp)
            + ranks
            - self.before.take(byte_idx)
        )


class EliasFano:
    """A view over the words returned by :func:`encode`, which may be memory-mapped."""

    def __init__(self, words: np.ndarray):
        self.count, self.width = words[:2].tolist()
        low, high = np.split(words[2:], [_n_low_words(self.count, self.width)])
        # Use overlapping words with a one-byte stride, so a single read fetches any value's low bits.
        self.low = np.ndarray(low.nbytes - 7, "<i8", low, strides=1)
        self.high = high.view(np.uint8)

    @cached_property
    def _select_one(self) -> _SelectIndex:
        return _SelectIndex(self.high)

    @cached_property
    def _select_zero(self) -> _SelectIndex:
        return _SelectIndex(~self.high)

    def _remainders(self, indices: np.ndarray) -> np.ndarray:
        bit_offsets = indices * self.width
        return self.low[bit_offsets >> 3] >> (bit_offsets & 7) & (1 << self.width) - 1

    def __getitem__(self, indices: np.ndarray) -> np.ndarray:
        return (self._select_one(indices) - indices) << self.width | self._remainders(
            indices
        )

    def successors(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the first value >= each target, and whether it is an exact match."""
        buckets = np.minimum(targets >> self.width, 8 * len(self.high) - self.count - 1)
        remainders = targets & (1 << self.width) - 1
        prev_buckets = np.maximum(buckets - 1, 0)
        start = np.where(buckets > 0, self._select_zero(prev_buckets) - prev_buckets, 0)
        end = self._select_zero(buckets) - buckets

        # Binary search within each bucket, skipping smaller values in decreasing power-of-two steps.
        for bit in reversed(range(int((end - start).max(initial=0)).bit_length())):
            active_idx = np.flatnonzero(end - start >= 1 << bit)
            lower_bounds = start.take(active_idx)
            is_smaller = self._remainders(
                lower_bounds + ((1 << bit) - 1)
            ) < remainders.take(active_idx)
            start[active_idx] = lower_bounds + (is_smaller << bit)
        return start, (start < end) & (self._remainders(start) == remainders)
