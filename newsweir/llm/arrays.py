"""Helpers for ragged arrays: variable-length runs in a flat NumPy array, such as the words of many texts."""

from itertools import pairwise

import numpy as np


def run_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each run in the flat array, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the run index of each element."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = run_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_sums(
    values: np.ndarray, lengths: np.ndarray, dtype: type = np.float64
) -> np.ndarray:
    """Return the sum of each run, or 0 for an empty run."""
    sums = np.zeros(len(lengths), dtype)
    non_empty = lengths > 0
    sums[non_empty] = np.add.reduceat(
        values, run_offsets(lengths)[:-1][non_empty], dtype=dtype
    )
    return sums


def change_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a boolean mask of rows that differ from the previous row. The first row is always True."""
    mask = np.ones(len(columns[0]), bool)
    mask[1:] = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return mask


def chunk_slices(lengths: np.ndarray, limit: int) -> list[slice]:
    """Group consecutive runs into chunks of at most ``limit`` elements, not counting each chunk's last run."""
    starts = np.flatnonzero(change_mask(run_offsets(lengths)[:-1] // limit)).tolist()
    return [slice(start, end) for start, end in pairwise([*starts, len(lengths)])]
