"""One shard of the model: a memory-mapped n-gram trie with Elias-Fano encoded levels (Pibiri and Venturini, 2017).

Each level stores the last word of its n-grams, grouped by context. A context's word ids are offset by the preceding
value, which makes the whole level monotonic, and ascending pointers mark where each context starts. Looking up a word
in a context is then one successor search relative to that context's base. Probabilities are quantised to one byte.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from newsweir.llm.arrays import run_offsets, change_mask
from newsweir.llm.ngram.elias_fano import EliasFano, encode
from newsweir.llm.storage import create_file, open_file

# Sentinel id for unknown words and for n-gram padding past the end of a document. Never stored in a trie.
NO_WORD = 0

# Maps each byte code to a probability from 1 down to 2 ** -50, with the finest resolution near 1. The last code is 0.
_LEAST_EXPONENT, _CURVE, _N_STEPS = 50, 1.5, 254
PROBABILITY_CODEBOOK = np.append(
    2 ** (-_LEAST_EXPONENT * (np.arange(_N_STEPS + 1) / _N_STEPS) ** _CURVE), 0
)
CERTAIN, IMPOSSIBLE = 0, _N_STEPS + 1


def quantise(probabilities: np.ndarray) -> np.ndarray:
    """Return the nearest byte code for each positive probability."""
    steps = _N_STEPS * (np.abs(np.log2(probabilities)) / _LEAST_EXPONENT) ** (
        1 / _CURVE
    )
    return np.minimum(np.rint(steps), _N_STEPS).astype(np.uint8)


def save_arrays(path: str, rows: list[dict[str, np.ndarray]]) -> None:
    """Write rows of named arrays as an uncompressed Arrow file."""
    batches = [
        pa.record_batch(
            {
                name: pa.LargeListArray.from_arrays([0, len(values)], values)
                for name, values in row.items()
            }
        )
        for row in rows
    ]
    with create_file(path) as file, pa.ipc.new_file(file, batches[0].schema) as writer:
        for batch in batches:
            writer.write(batch)


def mmap_arrays(path: str) -> list[dict[str, np.ndarray]]:
    """Read the arrays written by :func:`save_arrays` as views on the memory-mapped file."""
    batches = pa.ipc.open_file(open_file(path)).read_all().to_batches()
    return [
        {name: batch[name].values.to_numpy() for name in batch.column_names}
        for batch in batches
    ]


def build_levels(
    ngrams: np.ndarray,
    counts: np.ndarray,
    get_word_counts: Callable[[np.ndarray], np.ndarray],
    discount: float,
) -> list[dict[str, np.ndarray]]:
    """Build the arrays of each level from distinct, sorted ``ngrams`` of shape (position, n-gram) and their counts.

    An n-gram's ``probability`` is its discounted count divided by its context's count, and its ``backoff`` is the mass
    discounted from its successors. The first level has neither, because first words are shared with other shards.
    """
    levels = []
    parents = np.zeros(len(counts), np.int64)
    parent_counts = np.ones(1)
    for depth in range(len(ngrams)):
        is_word = ngrams[depth] != NO_WORD
        ngrams = ngrams.compress(is_word, axis=1)
        counts = counts[is_word]
        parents = parents[is_word]
        is_first = change_mask(parents, ngrams[depth])
        words = ngrams[depth][is_first]
        node_parents = parents[is_first]
        nodes = np.cumsum(is_first) - 1
        n_children = np.bincount(node_parents, minlength=len(parent_counts))
        deltas = np.where(change_mask(node_parents), words, np.diff(words, prepend=0))
        node_counts = np.bincount(nodes, counts) if depth else get_word_counts(words)

        level = {
            "pointers": encode(run_offsets(n_children)),
            "words": encode(run_offsets(deltas)),
        }
        level["probability"] = level["backoff"] = np.empty(0, np.uint8)
        if depth > 0:
            level["probability"] = quantise(
                (node_counts - discount) / parent_counts[node_parents]
            )
        if depth > 1:
            levels[-1]["backoff"] = quantise(
                np.where(n_children > 0, discount * n_children / parent_counts, 1)
            )
        levels.append(level)
        parents, parent_counts = nodes, node_counts
    return levels


class _Level(NamedTuple):
    pointers: EliasFano
    words: EliasFano
    probability: np.ndarray
    backoff: np.ndarray

    def children(self, contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Return the child node for each (context, word), or -1 if absent. Adjacent duplicates are searched once."""
        is_first = change_mask(contexts, words)
        contexts = contexts[is_first]
        words = words[is_first]
        is_new_context = change_mask(contexts)
        start = self.pointers[contexts[is_new_context]]
        end = self.pointers[contexts[is_new_context] + 1]
        start, end, base = np.stack([start, end, self.words[start]]).take(
            np.cumsum(is_new_context) - 1, axis=1
        )
        indices, is_exact = self.words.successors(base + words)
        return np.where(
            is_exact & (start < indices) & (indices <= end), indices - 1, -1
        )[np.cumsum(is_first) - 1]


class Trie:
    """Read-only n-gram trie over the levels produced by :func:`build_levels`."""

    def __init__(self, levels: list[dict[str, np.ndarray]]):
        self.levels = [
            _Level(
                EliasFano(level["pointers"]),
                EliasFano(level["words"]),
                level["probability"],
                level["backoff"],
            )
            for level in levels
        ]

    def look_up(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the probability and backoff codes for each n-gram's prefixes: bigram, then trigram, and so on.

        An unseen prefix has probability 0 and backoff weight 1. The full-length n-gram has no backoff.
        """
        codes = np.tile(
            np.uint8([[IMPOSSIBLE], [CERTAIN]]), (len(ngrams) - 1, ngrams.shape[1])
        )[:-1]
        matched = np.arange(ngrams.shape[1])
        nodes = np.zeros(ngrams.shape[1], np.int64)
        for depth, level in enumerate(self.levels):
            nodes = level.children(nodes, ngrams[depth, matched])
            matched = matched[nodes >= 0]
            nodes = nodes[nodes >= 0]
            if depth > 0:
                codes[2 * depth - 2, matched] = level.probability[nodes]
            if 0 < depth < len(ngrams) - 1:
                codes[2 * depth - 1, matched] = level.backoff[nodes]
        return codes
