"""Executor-side logic of the n-gram model: message passing between blocks and shards, and shard file I/O."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from newsweir.llm.arrays import change_mask, chunk_slices, run_sums
from newsweir.llm.ngram.encoding import WordCounts
from newsweir.llm.ngram.parcels import (
    group_indices_by_shard,
    count_columns,
    distinct_columns,
    pack_matrix,
    sum_columns,
    unpack_matrix,
)
from newsweir.llm.ngram.trie import (
    NO_WORD,
    PROBABILITY_CODEBOOK,
    Trie,
    build_levels,
    mmap_arrays,
    quantise,
    save_arrays,
)

# Additive smoothing constant for the baseline. Applies to every word, including the unknown word.
BASE_PSEUDO_COUNT = 0.1

# Messages go to or from the "grams" or "words" part of a shard or district. "block" identifies the original sender.
_ROUTING_FIELDS = {"part": pa.string(), "shard": pa.int64(), "block": pa.int64()}
MESSAGE_SCHEMA = pa.schema(
    _ROUTING_FIELDS | {"size": pa.int64(), "numbers": pa.list_(pa.binary())}
)

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_REQUEST_MERGE_SIZE = 1 << 19
_LOOKUP_BATCH_SIZE = 1 << 15
_MAX_UNMERGED_NGRAMS = 1 << 20


def _to_message_batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(MESSAGE_SCHEMA)))


def _unpack_messages(messages: pa.RecordBatch | pa.Table) -> np.ndarray:
    return np.hstack(
        [unpack_matrix(payload.as_py()) for payload in messages["numbers"]]
    )


def _build_responses(
    requests: pa.RecordBatch | pa.Table, results: np.ndarray
) -> pa.RecordBatch:
    """Split lookup results into one response per request. Responses omit the keys and preserve request order."""
    addresses = zip(*(requests[name].to_pylist() for name in _ROUTING_FIELDS))
    chunks = np.hsplit(results, np.cumsum(requests["size"].to_numpy()))
    return _to_message_batch(
        [
            (*address, chunk.shape[1], pack_matrix(chunk))
            for address, chunk in zip(addresses, chunks)
        ]
    )


class _Block(NamedTuple):
    """One block of encoded texts."""

    number: int
    doc_ids: pa.Array
    trains: np.ndarray
    n_tokens: np.ndarray
    word_ids: np.ndarray
    places: np.ndarray

    @classmethod
    def each(cls, batches: Iterator[pa.RecordBatch]) -> Iterator["_Block"]:
        for row in (row for batch in batches for row in batch.to_struct_array()):
            is_training, n_tokens = (
                row[name].values.to_numpy(zero_copy_only=False)
                for name in ("trains", "n_tokens")
            )
            word_ids, token_indices = (
                unpack_matrix([packed_row])[0] for packed_row in row["tokens"].as_py()
            )
            yield cls(
                row["block"].as_py(),
                row["doc_ids"].values,
                is_training,
                n_tokens,
                word_ids,
                token_indices,
            )

    def grams(self, order: int) -> np.ndarray:
        """Return the n-gram with each token as its second word, as ``word_ids`` indices, which sort faster than ids.

        Each text is preceded by an end token, and n-grams are padded with ``NO_WORD`` past the text's own end token.
        """
        ngrams = np.stack([np.roll(self.places, 1 - i) for i in range(order)])
        for i in range(2, order):
            ngrams[i:, (np.cumsum(self.n_tokens) + 1 - i) % len(self.places)] = (
                self.word_ids.searchsorted(NO_WORD)
            )
        return ngrams


@dataclass(frozen=True)
class Shards:
    """The model files in ``folder``. Each shard has an n-gram trie and a unigram table of every ``n_shards``-th word.

    Messages are addressed to districts (groups of ``district_size`` shards). Relays forward them unless that size is 1.
    """

    folder: str
    order: int
    discount: float
    n_shards: int
    district_size: int
    counts: WordCounts

    def _path(self, part: str, shard: int) -> str:
        return f"{self.folder}/{part}/{shard}.arrow"

    def _homes(
        self, part: str, keys: np.ndarray, at_relay: bool
    ) -> dict[int, np.ndarray]:
        """Partition the column indices of ``keys`` by district, or by shard if ``at_relay`` is set."""
        group_size = 1 if at_relay else self.district_size
        if part == "words":
            return group_indices_by_shard(keys[0] % self.n_shards // group_size)
        first, second = keys[:2].view(np.uint64)
        return group_indices_by_shard(
            ((first * _HASH_MULTIPLIER ^ second) * _HASH_MULTIPLIER >> 32)
            % self.n_shards
            // group_size
        )

    def _addressed(
        self, part: str, sender_id: int, keys: np.ndarray, at_relay: bool = False
    ) -> pa.RecordBatch:
        routes = self._homes(part, keys, at_relay).items()
        return _to_message_batch(
            [
                (
                    part,
                    shard,
                    sender_id,
                    len(indices),
                    pack_matrix(keys.take(indices, axis=1), True),
                )
                for shard, indices in routes
            ]
        )

    def _gathered(
        self, part: str, keys: np.ndarray, responses: pa.Table, at_relay: bool = False
    ) -> np.ndarray:
        """Gather the quantised codes from all responses for ``keys`` and restore the original key order."""
        received = _unpack_messages(
            responses.filter(pc.equal(responses["part"], part)).sort_by("shard")
        )
        reordered = np.empty(received.shape, np.uint8)
        reordered[
            :, np.concatenate(list(self._homes(part, keys, at_relay).values()))
        ] = received
        return reordered

    def pass_on(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Merge a relay's messages (one district and ``salt``) and forward a single message per shard."""
        messages = pa.Table.from_batches(batches)
        part = messages["part"][0].as_py()
        relay_id = messages["salt"][0].as_py()
        merged = sum_columns(
            _unpack_messages(messages), self.order if part == "grams" else 1
        )
        yield self._addressed(part, relay_id, merged, at_relay=True)

    def pass_back(self, requests: pa.Table, responses: pa.Table) -> pa.Table:
        """Build a response to each request that a relay merged, using the shards' responses to that relay."""
        keys, inverse = distinct_columns(_unpack_messages(requests))
        results = self._gathered(
            requests["part"][0].as_py(), keys, responses, at_relay=True
        )
        return pa.Table.from_batches(
            [_build_responses(requests, results.take(inverse, axis=1))]
        )

    def count_grams(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Send the distinct n-grams of each block's training texts to their shards, with their counts."""
        for block in _Block.each(batches):
            ngrams, counts = count_columns(
                block.grams(self.order).compress(
                    block.trains.repeat(block.n_tokens), axis=1
                )
            )
            yield self._addressed(
                "grams", block.number, np.vstack([block.word_ids[ngrams], counts])
            )

    def write_trie(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Write a shard's trie and send its counts of distinct successors and predecessors to each word's shard.

        Also emits a "pairs" message with no payload, whose size is the shard's number of distinct bigrams.
        """

        def drain_and_merge(buffer: list[np.ndarray]) -> np.ndarray:
            ngram_counts = np.hstack(buffer)
            buffer.clear()
            return sum_columns(ngram_counts, self.order)

        buffer = [np.empty((self.order + 1, 0), np.int64)]
        remaining_capacity = _MAX_UNMERGED_NGRAMS
        for batch in batches:
            shard = batch["shard"][0].as_py()
            for payload in batch["numbers"].drop_null():
                buffer.append(unpack_matrix(payload.as_py()))
                remaining_capacity -= buffer[-1].shape[1]
                if remaining_capacity < 0:
                    buffer.append(drain_and_merge(buffer))
                    remaining_capacity = max(_MAX_UNMERGED_NGRAMS, buffer[0].shape[1])
        ngram_counts = drain_and_merge(buffer)
        save_arrays(
            self._path("grams", shard),
            build_levels(
                ngram_counts[:-1], ngram_counts[-1], self.counts.of, self.discount
            ),
        )

        bigrams = ngram_counts[:2, change_mask(*ngram_counts[:2])]
        words, inverse = np.unique(bigrams, return_inverse=True)
        continuation_counts = np.vstack(
            [
                words,
                *(
                    np.bincount(row, minlength=len(words))
                    for row in inverse.reshape(bigrams.shape)
                ),
            ]
        )
        yield self._addressed("words", shard, continuation_counts)
        yield _to_message_batch([("pairs", shard, shard, bigrams.shape[1], None)])

    def write_words(
        self, batches: Iterator[pa.RecordBatch], n_pairs: int
    ) -> Iterator[pa.RecordBatch]:
        """Write a shard's unigram table. The unknown word is treated as having one predecessor."""
        continuation_counts = np.zeros(
            (2, self.counts.n_distinct // self.n_shards + 1), np.int64
        )
        for batch in batches:
            shard = batch["shard"][0].as_py()
            for payload in batch["numbers"].drop_null():
                words, *partial_counts = unpack_matrix(payload.as_py())
                continuation_counts[:, words // self.n_shards] += partial_counts
        n_following, n_preceding = continuation_counts
        counts = np.maximum(
            self.counts.of(shard + self.n_shards * np.arange(len(n_following))), 1
        )
        table = {
            "probability": quantise(np.maximum(n_preceding, 1) / (n_pairs + 1)),
            "backoff": quantise(
                np.where(n_following > 0, self.discount * n_following / counts, 1)
            ),
        }
        save_arrays(self._path("words", shard), [table])
        yield _to_message_batch([])

    def ask(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Emit lookup requests for the distinct words and n-grams of each block."""
        for block in _Block.each(batches):
            ngrams, _ = count_columns(block.grams(self.order))
            yield self._addressed("words", block.number, block.word_ids[None])
            yield self._addressed("grams", block.number, block.word_ids[ngrams])

    def _open(self, part: str, shard: int) -> Callable[[np.ndarray], np.ndarray]:
        """Memory-map a shard file and return a function that looks up quantised codes by key."""
        arrays = mmap_arrays(self._path(part, shard))
        if part == "grams":
            return Trie(arrays).look_up
        return lambda words: np.stack(
            [codes[words[0] // self.n_shards] for codes in arrays[0].values()]
        )

    def answer(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Serve requests for one part of a shard. Keys are deduplicated across requests and looked up in sort order."""
        for batch in batches:
            part = batch["part"][0].as_py()
            shard = batch["shard"][0].as_py()
            look_up, sizes = self._open(part, shard), batch["size"].to_numpy()
            for chunk in chunk_slices(sizes, _REQUEST_MERGE_SIZE):
                keys, inverse = distinct_columns(_unpack_messages(batch[chunk]))
                key_batches = np.hsplit(
                    keys, range(_LOOKUP_BATCH_SIZE, keys.shape[1], _LOOKUP_BATCH_SIZE)
                )
                yield _build_responses(
                    batch[chunk],
                    np.hstack([look_up(key_batch) for key_batch in key_batches]).take(
                        inverse, axis=1
                    ),
                )

    def score_block(self, blocks: pa.Table, responses: pa.Table) -> pa.Table:
        """Score the texts of one block using all of its lookup responses."""
        (block,), codes = _Block.each(blocks.to_batches()), []
        ngrams, ngram_indices = distinct_columns(block.grams(self.order))
        lookups = {
            "words": (block.word_ids[None], block.places),
            "grams": (block.word_ids[ngrams], ngram_indices),
        }
        for part, (keys, indices) in lookups.items():
            codes += list(self._gathered(part, keys, responses).take(indices, axis=1))

        # The codes alternate between probability and backoff, starting with unigrams. Codes for bigrams and longer
        # n-grams are aligned with the n-gram's second word.
        probabilities = PROBABILITY_CODEBOOK[codes[0]]
        for length in range(2, self.order + 1):
            backoff = np.roll(codes[2 * length - 3], max(length - 2, 1))
            probabilities = (
                PROBABILITY_CODEBOOK[np.roll(codes[2 * length - 2], length - 2)]
                + PROBABILITY_CODEBOOK[backoff] * probabilities
            )

        counts = self.counts.of(block.word_ids)
        base_probabilities = (counts + BASE_PSEUDO_COUNT) / (
            self.counts.n_tokens + BASE_PSEUDO_COUNT * (self.counts.n_distinct + 1)
        )
        return pa.table(
            {
                "doc_id": block.doc_ids,
                "trains": block.trains,
                "n_tokens": block.n_tokens,
                "n_known": run_sums(
                    (counts > 0)[block.places], block.n_tokens, np.int64
                ),
                "base_score": run_sums(
                    np.log10(base_probabilities)[block.places], block.n_tokens
                ),
                "score": run_sums(np.log10(probabilities), block.n_tokens),
            }
        )
