"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

import os
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from newsweir.llm.arrays import run_offsets, run_ids, concat_ranges, run_sums
from newsweir.llm.texts import WHITESPACE, slice_batches, split_words, sanitise_text

TOKEN_TYPE = np.dtype("<u4")

_SLICE_BYTES = 4 << 20
_WORD_CACHE_SIZE = 1_000_000
_WORDS_PER_CALL = 2_000
_PROBE_WORDS = (
    "It's",
    "a",
    "the",
    "unheardofword",
    "déjà-vu,",
    "12",
    "3.5%",
    "(世界)",
    "end.",
)


def resolve_tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory`` (default: the ``TOKENIZER_DIR`` environment variable)."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise RuntimeError(f"Set TOKENIZER_DIR to the folder that holds {filename}.")
    return os.path.join(directory, filename)


class Encoder:
    """Tokenizer wrapper that enables fast paths only if they reproduce the tokenizer's ids on probe texts.

    ``by_word``: if the tokenizer discards whitespace, each distinct word is encoded once and cached.
    ``skips_preparing``: if preprocessing also leaves ``[a-z]+`` words unchanged, they are passed directly to the model.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        words = [
            "",
            *_PROBE_WORDS,
            *map(str, self._tokenizer.get_added_tokens_decoder().values()),
            "",
        ]
        probes = pa.array(
            [(space * n).join(words) for space in WHITESPACE for n in (1, 2)]
        )
        for fast_path_flags in ((True, True), (True, False), (False, False)):
            self.by_word, self.skips_preparing = fast_path_flags
            self._forget()
            if all(
                map(np.array_equal, self.encode(probes), self._encode_whole(probes))
            ):
                break

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and the token count of each text."""
        return self._encode_words(texts) if self.by_word else self._encode_whole(texts)

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids = [
            self._tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts.to_pylist()
        ]
        return np.fromiter(chain.from_iterable(ids), TOKEN_TYPE), np.fromiter(
            map(len, ids), np.int64
        )

    def _encode_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if len(self._words) > _WORD_CACHE_SIZE:
            self._forget()
        words, n_words = split_words(texts)
        n_cached = len(self._words)
        dict_encoded = pa.concat_arrays(
            [self._words, words.cast(self._words.type)]
        ).dictionary_encode()
        self._words = dict_encoded.dictionary
        self._learn(self._words[n_cached:])
        indices = dict_encoded.indices.to_numpy()[n_cached:]
        n_ids = self._n_ids[indices]
        return self._ids[
            concat_ranges(run_offsets(self._n_ids)[indices], n_ids)
        ], run_sums(n_ids, n_words, np.int64)

    def _learn(self, words: pa.Array) -> None:
        is_plain = (
            pc.match_substring_regex(words, "^[a-z]+$").to_numpy(zero_copy_only=False)
            & self.skips_preparing
        )
        tokenize = self._tokenizer.model.tokenize
        plain_ids = [
            [token.id for token in tokenize(word)]
            for word in words.filter(is_plain).to_pylist()
        ]
        ids = [np.fromiter(chain.from_iterable(plain_ids), TOKEN_TYPE)]
        word_indices = [
            np.flatnonzero(is_plain).repeat(np.fromiter(map(len, plain_ids), np.int64))
        ]
        remaining_indices = np.flatnonzero(~is_plain)
        for start in range(0, len(remaining_indices), _WORDS_PER_CALL):
            batch = remaining_indices[start : start + _WORDS_PER_CALL]
            encoding = self._tokenizer.encode(
                words.take(batch).tolist(),
                is_pretokenized=True,
                add_special_tokens=False,
            )
            ids.append(np.array(encoding.ids, TOKEN_TYPE))
            word_indices.append(batch[encoding.word_ids])
        ids = np.concatenate(ids)
        word_indices = np.concatenate(word_indices)
        self._ids = np.append(self._ids, ids[np.argsort(word_indices, kind="stable")])
        self._n_ids = np.append(
            self._n_ids, np.bincount(word_indices, minlength=len(words))
        )

    def _forget(self) -> None:
        self._words = pa.array([], pa.large_string())
        self._ids, self._n_ids = np.empty(0, TOKEN_TYPE), np.empty(0, np.int64)


def tokenize_pieces(
    docs: DataFrame, tokenizer_path: str, eos_id: int, max_length: int
) -> DataFrame:
    """Tokenize ``docs`` (doc_id, text) into ``(doc_id, piece, start, length, ids)``; ``ids`` are little-endian uint32.

    ``eos_id`` is appended to every document, so a null or empty text yields one token. Only documents longer than
    ``max_length`` tokens are split, into full-length pieces and a remainder. Each row is a separate document, even if
    its id is null or duplicated. Other columns are ignored, and empty input produces empty output. The tokenizer file
    is read on the driver and shipped to the executors with the job.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in slice_batches(batches, _SLICE_BYTES):
            encoder = encoder or Encoder(tokenizer_json)
            ids, n_ids = encoder.encode(batch["text"])
            ids = np.insert(ids, np.cumsum(n_ids), eos_id)
            n_ids = n_ids + 1
            n_pieces = -(-n_ids // max_length)
            row_indices = run_ids(n_pieces)
            piece_indices = concat_ranges(0, n_pieces)
            lengths = np.minimum(
                n_ids[row_indices] - piece_indices * max_length, max_length
            )
            buffers = [
                None,
                pa.py_buffer(run_offsets(lengths) * TOKEN_TYPE.itemsize),
                pa.py_buffer(ids),
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_indices),
                    "piece": piece_indices.astype(np.int32),
                    "start": piece_indices * max_length,
                    "length": lengths,
                    "ids": pc.cast(
                        pa.Array.from_buffers(
                            pa.large_binary(), len(row_indices), buffers
                        ),
                        pa.binary(),
                    ),
                }
            )

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, piece int, start long, length long, ids binary"
    return docs.select("doc_id", sanitise_text().alias("text")).mapInArrow(
        tokenize_batches, schema
    )
