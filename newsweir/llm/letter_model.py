"""Naive Bayes language classifier over the UTF-8 byte trigrams of a text's letters."""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsweir.llm.arrays import run_sums
from newsweir.llm.texts import (
    to_list_array,
    byte_lengths,
    slice_batches,
    utf8_bytes,
    sanitise_text,
)

UNDETERMINED = "und"
MAX_LANGUAGES = 500

_SLOT_BITS = 17
_N_SLOTS = 1 << _SLOT_BITS
_HASH_MULTIPLIER = 0x9E3779B1
# Fraction of any text assumed to be names, code or quotations in other languages.
_FOREIGN_SHARE = 0.05
# Each byte appears in three trigrams, so scale the scores to avoid triple counting.
_TEMPERATURE = 3
_LETTER_BYTE_LOOKUP = np.array(
    [byte if byte >= 128 or chr(byte).isalpha() else 0 for byte in range(256)],
    np.uint32,
)


def language_code(tag: Column) -> Column:
    """Return the lowercase primary language of a tag such as ``de-CH``, or an empty string if there is none."""
    code = F.regexp_extract(F.lower(F.trim(tag)), r"^([a-z]{2,8})(?:[-_]|\z)", 1)
    return F.when(code != UNDETERMINED, code).otherwise("")


def _hash_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash slot of the trigram centred on each letter byte, and the trigram count per text."""
    delimited = pc.binary_replace_slice(pc.utf8_lower(texts), 0, 0, " ")
    codes = np.pad(_LETTER_BYTE_LOOKUP.take(utf8_bytes(delimited)), 1)
    is_letter = codes[1:-1] > 0
    trigrams = (codes[:-2] << 16 | codes[1:-1] << 8 | codes[2:])[is_letter]
    slots = (trigrams * _HASH_MULTIPLIER >> (32 - _SLOT_BITS)).astype(np.intp)
    return slots, run_sums(is_letter, byte_lengths(delimited), np.int64)


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = defaultdict(int)
    for batch in slice_batches(batches):
        for language in batch["language"].unique():
            slots, _ = _hash_trigrams(
                batch["text"].filter(pc.equal(batch["language"], language))
            )
            counts[language.as_py()] += np.bincount(slots, minlength=_N_SLOTS)
    for language, slot_counts in counts.items():
        slots = np.flatnonzero(slot_counts)
        yield pa.record_batch(
            {
                "language": pa.repeat(language, len(slots)),
                "slot": slots,
                "n": slot_counts[slots],
            }
        )


@dataclass(frozen=True)
class LetterModel:
    """Trigram log-likelihood ratios per language and hash slot, relative to a uniform unknown-language baseline."""

    languages: list[str]
    log_ratios: np.ndarray

    @classmethod
    def fit(cls, labelled: DataFrame) -> "LetterModel":
        """Fit on all ``(text, lang)`` rows with a language label. Collects about 0.5 MB per language to the driver."""
        examples = labelled.select(
            sanitise_text().alias("text"),
            language_code(F.col("lang")).alias("language"),
        )
        examples = examples.filter(F.col("language") != "")
        language_rows = examples.select("language").distinct().take(MAX_LANGUAGES + 1)
        if len(language_rows) > MAX_LANGUAGES:
            raise ValueError(
                f"The column lang names more than {MAX_LANGUAGES} languages."
            )
        languages = sorted(row.language for row in language_rows)

        partial_counts = examples.mapInArrow(
            _count_trigrams, "language string, slot long, n long"
        )
        slot_counts = (
            partial_counts.groupBy("language", "slot")
            .agg(F.sum("n").alias("n"))
            .toArrow()
        )
        language_idx = pc.index_in(
            slot_counts["language"], pa.array(languages, slot_counts["language"].type)
        )
        counts = np.zeros((len(languages), _N_SLOTS))
        counts[language_idx.to_numpy(), slot_counts["slot"].to_numpy()] = slot_counts[
            "n"
        ].to_numpy()
        probs = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
        return cls(
            languages,
            np.log((1 - _FOREIGN_SHARE) * probs * _N_SLOTS + _FOREIGN_SHARE).astype(
                np.float32
            ),
        )

    @property
    def classes(self) -> list[str]:
        """The class labels: ``und`` followed by the known languages."""
        return [UNDETERMINED, *self.languages]

    def log_likelihoods(self, texts: pa.Array) -> pa.Array:
        """Return each text's log-likelihoods for ``classes``, up to a constant, or null if it has no letters."""
        slots, n_trigrams = _hash_trigrams(texts)
        scores = [
            np.zeros(len(texts)),
            *(run_sums(row.take(slots), n_trigrams) for row in self.log_ratios),
        ]
        return pc.if_else(
            n_trigrams > 0, to_list_array(np.stack(scores, axis=1) / _TEMPERATURE), None
        )
