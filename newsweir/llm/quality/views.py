"""Feature extraction for the content and metadata views, which use disjoint input columns."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pandas.util import hash_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsweir.llm.arrays import change_mask, run_ids
from newsweir.llm.corpus import extract_host, extract_page_attributes
from newsweir.llm.texts import (
    to_list_array,
    byte_lengths,
    map_texts,
    split_words,
    utf8_bytes,
)

_WORD_SLOTS = 64
_ORIGIN_SLOTS = 32
_MAX_WORD_LENGTH = 15

# ASCII character classes. Two extra classes cover the remaining ASCII symbols and non-ASCII bytes.
_BYTE_CLASSES = (
    b"abcdefghijklmnopqrstuvwxyz",
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b" \t",
    b"\r\n",
    b".,;:",
    b"!?",
)
_BYTE_CLASS_LOOKUP = np.array(
    [
        next(
            (i for i, chars in enumerate(_BYTE_CLASSES) if byte in chars),
            len(_BYTE_CLASSES) + byte // 128,
        )
        for byte in range(256)
    ]
)


def extract_view_features(docs: DataFrame, pages: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the ``content`` and ``metadata`` feature arrays for each row of ``docs``."""
    content = map_texts(
        docs.select("doc_id", "source", "lang", "text"),
        content_features,
        "content",
        "array<float>",
    )
    markup = _markup_features()
    page_attributes = extract_page_attributes(
        pages, url=F.col("url"), markup=F.array(markup)
    )
    origin_tokens = F.concat(
        F.array("source", "lang"), F.split(extract_host(F.col("url")), r"[.-]")
    )
    buckets = F.transform(
        origin_tokens, lambda token: F.pmod(F.hash(token), _ORIGIN_SLOTS)
    )
    multi_hot = [
        F.array_contains("slots", bucket).cast("double")
        for bucket in range(_ORIGIN_SLOTS)
    ]
    metadata = F.concat(
        F.coalesce("markup", F.lit([0.0] * len(markup))), F.array(multi_hot)
    ).cast("array<float>")
    joined = content.join(page_attributes, "doc_id", "left").withColumn(
        "slots", buckets
    )
    return joined.select("doc_id", "content", metadata.alias("metadata"))


def _markup_features() -> list[Column]:
    """Build feature columns from a page's title, HTML tags and URL. All are 0 for a document without a page."""
    html, url = F.col("html"), F.col("url")
    title = F.regexp_extract(html, r"(?i)<title\b[^<>]*>([^<]*)", 1)
    title_words = F.split(F.trim(title), r"\s+")

    def density(text: Column, pattern: str) -> Column:
        return F.sqrt(
            F.try_divide(F.regexp_count(text, F.lit(pattern)), F.length(text))
        )

    features = [
        F.lit(1.0),
        *[F.log1p(F.length(text)) for text in (title, html, url)],
        *[
            density(title, pattern)
            for pattern in (r"\p{Lu}", r"\s", r"[.,]", r"[^\p{L}\p{N}\s.,]")
        ],
        1 - F.size(F.array_distinct(title_words)) / F.size(title_words),
        *[
            density(html, pattern)
            for pattern in (r"<[pP]\b", r"<[aA]\b", r"<(?i:script)\b", r"&#?\w+;")
        ],
        *[density(url, pattern) for pattern in ("/", "-", "[?&]", "[0-9]")],
    ]
    return [F.coalesce(feature, F.lit(0.0)) for feature in features]


def content_features(texts: pa.Array) -> pa.Array:
    """Compute each text's length, repetition rates, and histograms of byte classes, word lengths and hashed words."""
    n_texts, n_bytes = len(texts), byte_lengths(texts)
    words, n_words = split_words(pc.utf8_lower(texts))
    encoded = words.dictionary_encode()
    word_ids = encoded.indices.to_numpy()
    word_text_ids = run_ids(n_words)
    buckets = (
        hash_array(encoded.dictionary.to_numpy(zero_copy_only=False), categorize=False)
        % _WORD_SLOTS
    )

    def sqrt_histogram(
        text_ids: np.ndarray, bins: np.ndarray, n_bins: int
    ) -> np.ndarray:
        counts = np.bincount(
            text_ids * n_bins + bins, minlength=n_texts * n_bins
        ).reshape(n_texts, n_bins)
        return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))

    def sqrt_duplicate_rate(text_ids: np.ndarray, values: np.ndarray) -> np.ndarray:
        return sqrt_histogram(
            text_ids, change_mask(np.sort(text_ids << 32 | values)), 2
        )[:, 0]

    lines = pc.split_pattern(texts, "\n")
    line_text_ids = pc.list_parent_indices(lines).to_numpy()
    columns = [
        np.log1p(n_words),
        sqrt_duplicate_rate(word_text_ids, word_ids),
        sqrt_duplicate_rate(
            line_text_ids, lines.flatten().dictionary_encode().indices.to_numpy()
        ),
        sqrt_histogram(word_text_ids, change_mask(word_text_ids, word_ids), 2)[:, 0],
        sqrt_histogram(
            run_ids(n_bytes),
            _BYTE_CLASS_LOOKUP.take(utf8_bytes(texts)),
            len(_BYTE_CLASSES) + 2,
        ),
        sqrt_histogram(
            word_text_ids,
            np.minimum(pc.utf8_length(words).to_numpy(), _MAX_WORD_LENGTH) - 1,
            _MAX_WORD_LENGTH,
        ),
        sqrt_histogram(word_text_ids, buckets.astype(np.int64)[word_ids], _WORD_SLOTS),
    ]
    return to_list_array(np.column_stack(columns).astype(np.float32))
