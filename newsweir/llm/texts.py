"""Text sanitisation, word splitting and memory-bounded batch processing."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

from newsweir.llm.arrays import chunk_slices, run_sums

WHITESPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Processing a slice takes tens of bytes of memory per byte of text.
SLICE_BYTES = 1 << 20


def sanitise_text(column: str = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with replacement characters."""
    return F.coalesce(F.make_valid_utf8(column), F.lit(""))


def word_count(text: Column) -> Column:
    """Count the words in ``text``."""
    return F.regexp_count(text, F.lit(WORD_PATTERN)).cast("long")


def byte_lengths(texts: pa.Array) -> np.ndarray:
    """Return the UTF-8 byte length of each text."""
    return pc.binary_length(texts).to_numpy().astype(np.int64)


def utf8_bytes(texts: pa.Array) -> np.ndarray:
    """Return the concatenated bytes of all texts."""
    binary = texts.cast(pa.large_binary())
    _, offsets_buffer, data = binary.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)
    return np.frombuffer(data or b"", np.uint8)[
        offsets[binary.offset] : offsets[binary.offset + len(binary)]
    ]


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of all words in order, and the word count of each text."""
    parts = pc.ascii_split_whitespace(texts)
    words = parts.flatten()
    is_non_empty = byte_lengths(words) > 0
    return words.filter(is_non_empty), run_sums(
        is_non_empty, parts.value_lengths().to_numpy(), np.int64
    )


def slice_batches(
    batches: Iterable[pa.RecordBatch], n_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Slice batches to at most ``n_bytes`` of ``text``, not counting each slice's last row. Texts are never split."""
    for batch in batches:
        for row_slice in chunk_slices(byte_lengths(batch["text"]), n_bytes):
            yield batch[row_slice]


def to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )


def map_texts(
    df: DataFrame, func: Callable[[pa.Array], pa.Array], output_col: str, data_type: str
) -> DataFrame:
    """Replace the ``text`` column with ``output_col``, computed by applying ``func`` to each slice of texts."""

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            yield batch.drop_columns("text").append_column(
                output_col, func(batch["text"])
            )

    schema = StructType(
        [*df.drop("text").schema, StructField(output_col, DataType.fromDDL(data_type))]
    )
    return df.withColumn("text", sanitise_text()).mapInArrow(map_batches, schema)
