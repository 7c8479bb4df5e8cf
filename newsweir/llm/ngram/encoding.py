"""Encode texts as blocks of word ids using a distributed vocabulary.

Word ids start at 1 and are assigned by descending count, so a word's count can be derived from its id and a table of
the distinct counts. That table has at most sqrt(2 N) rows for N tokens and is the only data collected to the driver.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsweir.llm.arrays import run_offsets
from newsweir.llm.ngram.parcels import freeing_shuffles, pack_matrix, unpack_matrix
from newsweir.llm.ngram.trie import NO_WORD
from newsweir.llm.rows import with_random_offsets
from newsweir.llm.texts import slice_batches, split_words, sanitise_text
from newsweir.operators.joins import join_lookup
from newsweir.scratch import materialize, materialize_with_metrics, new_folder, tidy

BLOCK_BYTES = 8 << 20

# End-of-document token. Words are never empty, so it cannot collide with one.
_END_TOKEN = ""
_BYTES_PER_RANK = 32


@dataclass(frozen=True)
class WordCounts:
    """Word count histogram: the distinct ``counts`` in descending order and the number of words with each."""

    counts: np.ndarray
    n_words: np.ndarray

    @property
    def first_ids(self) -> np.ndarray:
        return run_offsets(self.n_words)[:-1] + 1

    @property
    def n_distinct(self) -> int:
        return int(self.n_words.sum())

    @property
    def n_tokens(self) -> int:
        return int(self.counts @ self.n_words)

    def of(self, word_ids: np.ndarray) -> np.ndarray:
        """Return the count of each word in the training texts."""
        return np.append(0, self.counts)[
            np.searchsorted(self.first_ids, word_ids, side="right")
        ]


@dataclass(frozen=True)
class Vocabulary:
    """All ``words`` (word, word_id) in the training texts, with their counts."""

    words: DataFrame
    counts: WordCounts


@dataclass(frozen=True)
class EncodedTexts:
    """Encoded corpus with one row per ``block`` of texts: ``doc_ids``, ``trains``, ``n_tokens`` and ``tokens``.

    ``tokens`` holds two packed rows: the block's distinct word ids in ascending order and each token's index into them.
    """

    blocks: DataFrame
    n_blocks: int
    vocabulary: Vocabulary


def encode_texts(
    docs: DataFrame,
    trains: Column | bool = True,
    vocabulary: Vocabulary | None = None,
    block_bytes: int = BLOCK_BYTES,
) -> EncodedTexts:
    """Encode ``docs`` (doc_id, text) with ``vocabulary``, or with one built from the rows where ``trains`` is true.

    Each text is tokenised into ASCII-lowercased words followed by an end token; a null text yields only the end token.
    A text is never split across blocks, regardless of its length. Other columns are ignored.
    """
    spark = docs.sparkSession
    texts = docs.select(
        "doc_id",
        sanitise_text().alias("text"),
        F.coalesce(F.lit(trains), F.lit(False)).alias("trains"),
    )
    words_folder = new_folder(spark, "vocabulary")
    blocks_folder = new_folder(spark, "tokens")
    with freeing_shuffles(spark), tidy():
        local_blocks, n_blocks = materialize_with_metrics(
            _encode_local_blocks(texts, block_bytes), F.count("*")
        )
        vocabulary = vocabulary or _build_vocabulary(local_blocks, words_folder)
        entries = local_blocks.select(
            "block", F.posexplode("words").alias("entry", "word")
        )
        word_ids = materialize(
            entries.join(vocabulary.words, "word").drop("word")
        ).groupBy("block")
        blocks = local_blocks.drop("words", "counts")
        blocks.groupBy("block").cogroup(word_ids).applyInArrow(
            _remap_token_ids, blocks.schema
        ).write.parquet(blocks_folder)
    return EncodedTexts(
        spark.read.schema(blocks.schema).parquet(blocks_folder), n_blocks, vocabulary
    )


def _encode_local_blocks(texts: DataFrame, block_bytes: int) -> DataFrame:
    """Dictionary-encode each block, so that only its distinct ``words`` need to be aggregated and joined."""

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, block_bytes):
            words, n_words = split_words(pc.ascii_lower(batch["text"]))
            encoded = words.dictionary_encode()
            tokens = np.insert(
                encoded.indices.to_numpy(), np.cumsum(n_words), len(encoded.dictionary)
            )
            training_tokens = tokens[
                batch["trains"].to_numpy(zero_copy_only=False).repeat(n_words + 1)
            ]
            columns = {
                "doc_ids": batch["doc_id"],
                "trains": batch["trains"],
                "n_tokens": pa.array(n_words + 1),
                "tokens": pa.array(pack_matrix(tokens[None])),
                "words": pa.concat_arrays(
                    [encoded.dictionary, pa.array([_END_TOKEN], words.type)]
                ),
                "counts": pa.array(
                    np.bincount(training_tokens, minlength=len(encoded.dictionary) + 1)
                ),
            }
            yield pa.record_batch(
                {
                    name: pa.ListArray.from_arrays([0, len(values)], values)
                    for name, values in columns.items()
                }
            )

    schema = (
        f"doc_ids array<{texts.schema['doc_id'].dataType.simpleString()}>, trains array<boolean>, n_tokens array<long>,"
        " tokens array<binary>, words array<string>, counts array<long>"
    )
    return texts.mapInArrow(encode_batches, schema).withColumn(
        "block", F.monotonically_increasing_id()
    )


def _build_vocabulary(local_blocks: DataFrame, folder: str) -> Vocabulary:
    spark = local_blocks.sparkSession
    block_counts = local_blocks.select(
        F.inline(F.arrays_zip("words", "counts"))
    ).filter("counts > 0")
    totals = materialize(
        block_counts.groupBy(F.col("words").alias("word")).agg(
            F.sum("counts").alias("n")
        )
    )
    histogram = totals.groupBy("n").count().toArrow().sort_by([("n", "descending")])
    counts = WordCounts(histogram["n"].to_numpy(), histogram["count"].to_numpy())

    first_ids = spark.createDataFrame(
        pa.table({"n": counts.counts, "first_id": counts.first_ids})
    )
    word_offsets = with_random_offsets(totals, "n", ["word"], F.lit(1))
    word_offsets = join_lookup(
        word_offsets, first_ids, ["n"], max_bytes=_BYTES_PER_RANK * len(histogram)
    )
    words = word_offsets.select(
        "word", (F.col("first_id") + F.col("offset")).alias("word_id")
    )
    words.write.parquet(folder)
    return Vocabulary(spark.read.schema(words.schema).parquet(folder), counts)


def _remap_token_ids(block: pa.Table, known: pa.Table) -> pa.Table:
    local_ids = unpack_matrix(block["tokens"][0].as_py())
    # Allocate one extra entry so that NO_WORD is always present.
    word_ids = np.full(local_ids.max() + 2, NO_WORD)
    word_ids[known["entry"].to_numpy()] = known["word_id"].to_numpy()
    word_ids, inverse = np.unique(word_ids, return_inverse=True)
    tokens = pack_matrix(word_ids[None], ascending=True) + pack_matrix(
        inverse[local_ids]
    )
    return block.set_column(
        block.column_names.index("tokens"), block.field("tokens"), [[tokens]]
    )
