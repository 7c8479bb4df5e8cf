"""An interpolated n-gram model with absolute discounting and Kneser-Ney continuation counts for unigrams.

    P(word | context) = probability(context word) + backoff(context) * P(word | shorter context)

N-grams are not pruned, so the model grows with the training data. It is sharded by the first two words of each
n-gram, which spreads even the most frequent word across all shards. No task memory-maps more than one shard: a block of
texts sends its distinct n-grams to the shards and receives a few bytes for each.

With millions of shards, a block would have barely one n-gram per shard. Shards are then grouped into districts of about
sqrt(n_shards) each. A block sends one message per district to a relay, which merges messages from many blocks and sends
one per shard. This costs a second shuffle, but keeps messages large enough to compress and does not affect scores.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from newsweir.functions.aggregates import total
from newsweir.llm.ngram.encoding import EncodedTexts, Vocabulary, WordCounts
from newsweir.llm.ngram.parcels import freeing_shuffles
from newsweir.llm.ngram.shards import MESSAGE_SCHEMA, Shards
from newsweir.llm.ngram.trie import mmap_arrays, save_arrays
from newsweir.scratch import materialize, materialize_with_metrics, new_folder

ORDER = 3
DISCOUNT = 0.9
TOKENS_PER_SHARD = 1 << 20
MAX_DIRECT_SHARDS = 1 << 13

_LOOKUPS_PER_TASK = 1 << 21
_MESSAGE_SPARK_SCHEMA = from_arrow_schema(MESSAGE_SCHEMA)
_VOCABULARY_TABLE = "vocabulary"
_SETTINGS_FILE = "settings.arrow"
_SETTINGS = ("order", "discount", "n_shards", "district_size")

MessageHandler = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def _dispatch_messages(
    messages: DataFrame, handler: MessageHandler, *extra_keys: str
) -> DataFrame:
    """Group messages by part, shard and ``extra_keys``, stream each group through ``handler`` and return its output."""

    def handle_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from handler(batches)

    return messages.groupBy("part", "shard", *extra_keys).applyInArrow(
        handle_group, _MESSAGE_SPARK_SCHEMA
    )


def _salted(messages: DataFrame, n_senders: int) -> DataFrame:
    """Add a ``salt`` column that spreads each destination's messages across tasks in proportion to their size."""
    n_tasks = F.ceil(F.col("size") * n_senders / _LOOKUPS_PER_TASK)
    return messages.withColumn("salt", F.pmod(F.xxhash64("block"), n_tasks))


def _route_to_shards(messages: DataFrame, n_senders: int, shards: Shards) -> DataFrame:
    """Convert per-district messages into per-shard messages."""
    return (
        messages
        if shards.district_size == 1
        else _dispatch_messages(_salted(messages, n_senders), shards.pass_on, "salt")
    )


def _serve_lookups(requests: DataFrame, n_blocks: int, shards: Shards) -> DataFrame:
    """Return one response per request. Any task can memory-map a shard, so hot shards are served by multiple tasks."""
    if shards.district_size == 1:
        return _dispatch_messages(_salted(requests, n_blocks), shards.answer, "salt")
    # Each relay receives about as much data as one block sends.
    relays_per_district = math.ceil(n_blocks * shards.district_size / shards.n_shards)
    responses = _dispatch_messages(
        _salted(_route_to_shards(requests, n_blocks, shards), relays_per_district),
        shards.answer,
        "salt",
    )
    responses = responses.withColumn(
        "district", F.floor(F.col("shard") / shards.district_size)
    )
    requests_by_relay = _salted(requests, n_blocks).groupBy("part", "shard", "salt")
    cogrouped = requests_by_relay.cogroup(
        responses.groupBy("part", "district", "block")
    )
    return cogrouped.applyInArrow(
        lambda relay_requests, shard_responses: shards.pass_back(
            relay_requests, shard_responses
        ),
        _MESSAGE_SPARK_SCHEMA,
    )


@dataclass(frozen=True)
class NgramModel:
    """A fitted n-gram model, consisting of a vocabulary and shard files."""

    vocabulary: Vocabulary
    shards: Shards

    @classmethod
    def fit(
        cls,
        texts: EncodedTexts,
        order: int = ORDER,
        discount: float = DISCOUNT,
        tokens_per_shard: int = TOKENS_PER_SHARD,
        folder: str | None = None,
        shards_without_relays: int = MAX_DIRECT_SHARDS,
    ) -> "NgramModel":
        """Count training n-grams and write the shards, by default to a scratch folder. Sharding does not affect scores.

        If ``folder`` is given, the model can be reopened with :meth:`load`. Fails if it already contains a model.
        """
        if order < 2 or not 0 < discount < 1:
            raise ValueError(
                "The order must be at least 2, and the discount between 0 and 1."
            )
        spark = texts.blocks.sparkSession
        counts = texts.vocabulary.counts
        n_shards = max(math.ceil(counts.n_tokens / tokens_per_shard), 1)
        district_size = 1 if n_shards <= shards_without_relays else math.isqrt(n_shards)
        shards = Shards(
            folder or new_folder(spark, "ngrams"),
            order,
            discount,
            n_shards,
            district_size,
            counts,
        )
        if folder:
            texts.vocabulary.words.write.parquet(f"{folder}/{_VOCABULARY_TABLE}")

        def dispatch_to_all_shards(
            messages: DataFrame, part: str, handler: MessageHandler
        ) -> DataFrame:
            """Dispatch the messages plus an empty one per shard, so that every shard writes its file."""
            placeholders = spark.range(n_shards).select(
                F.lit(part).alias("part"), F.col("id").alias("shard")
            )
            return _dispatch_messages(
                messages.unionByName(placeholders, allowMissingColumns=True), handler
            )

        with freeing_shuffles(spark):
            ngram_counts = _route_to_shards(
                texts.blocks.mapInArrow(shards.count_grams, _MESSAGE_SPARK_SCHEMA),
                texts.n_blocks,
                shards,
            )
            bigram_count = F.when(F.col("part") == "pairs", F.col("size"))
            shard_stats, n_pairs = materialize_with_metrics(
                dispatch_to_all_shards(ngram_counts, "grams", shards.write_trie),
                total(bigram_count),
            )
            continuation_counts = _route_to_shards(
                shard_stats.where(F.col("part") == "words"), n_shards, shards
            )
            dispatch_to_all_shards(
                continuation_counts,
                "words",
                partial(shards.write_words, n_pairs=n_pairs),
            ).count()
        if folder:
            # Write the settings last, so that a partially written model cannot be loaded.
            settings = {name: np.array([getattr(shards, name)]) for name in _SETTINGS}
            save_arrays(f"{folder}/{_SETTINGS_FILE}", [settings | vars(counts)])
        return cls(texts.vocabulary, shards)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "NgramModel":
        """Load the model saved in ``folder``. The scratch tables of the training run are not required."""
        (saved,) = mmap_arrays(f"{folder}/{_SETTINGS_FILE}")
        counts = WordCounts(saved["counts"], saved["n_words"])
        shards = Shards(
            folder, counts=counts, **{name: saved[name].item() for name in _SETTINGS}
        )
        return cls(
            Vocabulary(spark.read.parquet(f"{folder}/{_VOCABULARY_TABLE}"), counts),
            shards,
        )

    def score(self, texts: EncodedTexts) -> DataFrame:
        """Return ``doc_id``, ``trains``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for each text.

        ``score`` is the log10 probability of the text including its end token, and ``base_score`` is the same under a
        unigram model with additive smoothing. A null or empty text consists of the end token only. Ids may be null or
        duplicated: each row is counted and scored independently. A model fitted on no texts contains only the unknown
        word and scores every text 0. Empty input returns no rows.
        """
        if texts.vocabulary is not self.vocabulary:
            raise ValueError("Encode the texts by the model's own vocabulary.")
        shards = self.shards
        with freeing_shuffles(texts.blocks.sparkSession):
            responses = materialize(
                _serve_lookups(
                    texts.blocks.mapInArrow(shards.ask, _MESSAGE_SPARK_SCHEMA),
                    texts.n_blocks,
                    shards,
                )
            )
        schema = (
            f"doc_id {texts.blocks.schema['doc_ids'].dataType.elementType.simpleString()}, trains boolean,"
            " n_tokens long, n_known long, base_score double, score double"
        )
        cogrouped = texts.blocks.groupBy("block").cogroup(responses.groupBy("block"))
        return cogrouped.applyInArrow(
            lambda block, block_responses: shards.score_block(block, block_responses),
            schema,
        )
