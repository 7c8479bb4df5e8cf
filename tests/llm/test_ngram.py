"""Test Elias-Fano encoding against NumPy arrays and the sharded n-gram model against an in-memory reference."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from newsweir.llm.ngram.elias_fano import EliasFano, encode
from newsweir.llm.ngram.encoding import encode_texts
from newsweir.llm.ngram.model import DISCOUNT, NgramModel
from newsweir.llm.ngram.parcels import distinct_columns, pack_matrix, unpack_matrix
from newsweir.llm.ngram.shards import Shards
from newsweir.llm.ngram.trie import (
    PROBABILITY_CODEBOOK,
    mmap_arrays,
    quantise,
    save_arrays,
)
from newsweir.scratch import tidy
from tests.llm.building import (
    EDGE_CASE_ROWS,
    ascii_lower,
    documents,
    generate_text,
    with_clashing_columns,
    split_words,
)

END_TOKEN = ""
ROWS = [
    *EDGE_CASE_ROWS,
    *[(n, generate_text(n, 10 * n)) for n in range(1, 40)],
    (41, "la " * 3000),
    (42, "la la"),
]

deterministic_settings = settings(deadline=None, derandomize=True, database=None)
numbers = st.lists(st.integers(0, 40) | st.integers(0, 2**50), max_size=200)


def tokenize(text):
    return [*split_words(ascii_lower(text)), END_TOKEN]


class ReferenceNgramModel:
    def __init__(
        self,
        texts,
        order,
        stored=lambda prob: PROBABILITY_CODEBOOK[quantise(np.float64(prob))],
    ):
        self.order, self.stored = order, stored
        sequences = [[END_TOKEN, *tokenize(text)] for text in texts]
        self.counts = Counter(
            tuple(tokens[end - n : end])
            for tokens in sequences
            for end in range(2, len(tokens) + 1)
            for n in range(1, min(order, end) + 1)
        )
        self.n_following = Counter(ngram[:-1] for ngram in self.counts)
        self.n_preceding = Counter(ngram[1] for ngram in self.counts if len(ngram) == 2)

    def chance(self, context, word):
        if not context:
            return self.stored(
                max(self.n_preceding[word], 1) / (self.n_preceding.total() + 1)
            )
        lower_order_prob = self.chance(context[1:], word)
        count = self.counts[(*context, word)]
        if not self.n_following[context]:
            return lower_order_prob
        discounted_prob = (
            self.stored((count - DISCOUNT) / self.counts[context]) if count else 0
        )
        return (
            discounted_prob
            + self.stored(DISCOUNT * self.n_following[context] / self.counts[context])
            * lower_order_prob
        )

    def score(self, text):
        tokens = (END_TOKEN, *tokenize(text))
        ngrams = [
            tokens[max(end - self.order, 0) : end] for end in range(2, len(tokens) + 1)
        ]
        return sum(math.log10(self.chance(ngram[:-1], ngram[-1])) for ngram in ngrams)


@deterministic_settings
@given(numbers, numbers)
def test_elias_fano_indexing_and_search_match_numpy(values, extra_targets):
    values, targets = np.sort(np.array(values, np.int64)), np.array(
        values + extra_targets, np.int64
    )
    encoded = EliasFano(encode(values))
    indices, is_exact = encoded.successors(targets)
    assert encoded[np.arange(len(values))].tolist() == values.tolist()
    assert indices.tolist() == np.searchsorted(values, targets).tolist()
    assert is_exact.tolist() == np.isin(targets, values).tolist()


def test_elias_fano_bits_per_value_stay_within_space_bound():
    assert (
        64 * len(encode(np.arange(100_000) * 1000)) / 100_000
        < 2 + math.log2(1000) + 0.01
    )


def test_trie_levels_are_memory_mapped_without_copying(tmp_path):
    save_arrays(f"file://{tmp_path}/a folder/level", [{"words": np.arange(1 << 20)}])
    bytes_before = pa.total_allocated_bytes()
    (level,) = mmap_arrays(f"{tmp_path}/a folder/level")
    assert level["words"][-1] == (1 << 20) - 1 and not level["words"].flags.owndata
    assert pa.total_allocated_bytes() - bytes_before < 1 << 16


@deterministic_settings
@given(numbers)
def test_matrix_deduplication_and_packing_round_trip(values):
    matrix = np.array([values, values[::-1], values], np.int64)
    distinct, inverse_indices = distinct_columns(matrix)
    assert list(zip(*distinct)) == sorted(set(zip(*matrix)))
    assert np.array_equal(
        unpack_matrix(pack_matrix(distinct, ascending=True))[:, inverse_indices], matrix
    )


@pytest.mark.parametrize(
    "context",
    [
        (END_TOKEN,),
        ("la", "la"),
        ("the", "and"),
        ("unheard", "the"),
        ("the", "unheard"),
    ],
)
def test_word_probabilities_sum_to_one(context):
    texts = [row[1] for row in ROWS]
    words = {"unknown", *(word for text in texts for word in tokenize(text))}
    exact = ReferenceNgramModel(texts, 3, stored=float)
    quantised = ReferenceNgramModel(texts, 3)
    assert sum(exact.chance(context, word) for word in words) == pytest.approx(1)
    assert sum(quantised.chance(context, word) for word in words) == pytest.approx(
        1, abs=0.03
    )


@pytest.mark.parametrize(
    ("order", "tokens_per_shard"), [(2, 10**6), (3, 300), (4, 4000)]
)
def test_scores_match_reference_model(spark, monkeypatch, order, tokens_per_shard):
    monkeypatch.setattr("newsweir.llm.ngram.model._LOOKUPS_PER_TASK", 500)
    docs = with_clashing_columns(documents(spark, ROWS))
    texts = encode_texts(docs, F.col("doc_id") % 4 != 0, block_bytes=5000)
    actual = (
        NgramModel.fit(texts, order, tokens_per_shard=tokens_per_shard)
        .score(texts)
        .collect()
    )
    reference = ReferenceNgramModel(
        [text for doc_id, text, *_ in ROWS if doc_id is not None and doc_id % 4], order
    )
    assert len(actual) == len(ROWS)
    assert {row.doc_id: row.score for row in actual} == pytest.approx(
        {row[0]: reference.score(row[1]) for row in ROWS}
    )


@pytest.mark.parametrize(("order", "tokens_per_shard"), [(2, 1500), (3, 300)])
def test_scores_match_reference_model_with_relayed_lookups(
    spark, monkeypatch, order, tokens_per_shard
):
    monkeypatch.setattr("newsweir.llm.ngram.model._LOOKUPS_PER_TASK", 200)
    texts = encode_texts(
        documents(spark, ROWS), F.col("doc_id") % 4 != 0, block_bytes=5000
    )
    model = NgramModel.fit(
        texts, order, tokens_per_shard=tokens_per_shard, shards_without_relays=1
    )
    actual = model.score(texts).collect()
    reference = ReferenceNgramModel(
        [text for doc_id, text, *_ in ROWS if doc_id is not None and doc_id % 4], order
    )
    assert model.shards.district_size > 1 and len(actual) == len(ROWS)
    assert {row.doc_id: row.score for row in actual} == pytest.approx(
        {row[0]: reference.score(row[1]) for row in ROWS}
    )


def test_single_shard_model_splits_large_corpus_lookups_into_groups(spark, monkeypatch):
    model = NgramModel.fit(encode_texts(documents(spark, [(0, generate_text(0, 100))])))
    eval_texts = encode_texts(
        documents(spark, [(n, generate_text(n, 200)) for n in range(50)]),
        False,
        model.vocabulary,
        500,
    )
    n_groups = spark.sparkContext.accumulator(0)
    original_answer = Shards.answer

    def answer_spy(shards, batches):
        n_groups.add(1)
        return original_answer(shards, batches)

    monkeypatch.setattr("newsweir.llm.ngram.model._LOOKUPS_PER_TASK", 1000)
    monkeypatch.setattr(Shards, "answer", answer_spy)
    assert model.score(eval_texts).count() == 50
    assert model.shards.n_shards == 1 and n_groups.value >= 10


def test_scores_new_texts_with_model_vocabulary(spark):
    model = NgramModel.fit(
        encode_texts(
            documents(spark, [(n, "the cat sat on the mat") for n in range(5)])
        )
    )
    eval_docs = documents(
        spark,
        [
            (1, "The cat sat on the mat"),
            (2, "mat the on sat cat the"),
            (3, "a b c d e f"),
        ],
    )
    actual = sorted(
        model.score(encode_texts(eval_docs, False, model.vocabulary)).collect()
    )
    assert [row.n_known for row in actual] == [7, 7, 1]
    assert actual[0].score > actual[1].score and actual[0].base_score == pytest.approx(
        actual[1].base_score
    )


def test_saved_model_survives_cleanup_and_cannot_be_overwritten(spark, tmp_path):
    model_dir = f"{tmp_path}/model"
    train_rows = [(n, generate_text(n, 100)) for n in range(10)]
    with tidy():
        texts = encode_texts(documents(spark, train_rows))
        NgramModel.fit(texts, order=4, tokens_per_shard=300, folder=model_dir)
        with pytest.raises(AnalysisException, match="already exists"):
            NgramModel.fit(texts, order=2, folder=model_dir)
    model = NgramModel.load(spark, model_dir)
    reference = ReferenceNgramModel([text for _, text in train_rows], 4)
    actual = model.score(
        encode_texts(documents(spark, ROWS), False, model.vocabulary)
    ).collect()
    assert {row.doc_id: row.score for row in actual} == pytest.approx(
        {row[0]: reference.score(row[1]) for row in ROWS}
    )


def test_scores_are_zero_without_training_data(spark):
    texts = encode_texts(documents(spark, [(1, "some words"), (2, None)]), trains=False)
    assert sorted(NgramModel.fit(texts).score(texts).collect()) == [
        (1, False, 3, 0, 0, 0),
        (2, False, 1, 0, 0, 0),
    ]
