"""Test tokenizer parity, bin packing bounds against optimal solutions, and the sequence packing round trip."""

import random
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from newsweir.llm.bins import best_fit_decreasing, lower_bound, repack
from newsweir.llm.packing import assemble_sequences, pack_pieces
from newsweir.llm.recipe import TOKENIZER
from newsweir.llm.tokenizing import (
    TOKEN_TYPE,
    Encoder,
    tokenize_pieces,
    resolve_tokenizer_path,
)
from tests.comparing import assert_same_rows
from tests.llm.building import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_clashing_columns,
)


def min_bin_count(lengths, capacity, loads=()):
    if not lengths:
        return len(loads)
    first, *rest = lengths
    feasible_bins = [i for i, load in enumerate(loads) if load + first <= capacity]
    choices = [
        (*loads[:i], loads[i] + first, *loads[i + 1 :]) for i in feasible_bins
    ] + [(*loads, first)]
    return min(min_bin_count(rest, capacity, choice) for choice in choices)


def validate_and_count_sequences(packed_rows, capacity):
    sequence_lengths = defaultdict(int)
    for row in sorted(packed_rows, key=lambda row: (row.offset, row.length or 0)):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length or 0
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


@pytest.mark.parametrize(
    ("name", "by_word"), [(TOKENIZER, True), ("byte_bpe_50k.json", False)]
)
def test_encoder_ids_match_tokenizer(name, by_word):
    encoder = Encoder(Path(resolve_tokenizer_path(name)).read_text())
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    parts = [*"aZ9 \n\x0b\x1c ́Σİ'😀.", "'s", "<|endoftext|>", "the", "\x00"]
    rng = random.Random(0)
    for _ in range(5):
        texts = ["".join(rng.choices(parts, k=rng.randint(0, 30))) for _ in range(300)]
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        ids, n_ids = encoder.encode(pa.array(texts))
        assert (ids.tolist(), n_ids.tolist()) == (
            sum(expected, []),
            list(map(len, expected)),
        )
    assert encoder.by_word == encoder.skips_preparing == by_word


@settings(deadline=None, derandomize=True, database=None, max_examples=300)
@given(
    st.integers(1, 30).flatmap(
        lambda c: st.tuples(
            st.just(c), st.lists(st.integers(0, c), min_size=1, max_size=7)
        )
    )
)
def test_optimal_bin_count_is_between_lower_bound_and_heuristics(case):
    capacity, lengths = case[0], np.array(case[1])
    for bins in (
        best_fit_decreasing(lengths, capacity),
        repack(lengths, np.arange(len(lengths)), capacity),
    ):
        assert np.bincount(bins, lengths).max() <= capacity
        assert (
            lower_bound(lengths, capacity)
            <= min_bin_count(case[1], capacity)
            <= bins.max() + 1
        )


@pytest.mark.parametrize(
    ("lengths", "bound"), [([51] * 10, 10), ([34] * 10, 5), ([70] * 4 + [31] * 6, 6)]
)
def test_lower_bound_is_tighter_than_total_length_bound(lengths, bound):
    assert lower_bound(np.array(lengths), 100) == bound > -(-sum(lengths) // 100)


def test_best_fit_minimises_remaining_bin_capacity():
    assert best_fit_decreasing(np.array([1, 8, 5, 4]), 10).tolist() == [1, 0, 1, 1]


def test_repacking_across_partitions_reduces_sequence_count(spark):
    rng = random.Random(0)
    pieces = spark.createDataFrame(
        [(n, rng.randint(150, 600)) for n in range(2000)], "doc_id long, length long"
    )
    before, after = (
        pack_pieces(pieces, 1000, 125, max_rounds).collect() for max_rounds in (0, 4)
    )
    assert sorted(row.doc_id for row in after) == list(range(2000))
    assert validate_and_count_sequences(after, 1000) < validate_and_count_sequences(
        before, 1000
    )
    partition_stats = {
        row.partition: (row.n_sequences, row.lower_bound) for row in after
    }
    assert sum(
        n_sequences for n_sequences, _ in partition_stats.values()
    ) == validate_and_count_sequences(after, 1000)
    assert all(n_sequences >= bound for n_sequences, bound in partition_stats.values())


def test_packing_preserves_all_tokens_of_edge_case_documents(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (1, "a " * 63),
        (2, "a " * 64),
        (3, generate_text(3, 500)),
        *[(4, "again")] * 50,
    ]
    pieces = tokenize_pieces(
        with_clashing_columns(documents(spark, rows)),
        resolve_tokenizer_path(TOKENIZER),
        1,
        64,
    )
    packed_df = pack_pieces(with_clashing_columns(pieces), 64, pieces_per_partition=100)
    validate_and_count_sequences(packed_df.collect(), 64)

    actual = []
    for sequence in assemble_sequences(packed_df).collect():
        parts = np.split(np.frombuffer(sequence.ids, TOKEN_TYPE), sequence.offsets[1:])
        actual += [
            (doc_id, part.tolist()) for doc_id, part in zip(sequence.doc_ids, parts)
        ]
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(TOKENIZER))
    encoded = [
        (row[0], tokenizer.encode(row[1] or "", add_special_tokens=False).ids + [1])
        for row in rows
    ]
    assert_same_rows(
        actual,
        [
            (doc_id, ids[i : i + 64])
            for doc_id, ids in encoded
            for i in range(0, len(ids), 64)
        ],
    )


def test_treats_null_length_as_zero_and_rejects_oversized_pieces(spark):
    pieces = spark.createDataFrame([(None,), (10,)], "length long")
    assert validate_and_count_sequences(pack_pieces(pieces, 10).collect(), 10) == 1
    with pytest.raises(ValueError, match="1 pieces"):
        pack_pieces(pieces, 9)
