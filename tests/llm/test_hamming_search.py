"""Test exact top-k Hamming search against a brute-force reference."""

import numpy as np
import pytest

from newsweir.llm.corpus import Corpus
from newsweir.llm.hamming_search import find_nearest_codes, binarise_embeddings
from newsweir.llm.multi_index import MultiIndex
from newsweir.llm.queries import hamming_top_k
from tests.comparing import assert_same_rows
from tests.llm.building import with_clashing_columns


def brute_force_top_k(queries, codes, k):
    def hamming_distance(left, right):
        return (
            int.from_bytes(left, "little") ^ int.from_bytes(right, "little")
        ).bit_count()

    return [
        (query_id, rank, neighbour_id, distance)
        for query_id, query in set(queries)
        for rank, (distance, neighbour_id) in enumerate(
            sorted((hamming_distance(query, code), n) for n, code in set(codes))[:k], 1
        )
    ]


@pytest.mark.parametrize(
    ("n_codes", "n_segments", "k"),
    [(3, 4, 10), (2000, 1, 7), (2000, 4, 10), (500, 8, 1)],
)
def test_multi_index_matches_brute_force(n_codes, n_segments, k):
    rng = np.random.default_rng(0)
    codes, queries = (
        rng.integers(0, 1 << 16, (n, n_segments), np.uint16) for n in (n_codes, 20)
    )
    queries[0] = ~codes[0]
    positions, distances = MultiIndex(codes).nearest(queries, k)
    all_distances = np.bitwise_count(queries[:, None] ^ codes).sum(axis=2)
    assert np.array_equal(
        positions, np.argsort(all_distances, axis=1, kind="stable")[:, :k]
    )
    assert np.array_equal(distances, np.sort(all_distances, axis=1)[:, :k])


def test_multi_index_verifies_few_candidates_for_near_neighbours():
    codes = np.random.default_rng(0).integers(0, 1 << 16, (50_000, 4), np.uint16)
    index = MultiIndex(codes)
    positions, distances = index.nearest(codes[:100] ^ np.uint16(1), 1)
    assert positions[:, 0].tolist() == list(range(100)) and set(distances[:, 0]) == {4}
    assert index.n_verified < 100 * 50


def test_sharded_search_matches_brute_force_on_edge_cases(spark):
    rng = np.random.default_rng(1)
    valid_rows = [(n, rng.bytes(5)) for n in range(200)] + [
        (n, b"\x0f" * 5) for n in range(200, 300)
    ]
    valid_rows += [valid_rows[0], (0, b"\x01"), (-1, b"")]
    codes = with_clashing_columns(
        spark.createDataFrame(
            [*valid_rows, (None, b"a"), (7, None)], "id long, code binary"
        )
    )
    result_df = find_nearest_codes(
        codes.filter("id % 7 = 0"), codes, k=5, codes_per_shard=60, queries_per_block=20
    )
    assert_same_rows(
        result_df.collect(),
        brute_force_top_k(
            [row for row in valid_rows if row[0] % 7 == 0], valid_rows, 5
        ),
    )


def test_binarise_embeddings_sets_bits_for_positive_values(spark):
    rows = [
        (1, [1.0, -1.0, 0.0, None, float("nan"), 0.1, 0.1, 0.1, 2.0]),
        (2, []),
        (3, None),
    ]
    codes = binarise_embeddings(
        spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    )
    assert codes.collect() == [
        (1, bytes([0b10000111, 0b10000000])),
        (2, b""),
        (3, None),
    ]


def test_top_k_has_full_recall_on_sample_data(spark, sample_dir):
    rows = Corpus(spark, sample_dir).embeddings().collect()
    codes = [
        (row.vec_id, np.packbits(np.array(row.embedding) > 0).tobytes()) for row in rows
    ]
    expected = brute_force_top_k([row for row in codes if row[0] % 100 == 0], codes, 10)
    assert_same_rows(hamming_top_k(spark, sample_dir).collect(), expected)
