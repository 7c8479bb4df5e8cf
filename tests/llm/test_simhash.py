"""Test SimHash fingerprints and connected components against pure-Python reference implementations."""

import itertools
import random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from newsweir.llm.gray_index import GrayIndex, gray_rank
from newsweir.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicates,
    cluster_fingerprints,
)
from tests.comparing import assert_same_rows
from tests.llm.building import (
    EDGE_CASE_ROWS,
    ascii_lower,
    documents,
    generate_text,
    with_clashing_columns,
    split_words,
)

LONG_TEXT = generate_text(1, 3000)
ROWS = [
    *EDGE_CASE_ROWS,
    (5, LONG_TEXT),
    (3, LONG_TEXT + " and more"),
    (4, LONG_TEXT.upper()),
    (6, generate_text(2, 3000)),
    (7, "two  Words"),
]


def to_signed_int64(code):
    return code - (code >> 63 << 64)


def reference_fingerprint(text):
    words = split_words(ascii_lower(text))
    shingles = (
        [" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_components(rows, max_distance=4):
    components = {code: {code} for _, code in rows}
    for left, right in itertools.combinations(list(components), 2):
        if (left ^ right).bit_count() <= max_distance and right not in components[left]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    rows_with_id = [(doc_id, code) for doc_id, code in rows if doc_id is not None]
    return [
        (
            doc_id,
            to_signed_int64(code),
            min(
                (
                    other_id
                    for other_id, other_code in rows_with_id
                    if other_code in components[code]
                ),
                default=None,
            ),
        )
        for doc_id, code in rows
    ]


def generate_clustered_codes(n_codes, seed=0):
    """Generate codes by random walks of up to six bit flips per step, so distances straddle the match threshold."""
    rng, codes = random.Random(seed), []
    while len(codes) < n_codes:
        base_code = (
            rng.choice(codes) if codes and rng.random() < 0.9 else rng.getrandbits(64)
        )
        codes.append(
            base_code
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 6)))
        )
    return codes


def test_gray_rank_inverts_gray_code():
    ranks = np.array([0, 1, 2, 3, 12345, 2**63, 2**64 - 1], np.uint64)
    assert gray_rank(ranks ^ ranks >> 1).tolist() == ranks.tolist()


@pytest.mark.parametrize("max_distance", [0, 4, 9])
def test_index_finds_each_close_pair_within_a_bucket_once(max_distance):
    codes = generate_clustered_codes(700)
    buckets = np.minimum(np.arange(700) % 5, 2) * (np.arange(700) > 0) - (
        np.arange(700) == 0
    )
    index = GrayIndex(np.array(codes, np.uint64), buckets)
    pairs = [
        tuple(sorted(pair))
        for batch in index.close_pairs(max_distance)
        for pair in zip(*batch)
    ]
    assert sorted(pairs) == [
        (left, right)
        for left, right in itertools.combinations(range(700), 2)
        if buckets[left] == buckets[right]
        and (codes[left] ^ codes[right]).bit_count() <= max_distance
    ]


def test_bits_common_to_all_codes_are_stored_only_in_root():
    index = GrayIndex(
        np.arange(256, dtype=np.uint64) | np.uint64(0xABC << 40), np.zeros(256, int)
    )
    *lower_levels, root = index.levels
    assert (root.mask.tolist(), root.pattern.tolist()) == ([2**64 - 256], [0xABC << 40])
    assert all(level.mask.max() < 256 for level in lower_levels)


def test_edge_cases_and_near_duplicates_match_reference_implementation(spark):
    actual = find_near_duplicates(
        with_clashing_columns(documents(spark, ROWS))
    ).collect()
    assert_same_rows(
        actual,
        reference_components(
            [(doc_id, reference_fingerprint(text)) for doc_id, text, *_ in ROWS]
        ),
    )
    assert {row.doc_id: row.component_id for row in actual}.items() >= {
        5: 3,
        4: 3,
        6: 6,
        902: 900,
    }.items()


def test_oversized_buckets_are_split_without_losing_edges(spark, as_if_huge):
    rows = list(enumerate(generate_clustered_codes(400)))
    df = spark.createDataFrame(
        [(doc_id, to_signed_int64(code)) for doc_id, code in rows],
        "doc_id long, fingerprint long",
    )
    assert_same_rows(
        cluster_fingerprints(df, bucket_size=16).collect(), reference_components(rows)
    )


def test_drop_near_duplicates_keeps_one_row_per_component(spark):
    docs_df = with_clashing_columns(documents(spark, ROWS))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert_same_rows(
        deduplicated_df.select("doc_id").collect(),
        [(n,) for n in (900, 903, 904, 905, None, -7, 3, 6, 7)],
    )
