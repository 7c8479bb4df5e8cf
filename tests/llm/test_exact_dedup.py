"""Test exact deduplication against a reference that groups documents by normalised text."""

from collections import defaultdict

import pytest

from newsweir.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.comparing import assert_same_rows, get_physical_plan
from tests.llm.building import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_clashing_columns,
    split_words,
)

LONG_TEXT = generate_text(1, 400)
ROWS = [
    *EDGE_CASE_ROWS,
    (1, "a b c"),
    (2, "abc"),
    (3, "a\tb\nc"),
    (None, "a b\rc"),
    (4, "a B c"),
    (5, "a bc"),
    (6, LONG_TEXT + "x"),
    (7, LONG_TEXT + "y"),
    (8, LONG_TEXT + " x"),
    (8, "another text under the same id"),
    *[(100 + n, "a third of the table") for n in range(12)],
]


def brute_force_dedup(rows):
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups["".join(split_words(text))].append(
            (-len(text or ""), doc_id is None, doc_id)
        )
    return [
        (rank[2], min(group)[2], len(group), rank == min(group))
        for group in groups.values()
        for rank in group
    ]


@pytest.mark.parametrize("prefix_bytes", [1, 256])
def test_duplicate_groups_match_brute_force(spark, prefix_bytes):
    result_df = find_exact_duplicates(
        with_clashing_columns(documents(spark, ROWS)), prefix_bytes
    )
    assert_same_rows(result_df.collect(), brute_force_dedup(ROWS))
    assert not any(
        keyword in get_physical_plan(result_df)
        for keyword in ("Python", "Arrow", "Pandas")
    )


def test_duplicate_groups_match_brute_force_without_broadcast(spark, as_if_huge):
    assert_same_rows(
        find_exact_duplicates(documents(spark, ROWS)).collect(), brute_force_dedup(ROWS)
    )


def test_drops_duplicates_and_preserves_columns(spark):
    docs = with_clashing_columns(documents(spark, ROWS))
    deduplicated_df = drop_exact_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    expected_ids = [902, 903, 904, 905, None, -7, 1, 4, 5, 7, 8, 8, 100]
    assert_same_rows(
        deduplicated_df.select("doc_id", "kept").collect(),
        [(doc_id, "mine") for doc_id in expected_ids],
    )
