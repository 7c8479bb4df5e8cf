"""Tests for organization similarity search, using a brute-force all-pairs baseline."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from newsweir.operators.vectors import SparseVectors
from newsweir.plans.organizations.peers import find_peers, organization_peers
from tests.building import (
    article,
    make_articles_df,
    make_df,
    read_rows,
    get_distinct_values,
)
from tests.shuffles import shuffled


def test_peer_similarities_are_exact_and_total_is_near_optimal(spark, sample_dir):
    rows = read_rows(sample_dir, "stored_articles")
    theme_lists_by_org = defaultdict(list)
    doc_freq = Counter(
        theme for row in rows for theme in get_distinct_values(row, "theme_codes")
    )
    for row in rows:
        for name in get_distinct_values(row, "organization_names"):
            theme_lists_by_org[name].append(get_distinct_values(row, "theme_codes"))
    term_freq = {
        name: Counter(theme for themes in theme_lists for theme in themes)
        for name, theme_lists in theme_lists_by_org.items()
        if len(theme_lists) >= 10
    }
    idf = np.log([len(rows) / n for n in doc_freq.values()])
    profiles = (
        np.array(
            [[counts[theme] for theme in doc_freq] for counts in term_freq.values()]
        )
        * idf
    )
    profiles /= np.linalg.norm(profiles, axis=1, keepdims=True)
    cosine_matrix = profiles @ profiles.T - np.eye(len(term_freq))
    names = list(term_freq)

    actual = sorted(organization_peers(spark, sample_dir).collect())
    assert [(*row[:2], row[4]) for row in actual] == [
        (org, rank, len(theme_lists_by_org[org]))
        for org in sorted(names)
        for rank in range(1, 6)
    ]
    similarities = [row.similarity for row in actual]
    assert similarities == pytest.approx(
        [cosine_matrix[names.index(row[0]), names.index(row.peer)] for row in actual]
    )
    assert sum(similarities) >= 0.99 * np.sort(cosine_matrix)[:, -5:].sum()


def test_includes_zero_similarity_peers_but_excludes_zero_weight_profiles(
    spark, as_if_huge
):
    themes_by_org = {"Mine": ["ALL", "ORE"], "Club": ["ALL", "BALL"], "Vague": ["ALL"]}
    rows = [
        article(name, organization_names=[name], theme_codes=themes)
        for name, themes in themes_by_org.items()
    ]
    actual = find_peers(make_articles_df(spark, *rows), min_articles=1).collect()
    assert sorted(actual) == [("Club", 1, "Mine", 0, 1), ("Mine", 1, "Club", 0, 1)]


def test_profiles_too_large_to_broadcast_are_not_shuffled_once_per_pair(
    spark, as_if_huge, tmp_path
):
    n_organizations = 40
    n_themes = 200
    rng = np.random.default_rng(0)
    theme_lists = [
        [f"T{theme}" for theme in rng.choice(1000, n_themes, replace=False)]
        for _ in range(n_organizations)
    ]
    rows = [
        article(n, organization_names=[f"Firm {n}"], theme_codes=themes)
        for n, themes in enumerate(theme_lists)
    ]
    with shuffled(spark, tmp_path) as shuffle_metrics:
        actual = find_peers(make_articles_df(spark, *rows), min_articles=1).collect()
    assert len(actual) == 5 * n_organizations
    assert 0 < shuffle_metrics["rows"] < 15 * n_organizations * n_themes


def test_computes_dot_product_per_distinct_pair_across_blocks(spark, monkeypatch):
    monkeypatch.setattr("newsweir.operators.vectors._ENTRIES_PER_BLOCK", 20)
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(30, 30)) * (rng.random((30, 30)) < 0.2) + np.eye(30)
    entries = [
        (vector_id, dim, matrix[vector_id, dim])
        for vector_id, dim in np.argwhere(matrix).tolist()
    ]
    pairs = [
        *map(tuple, rng.integers(30, size=(200, 2)).tolist()),
        *[(vector_id, 0) for vector_id in range(30)] * 2,
    ]
    vectors = SparseVectors.of(
        make_df(spark, "owner long, axis long, weight double", entries),
        pairs_per_vector=10,
    )
    actual = sorted(
        vectors.dot_products(make_df(spark, "a long, b long", pairs)).collect()
    )
    assert vectors.n_blocks >= len(entries) / 20
    assert actual == [
        (a, b, pytest.approx(matrix[a] @ matrix[b])) for a, b in sorted(set(pairs))
    ]
