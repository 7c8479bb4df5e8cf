"""Test graph algorithms against reference implementations on sample data and adversarial graphs."""

from itertools import combinations, pairwise

import pytest
from pyspark.sql import functions as F

from newsweir.operators import centrality
from newsweir.operators.communities import detect_communities
from newsweir.operators.components import connected_components, find_roots
from newsweir.operators.graph import Graph, find_nearest_seeds
from newsweir.plans.organizations.network import organization_centrality
from newsweir.plans.themes.combinations import theme_communities
from tests import graphs
from tests.building import (
    LARGE_SCALE_SETTINGS,
    article,
    make_articles_df,
    make_df,
    read_rows,
    settings,
)


def make_edges_df(spark, edges):
    return make_df(
        spark,
        "left string, right string, weight long",
        [(*pair, weight) for pair, weight in edges.items()],
    )


def assert_page_rank_close(actual, edges):
    expected = graphs.exact_page_rank(edges)
    assert {row[0] for row in actual} == set(expected)
    for node, degree, strength, score in actual:
        assert (degree, strength, pytest.approx(score, rel=0.001)) == expected[node]
    assert sum(row.score for row in actual) == pytest.approx(1, abs=1e-9)


def test_centrality_matches_exact_page_rank(spark, data_dir):
    edges = graphs.count_cooccurrences(
        read_rows(data_dir, "stored_articles"), "organization_names"
    )
    assert_page_rank_close(organization_centrality(spark, data_dir).collect(), edges)


def test_page_rank_on_hub_graph_without_broadcasts(spark, as_if_huge):
    edges = {("hub", f"leaf{n}"): n + 1 for n in range(8)} | {
        ("leaf0", "tail"): 50,
        ("x", "y"): 1,
    }
    assert_page_rank_close(
        centrality.page_rank(Graph.of(make_edges_df(spark, edges))).collect(), edges
    )


@pytest.mark.parametrize("overrides", [{}, LARGE_SCALE_SETTINGS])
def test_page_rank_on_long_lists_matches_full_pair_expansion(
    spark, monkeypatch, overrides
):
    monkeypatch.setattr("newsweir.operators.crowds.MIN_CROWD", 4)
    name_lists = [
        "abcdef",
        "abcdef",
        "defgh",
        "wxyz",
        "ab",
        "ah",
        "hij",
        "ij",
        "kkkk",
        ["l", "m", "", None],
    ]
    rows = [
        article(n, organization_names=list(names)) for n, names in enumerate(name_lists)
    ]
    with settings(spark, overrides):
        actual = centrality.rank_by_cooccurrence(
            make_articles_df(spark, *rows), "organization_names"
        ).collect()
    assert_page_rank_close(
        actual, graphs.count_cooccurrences(rows, "organization_names")
    )


def test_page_rank_handles_hash_collisions(spark, monkeypatch):
    original_hash_function = centrality._hash_function
    monkeypatch.setattr(
        centrality,
        "_hash_function",
        lambda seed: original_hash_function(seed) if seed else F.length,
    )
    edges = {("a", "b"): 1, ("b", "cc"): 4}
    assert_page_rank_close(
        centrality.page_rank(Graph.of(make_edges_df(spark, edges))).collect(), edges
    )


def test_find_nearest_seeds_traverses_chain_and_breaks_ties_by_smallest_origin(spark):
    edges_df = make_edges_df(
        spark, dict.fromkeys([*pairwise("eabcdfgh"), ("x", "y")], 1)
    )
    seeds_df = make_df(
        spark, "list string, node string", [("L", "e"), ("L", "d"), ("L", "alone")]
    )
    actual = {
        row.node: (row.hops, row.origin)
        for row in find_nearest_seeds(edges_df, seeds_df, "list").collect()
    }
    hops_from_d = {"d": 0, "c": 1, "b": 2, "f": 1, "g": 2, "h": 3}
    from_other_seeds = {"e": (0, "e"), "a": (1, "e"), "alone": (0, "alone")}
    assert (
        actual
        == {node: (hops, "d") for node, hops in hops_from_d.items()} | from_other_seeds
    )


def test_connected_components_on_long_chain_and_star(spark):
    edges = dict.fromkeys(
        [
            *pairwise(f"c{n:03}" for n in range(200)),
            *(("hub", f"s{n}") for n in range(50)),
        ],
        1,
    )
    actual = (
        connected_components(make_edges_df(spark, edges))
        .select("node", "component")
        .collect()
    )
    assert len(actual) == 251
    assert graphs.groups(actual) == graphs.find_connected_components(
        {node for pair in edges for node in pair}, edges
    )


def test_connected_components_without_broadcasts(spark, as_if_huge):
    edges = dict.fromkeys([*pairwise("abcdef"), ("x", "y"), ("y", "x"), ("z", "z")], 1)
    actual = (
        connected_components(make_edges_df(spark, edges))
        .select("node", "component")
        .collect()
    )
    assert graphs.groups(actual) == set(map(frozenset, ["abcdef", "xy", "z"]))


def test_find_roots_resolves_every_node_in_forest(spark):
    parents_df = make_df(
        spark,
        "node string, parent string",
        [*pairwise("abcdefghij"), ("k", "c"), ("x", "y")],
    )
    assert dict(find_roots(parents_df).collect()) == dict.fromkeys(
        "abcdefghik", "j"
    ) | {"x": "y"}


def test_theme_community_modularity_meets_code_prefix_baseline(spark, data_dir):
    edges = graphs.count_cooccurrences(
        read_rows(data_dir, "stored_articles"), "theme_codes", least=2
    )
    actual = theme_communities(spark, data_dir).collect()
    community_by_theme = {row.theme: row.community for row in actual}
    assert set(community_by_theme) == {theme for pair in edges for theme in pair}
    assert all(
        community_by_theme[min(group)] == min(group)
        for group in graphs.groups(community_by_theme.items())
    )
    assert sum(row.strength for row in actual) == 2 * sum(edges.values())
    assert actual[0].modularity == pytest.approx(
        graphs.modularity(edges, community_by_theme.get), abs=1e-9
    )
    assert actual[0].modularity >= graphs.modularity(
        edges, lambda theme: theme.split("_")[0]
    )


def test_ring_of_cliques_yields_one_community_per_clique(spark):
    cliques = [[f"{member}{clique}" for member in "abcde"] for clique in range(5)]
    ring_edges = [
        (clique[0], next_clique[1])
        for clique, next_clique in pairwise([*cliques, cliques[0]])
    ]
    edges = dict.fromkeys(
        [
            *ring_edges,
            *(pair for clique in cliques for pair in combinations(clique, 2)),
        ],
        2,
    )
    actual = (
        detect_communities(make_edges_df(spark, edges))
        .select("node", "community")
        .collect()
    )
    assert graphs.groups(actual) == set(map(frozenset, cliques))


def test_communities_without_broadcasts(spark, as_if_huge):
    edges = {("a", "b"): 9, ("c", "d"): 9, ("b", "c"): 1}
    actual = detect_communities(make_edges_df(spark, edges)).collect()
    assert sorted((row.node, row.community) for row in actual) == list(
        zip("abcd", "aacc")
    )
    assert actual[0].modularity == pytest.approx(
        graphs.modularity(edges, lambda node: node < "c")
    )
