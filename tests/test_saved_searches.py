"""Tests for indexing saved searches by their least frequent theme."""

from newsweir.operators.mentions import count_values
from newsweir.plans.search.saved import match_searches, with_anchor_theme
from newsweir.sources.snapshot import Snapshot
from tests.building import make_df
from tests.comparing import assert_same_rows


def test_anchor_theme_is_least_frequent_theme(spark):
    rows = [
        (1, ["COPPER", "TAX"]),
        (2, ["COPPER", "TAX"]),
        (3, ["COPPER", "LITHIUM", "TAX"]),
        (4, None),
    ]
    searches_df = make_df(spark, "search_id long, all_themes array<string>", rows)
    theme_counts_df = make_df(
        spark, "theme string, n_articles long", [("COPPER", 3), ("TAX", 900)]
    )
    actual = (
        with_anchor_theme(searches_df, theme_counts_df)
        .select("search_id", "anchor_theme")
        .collect()
    )
    assert sorted(actual) == [(1, "COPPER"), (2, "COPPER"), (3, "LITHIUM"), (4, None)]


def test_theme_counts_do_not_change_matches(spark, data_dir):
    snapshot = Snapshot(spark, data_dir)
    articles_df = snapshot.articles()
    searches_df = snapshot.searches()
    theme_counts_df = count_values(articles_df, "theme_codes", "theme", min_articles=5)
    expected = match_searches(articles_df, searches_df).collect()
    assert expected
    assert_same_rows(
        match_searches(articles_df, searches_df, theme_counts_df).collect(), expected
    )
