"""Tests for physical plan properties that affect performance at scale."""

import re

import pytest
from newsweir.reports import all_reports
from tests.comparing import get_physical_plan

SINGLE_SCAN_REPORTS = [
    "extract_range",
    "parse_name_lists",
    "parse_locations",
    "quotation_fields",
    "article_mentions",
]
SINGLE_SCAN_REPORTS += [
    "articles_by_themes",
    "articles_by_location",
    "quote_search",
    "saved_search_matches",
]


@pytest.fixture
def plan_of(spark, sample_dir):
    return lambda name: get_physical_plan(all_reports()[name](spark, sample_dir))


def count_nodes(plan, operator):
    return len(re.findall(rf"^\(\d+\) {operator}\b", plan, re.MULTILINE))


@pytest.mark.parametrize("name", SINGLE_SCAN_REPORTS)
def test_searches_and_parsers_scan_once_and_never_shuffle(plan_of, name):
    plan = plan_of(name)
    assert count_nodes(plan, "Exchange") == 0
    assert plan.count("stored_articles.parquet") + plan.count("news_feed.parquet") == 1


def test_outlet_and_time_filters_are_pushed_down(plan_of):
    pushed_filters = re.search(
        r"PushedFilters: .*", plan_of("articles_by_outlet_and_time")
    )[0]
    assert (
        "EqualTo(media_outlet" in pushed_filters
        and "LessThan(published_at" in pushed_filters
    )


def test_deduplication_uses_partial_aggregation_and_one_shuffle(plan_of):
    plan = plan_of("best_copy")
    assert count_nodes(plan, "Exchange") == 1 and "partial_min" in plan


def test_rows_are_ranked_in_one_shuffle(spark, sample_dir, monkeypatch):
    materialized_dfs = []
    monkeypatch.setattr(
        "newsweir.operators.ranking.materialize",
        lambda df: materialized_dfs.append(df) or df,
    )
    all_reports()["outlet_adjusted_tone"](spark, sample_dir)
    assert [
        count_nodes(get_physical_plan(df), "Exchange") for df in materialized_dfs
    ] == [1]


def test_sample_applies_window_group_limit_before_shuffle(plan_of):
    assert re.search(r"row_number\(\), 10, Partial", plan_of("curation_sample"))


@pytest.mark.parametrize(
    "name",
    [
        "place_coverage",
        "entity_catalog",
        "saved_search_matches",
        "articles_by_location",
    ],
)
def test_unused_nested_mention_fields_are_pruned(plan_of, name):
    assert "lat:" not in "".join(re.findall(r"ReadSchema: .*", plan_of(name)))
