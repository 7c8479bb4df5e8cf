"""Test sketch estimates and sampling against exact counts."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from newsweir.plans.sketches.distinct_counts import approx_coverage
from newsweir.plans.sketches.distributions import (
    approx_frequent_names,
    approx_tone_quantiles,
    find_frequent_names,
)
from newsweir.plans.themes.usage import curation_sample, sample_per_theme
from newsweir.sources.snapshot import Snapshot
from tests.building import read_rows, get_distinct_values


def read_dated_articles(data_dir):
    return [
        row for row in read_rows(data_dir, "stored_articles") if row["published_at"]
    ]


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    rows_by_period = defaultdict(list)
    for row in read_dated_articles(data_dir):
        for period in (
            f"{row['published_at']:%Y-%m}",
            f"{row['published_at']:%Y}",
            "all",
        ):
            rows_by_period[period].append(row | {"outlets": [row["media_outlet"]]})
    actual = approx_coverage(spark, data_dir).collect()
    assert {row.period: row.n_articles for row in actual} == {
        period: len(rows) for period, rows in rows_by_period.items()
    }
    for period, _, *estimates in actual:
        for estimate, column in zip(
            estimates, ("outlets", "organization_names", "person_names")
        ):
            exact_count = len(
                set().union(
                    *[
                        get_distinct_values(row, column)
                        for row in rows_by_period[period]
                    ]
                )
            )
            assert estimate == pytest.approx(exact_count, rel=0.05)


def test_quantile_rank_error_is_within_one_percent(spark, data_dir):
    tones = defaultdict(list)
    for row in read_rows(data_dir, "stored_articles"):
        if row["media_outlet"] is not None and row["tone_avg"] is not None:
            tones[row["media_outlet"]].append(float(row["tone_avg"]))
    actual = approx_tone_quantiles(spark, data_dir).collect()
    assert {row.media_outlet: row.n_articles for row in actual} == {
        key: len(values) for key, values in tones.items()
    }
    for outlet, n_articles, *estimates in actual:
        for estimate, quantile in zip(estimates, (0.05, 0.5, 0.95)):
            assert (
                sum(tone < estimate for tone in tones[outlet]) / n_articles
                <= quantile + 0.01
            )
            assert (
                sum(tone <= estimate for tone in tones[outlet]) / n_articles
                >= quantile - 0.01
            )


def assert_heavy_hitters(actual, exact_counts):
    for (kind, year), name_counts in exact_counts.items():
        reported = {
            row.name: row
            for row in actual
            if (row.kind, row.published_year) == (kind, year)
        }
        assert {
            name for name, n in name_counts.items() if n >= 0.005 * name_counts.total()
        } <= set(reported)
        for name, row in reported.items():
            assert (
                row.n_pairs == name_counts.total()
                and name_counts[name] >= 0.004 * name_counts.total()
            )
            assert (
                abs(row.approx_articles - name_counts[name])
                <= 0.001 * name_counts.total()
            )


def test_approx_frequent_names_finds_heavy_hitters(spark, data_dir):
    exact_counts = defaultdict(Counter)
    for row in read_dated_articles(data_dir):
        for kind in ("organization", "person"):
            exact_counts[kind, row["published_at"].year].update(
                get_distinct_values(row, f"{kind}_names")
            )
    assert_heavy_hitters(approx_frequent_names(spark, data_dir).collect(), exact_counts)


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    bucket = F.col("id") % 1000
    name = (
        F.when(bucket < 300, "hot")
        .when(bucket < 305, "just in")
        .when(bucket < 308, "out")
        .otherwise(F.hex("id"))
    )
    articles_df = spark.range(200_000).select(
        F.lit("2020-01-01").cast("timestamp_ntz").alias("published_at"),
        F.array(name).alias("organization_names"),
        F.array(F.hex("id")).alias("person_names"),
    )
    actual = {
        row.name: row.approx_articles
        for row in find_frequent_names(articles_df).collect()
    }
    assert actual == {
        "hot": pytest.approx(60_000, abs=200),
        "just in": pytest.approx(1000, abs=200),
    }


def test_sample_is_correctly_sized_uniform_and_independent_of_row_order(
    spark, data_dir
):
    ids_by_theme = defaultdict(list)
    for row in read_rows(data_dir, "stored_articles"):
        for theme in get_distinct_values(row, "theme_codes"):
            ids_by_theme[theme].append(row["gkg_record_id"])
    sample = set(curation_sample(spark, data_dir).collect())
    assert Counter(row.theme for row in sample) == {
        theme: min(10, len(ids)) for theme, ids in ids_by_theme.items()
    }
    assert all(
        row.gkg_record_id in ids_by_theme[row.theme]
        and row.n_articles == len(ids_by_theme[row.theme])
        for row in sample
    )
    below_median = [
        row.gkg_record_id < sorted(ids_by_theme[row.theme])[row.n_articles // 2]
        for row in sample
        if row.n_articles >= 40
    ]
    assert abs(sum(below_median) / len(below_median) - 0.5) <= 2 / math.sqrt(
        len(below_median)
    )
    assert (
        set(
            sample_per_theme(
                Snapshot(spark, data_dir).articles().repartition(3, "url")
            ).collect()
        )
        == sample
    )
