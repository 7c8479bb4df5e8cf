"""Tests for the models against closed-form solutions, reference implementations and held-out labels."""

from collections import Counter, defaultdict
from datetime import datetime
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from newsweir.plans.models import outlets
from newsweir.plans.models.classifier import category_classifier, classify_articles
from newsweir.plans.models.tone import fit_theme_effects, theme_tone_model
from newsweir.plans.models.topics import fit_topic_model, theme_topics
from newsweir.sources import schemas
from tests import graphs
from tests.building import (
    article,
    make_articles_df,
    make_df,
    read_rows,
    get_distinct_values,
)
from tests.shuffles import shuffled


def read_labels(data_dir):
    reviews = sorted(
        read_rows(data_dir, "article_reviews"), key=lambda row: row["review_id"]
    )
    return {
        row["gkg_record_id"]: row["category"]
        for row in reviews
        if row["category"] is not None
    }


def test_classifier_beats_majority_class_baseline_on_test_set(spark, sample_dir):
    test_rows = category_classifier(spark, sample_dir).filter("role = 'test'").collect()
    accuracy = sum(row.predicted == row.label for row in test_rows) / len(test_rows)
    assert (
        accuracy
        > max(Counter(row.label for row in test_rows).values()) / len(test_rows) + 0.25
    )


def test_classifier_assigns_split_and_training_label_to_every_edge_case_article(
    spark, awkward_dir
):
    labels, expected = read_labels(awkward_dir), []
    for row in read_rows(awkward_dir, "stored_articles"):
        label = labels.get(row["gkg_record_id"])
        is_before_cutoff = row["published_at"] and row["published_at"].year < 2019
        role = (
            "unlabelled" if label is None else "train" if is_before_cutoff else "test"
        )
        expected.append((row["gkg_record_id"], role, label))
    actual = category_classifier(spark, awkward_dir).collect()
    assert sorted(row[:3] for row in actual) == sorted(expected)
    assert {row.predicted for row in actual} <= {
        row.label for row in actual if row.role == "train"
    }
    assert all(0 <= row.confidence <= 1 for row in actual)


def test_held_out_labels_do_not_leak_into_training(spark):
    rows = [
        article("early", published_at=datetime(2018, 1, 1)),
        article("late", theme_codes=["T"]),
    ]
    reviews = make_df(
        spark, schemas.REVIEWS, [(1, "early", "mining"), (2, "late", "other")]
    )
    assert [
        row[3:]
        for row in classify_articles(make_articles_df(spark, *rows), reviews).collect()
    ] == [("mining", 1)] * 2
    assert classify_articles(make_articles_df(spark, rows[1]), reviews).first()[3:] == (
        None,
        None,
    )


def test_classifier_uses_rare_terms_in_large_vocabulary(spark):
    train_date = datetime(2018, 1, 1)
    common_terms = [f"Firm {n}" for n in range(2**18 + 1)]
    rows = [
        article(
            label, published_at=train_date, organization_names=[*common_terms, label]
        )
        for label in ("finance", "mining")
    ]
    reviews = make_df(
        spark, schemas.REVIEWS, [(1, "finance", "finance"), (2, "mining", "mining")]
    )
    predictions = classify_articles(
        make_articles_df(spark, *rows, article("new", organization_names=["mining"])),
        reviews,
    )
    assert predictions.filter("gkg_record_id = 'new'").first()[3:] == (
        "mining",
        pytest.approx(2 / 3),
    )


def assert_closed_form(actual, articles):
    rows_with_tone = [row for row in articles if row["tone_avg"] is not None]
    counts = Counter(
        theme
        for row in rows_with_tone
        for theme in get_distinct_values(row, "theme_codes")
    )
    themes = sorted(
        theme for theme, n in counts.items() if 100 * n >= len(rows_with_tone)
    )
    design = np.array(
        [
            [1] + [theme in row["theme_codes"] for theme in themes]
            for row in rows_with_tone
        ],
        dtype=float,
    )
    tones = np.array([float(row["tone_avg"]) for row in rows_with_tone])
    penalty = np.diag([0] + [0.001 * len(rows_with_tone)] * len(themes))
    coefficients = np.linalg.solve(design.T @ design + penalty, design.T @ tones)
    rmse = np.sqrt(np.mean((design @ coefficients - tones) ** 2))
    assert [row[:2] for row in sorted(actual)] == [
        (theme, counts[theme]) for theme in themes
    ]
    for row, coefficient in zip(sorted(actual), coefficients[1:]):
        assert row[2:] == pytest.approx((coefficient, coefficients[0], rmse), abs=1e-8)


def test_tone_model_matches_closed_form_ridge_solution(spark, data_dir):
    assert_closed_form(
        theme_tone_model(spark, data_dir).collect(),
        read_rows(data_dir, "stored_articles"),
    )


@pytest.mark.parametrize("tones", [("1", "2", "7"), ("0.1", "0.1", "0.1")])
def test_tone_model_handles_collinear_and_constant_themes(spark, tones):
    theme_lists = (["ALL", "TWIN_A", "TWIN_B"], ["ALL"], ["ALL"])
    rows = [
        article(n, theme_codes=theme_lists[n], tone_avg=Decimal(tone))
        for n, tone in enumerate(tones)
    ]
    assert_closed_form(
        fit_theme_effects(make_articles_df(spark, *rows)).collect(), rows
    )


def squared_centroid_distances(profiles, labels):
    """Return the squared distance from each profile to its cluster centroid."""
    centroids = {label: profiles[labels == label].mean(0) for label in set(labels)}
    return np.array(
        [
            ((profile - centroids[label]) ** 2).sum()
            for profile, label in zip(profiles, labels)
        ]
    )


def test_outlet_clustering_cost_is_close_to_best_kmeans_restart(spark, data_dir):
    outlet_themes = defaultdict(list)
    for row in read_rows(data_dir, "stored_articles"):
        outlet_themes[row["media_outlet"]].append(
            get_distinct_values(row, "theme_codes")
        )
    actual = sorted(outlets.outlet_clusters(spark, data_dir).collect())
    names = sorted(
        name
        for name, theme_sets in outlet_themes.items()
        if name is not None and len(theme_sets) >= 5
    )
    assert [row[:2] for row in actual] == [
        (name, len(outlet_themes[name])) for name in names
    ]
    themes = set().union(
        *[theme_set for name in names for theme_set in outlet_themes[name]]
    )
    profiles = np.array(
        [
            [
                np.mean([theme in theme_set for theme_set in outlet_themes[name]])
                for theme in themes
            ]
            for name in names
        ]
    )
    clusters = np.array([row.cluster_name for row in actual])
    assert (
        set(clusters) == set(map(min, graphs.groups(zip(names, clusters))))
        and len(set(clusters)) == 5
    )
    assert [row.squared_distance for row in actual] == pytest.approx(
        squared_centroid_distances(profiles, clusters), abs=1e-9
    )

    rng, costs = np.random.default_rng(0), []
    for _ in range(40):
        centroids = rng.permutation(profiles)[:5]
        for _ in range(10):
            labels = ((profiles[:, None] - centroids) ** 2).sum(2).argmin(1)
            centroids = np.array(
                [profiles[labels == label].mean(0) for label in set(labels)]
            )
        costs.append(squared_centroid_distances(profiles, labels).sum())
    baseline_cost = squared_centroid_distances(profiles, np.zeros(len(names))).sum()
    assert baseline_cost - squared_centroid_distances(
        profiles, clusters
    ).sum() >= 0.8 * (baseline_cost - min(costs))


@pytest.mark.parametrize("n_profiles", [1, 3, 7])
def test_cluster_count_is_capped_by_distinct_profiles(spark, n_profiles):
    rows = [
        article(
            f"{profile}/{size}/{n}",
            media_outlet=f"{profile}/{size}",
            theme_codes=[f"T{profile}"] * bool(profile),
        )
        for profile in range(n_profiles)
        for size in (4, 5, 6)
        for n in range(size)
    ]
    actual = outlets.cluster_outlets(make_articles_df(spark, *rows)).collect()
    assert len(actual) == 2 * n_profiles and len(
        {row.cluster_name for row in actual}
    ) == min(5, n_profiles)


def test_clustering_separates_five_subjects_regardless_of_theme_names(spark):
    subjects = [
        "SPORT_LEAGUE",
        "SPORT_PULSOR",
        "SUSTAIN_BORMEL",
        "TERM_BRERKALKAR",
        "TERM_BRUNLILUR",
    ]
    rows = [
        article(
            f"{subject}/{n}/{k}",
            media_outlet=f"{subject}/{n}",
            theme_codes=[subject, f"NOISE_{n % 6}" * (k == 0)],
        )
        for subject in subjects
        for n in range(12)
        for k in range(5)
    ]
    actual = outlets.cluster_outlets(make_articles_df(spark, *rows)).collect()
    assert [row.cluster_name for row in actual] == [
        row.media_outlet.split("/")[0] + "/0" for row in actual
    ]


def test_every_article_gets_main_topic_with_high_cardinality_themes(spark):
    articles = spark.range(70_000).select(
        F.hex("id").alias("gkg_record_id"), F.array(F.hex("id")).alias("theme_codes")
    )
    assert (
        fit_topic_model(articles, n_topics=2, n_iterations=1)
        .filter("is_main AND weight > 0.6")
        .count()
        == 70_000
    )


def test_topics_align_with_curated_categories(spark, sample_dir):
    weight_sums, main_topic = Counter(), {}
    for row in theme_topics(spark, sample_dir).collect():
        weight_sums[row.gkg_record_id] += row.weight
        if row.is_main:
            main_topic[row.gkg_record_id] = row.topic
    articles = read_rows(sample_dir, "stored_articles")
    assert weight_sums == {row["gkg_record_id"]: pytest.approx(1) for row in articles}
    assert set(main_topic) == {
        row["gkg_record_id"]
        for row in articles
        if get_distinct_values(row, "theme_codes")
    }
    label_counts = defaultdict(Counter)
    for key, label in read_labels(sample_dir).items():
        if label != "other" and key in main_topic:
            label_counts[main_topic[key]][label] += 1
    purity = sum(max(counts.values()) for counts in label_counts.values()) / sum(
        map(Counter.total, label_counts.values())
    )
    assert purity > 0.6


def test_topic_model_separates_two_subjects_and_uses_uniform_weights_without_themes(
    spark,
):
    subjects = {"mining": ["ORE", "PIT", "ORE", None], "sport": ["BALL", "GOAL", ""]}
    rows = [
        article(f"{subject}/{n}", theme_codes=themes)
        for subject, themes in subjects.items()
        for n in range(20)
    ]
    actual = fit_topic_model(
        make_articles_df(spark, *rows, article("bare", theme_codes=["", None])),
        n_topics=2,
    ).collect()
    main_topic_counts = Counter(
        (row[0].split("/")[0], *sorted(row.top_themes.split(";")[:2]))
        for row in actual
        if row.is_main
    )
    assert main_topic_counts == {
        ("mining", "ORE", "PIT"): 20,
        ("sport", "BALL", "GOAL"): 20,
    }
    assert [row.weight for row in actual if row.gkg_record_id == "bare"] == [0.5, 0.5]


def test_topic_model_iteration_shuffles_less_than_one_topic_vector_per_article(
    spark, as_if_huge, tmp_path
):
    n_articles, shuffle_bytes = 30_000, []
    themes = F.array(
        *[
            F.concat(F.lit("THEME_"), F.pmod(F.hash("id", F.lit(i)), 30))
            for i in range(4)
        ]
    )
    articles = spark.range(n_articles).select(
        F.hex("id").alias("gkg_record_id"), themes.alias("theme_codes")
    )
    for n_iterations in (0, 1):
        with shuffled(spark, tmp_path / str(n_iterations)) as shuffle_metrics:
            assert (
                fit_topic_model(articles, n_iterations=n_iterations)
                .filter("is_main")
                .count()
                == n_articles
            )
        shuffle_bytes.append(shuffle_metrics["bytes"])
    assert 0 < shuffle_bytes[1] - shuffle_bytes[0] < 32 * n_articles


def test_topic_weights_match_reference_expectation_maximization(spark, as_if_huge):
    has_theme = np.random.default_rng(0).random((60, 20)) < 0.2
    theme_lists = [
        [f"T{theme}" for theme in np.flatnonzero(mask)] for mask in has_theme
    ]
    articles = make_articles_df(
        spark,
        *[
            article(f"{n:02}", theme_codes=themes)
            for n, themes in enumerate(theme_lists)
        ],
    )
    id_hashes = [
        row[1]
        for row in sorted(
            articles.selectExpr("gkg_record_id", "xxhash64(0, gkg_record_id)").collect()
        )
    ]
    counts = has_theme.T @ np.eye(3)[np.mod(id_hashes, 3)]
    n_themes = has_theme.sum(axis=1, keepdims=True)
    for _ in range(3):
        theme_probs = (counts + 0.05) / (counts + 0.05).sum(axis=0)
        likelihoods = np.exp(has_theme @ np.log(theme_probs))
        responsibilities = (
            theme_probs
            * (n_themes * likelihoods / likelihoods.sum(axis=1, keepdims=True) + 0.1)[
                :, None
            ]
        )
        responsibilities *= has_theme[..., None] / responsibilities.sum(
            axis=2, keepdims=True
        )
        counts = responsibilities.sum(axis=0)
    actual = [
        row.weight
        for row in sorted(
            fit_topic_model(articles, n_topics=3, n_iterations=2).collect()
        )
    ]
    assert actual == pytest.approx(
        ((responsibilities.sum(axis=1) + 0.1) / (n_themes + 0.3)).ravel().tolist()
    )
