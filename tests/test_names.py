"""Tests for name clustering and entity resolution. All names are fictional."""

import random
from collections import Counter

import pytest

from newsweir.plans.names.resolution import entity_resolution, resolve_entities
from newsweir.plans.names.variants import cluster_spellings, name_variant_clusters
from tests import graphs
from tests.building import (
    LARGE_SCALE_SETTINGS,
    article,
    make_articles_df,
    read_rows,
    settings,
    get_distinct_values,
)


def are_linked(a, b):
    short, long = sorted((a.lower(), b.lower()), key=len)
    if short == long or len(short) < 8 or len(long) - len(short) > 1:
        return short == long
    mismatch_index = next(
        (i for i, chars in enumerate(zip(short, long)) if chars[0] != chars[1]),
        len(short),
    )
    return (
        short[mismatch_index + (len(short) == len(long)) :]
        == long[mismatch_index + 1 :]
    )


def assert_clusters_match_brute_force(actual, articles):
    counts = Counter(
        name
        for row in articles
        for name in get_distinct_values(row, "organization_names")
    )
    clusters = graphs.find_connected_components(
        counts, [(a, b) for a in counts for b in counts if a < b and are_linked(a, b)]
    )
    expected = [
        (
            name,
            counts[name],
            min(cluster, key=lambda other: (-counts[other], other)),
            len(cluster),
        )
        for cluster in clusters
        for name in cluster
    ]
    assert sorted(actual) == sorted(expected)


def test_sample_clusters_match_brute_force(spark, sample_dir):
    actual = name_variant_clusters(spark, sample_dir).collect()
    assert_clusters_match_brute_force(actual, read_rows(sample_dir, "stored_articles"))


def test_fuzzy_matching_is_transitive_and_excludes_transpositions_and_short_names(
    spark,
):
    chain = ["x" * n + "y" * (10 - n) for n in range(11)]
    names = [
        *chain,
        "abcdefgh",
        "abcdefhg",
        "abcdefg",
        "ABCDEFG",
        "abcdefghi",
        "zabcdefgh",
        "𝟚bcdefgh",
        "",
        None,
    ]
    rows = [
        article(n, organization_names=[name, name])
        for n, name in enumerate([*names, "abcdefghi"])
    ]
    assert_clusters_match_brute_force(
        cluster_spellings(make_articles_df(spark, *rows)).collect(), rows
    )


def test_very_long_names_match_at_edit_distance_one(spark):
    name = "".join(random.Random(0).choices("abcdefgh", k=100_000))
    names = [
        name,
        name,
        name[:50_000] + "z" + name[50_001:],
        name[:70_000] + name[70_001:],
    ]
    articles = make_articles_df(
        spark,
        *[article(n, organization_names=[variant]) for n, variant in enumerate(names)],
    )
    assert [row[2:] for row in cluster_spellings(articles).collect()] == [(name, 3)] * 3
    assert [
        row.entity_name for row in sorted(resolve_entities(articles).collect())
    ] == [name, name, names[2], name]


def test_different_people_with_similar_names_are_not_merged(spark):
    cases = [
        ("Gabriel Soto", "sport", 4, "Gabriel Soto"),
        ("Gabriela Soto", "mining", 1, "Gabriela Soto"),
        ("Daniel Quenzor", "sport", 2, "Daniel Quenzor"),
        ("Daniela Quenzor", "mining", 20, "Daniela Quenzor"),
        ("Danela Quenzor", "mining", 1, "Daniela Quenzor"),
        ("Juan Perez Sr.", "banking", 3, "Juan Perez Sr."),
        ("Juan Perez Jr.", "sport", 4, "Juan Perez Jr."),
        ("Juan Perez", "banking", 6, "Juan Perez Sr."),
    ]
    rows = [
        article(f"{name}/{n}", person_names=[name], theme_codes=["NEWS", topic])
        for name, topic, count, _ in cases
        for n in range(count)
    ]
    resolved = resolve_entities(make_articles_df(spark, *rows)).collect()
    assert {(row.name, row.entity_name) for row in resolved} == {
        (name, entity) for name, *_, entity in cases
    }


@pytest.fixture(scope="module")
def entity_of(spark):
    """Resolve entities in a small dataset and map each (name, topic) to its (entity_id, entity_name)."""
    article_counts = {
        ("Minera Torvalque", "mining"): 30,
        ("MINERA  TORVALQUE, S.A.", "mining"): 2,
        ("Minera Torvale", "mining"): 1,
        ("Torvalque", "mining"): 3,
        ("Minera Torvalqe", "theatre"): 6,
        ("Banco Norte", "finance"): 10,
        ("Seguros Norte", "finance"): 10,
        ("Norte", "finance"): 3,
        ("Club Andino", "sport"): 10,
        ("Andino", "finance"): 3,
        ("Escuela Rural 12", "school"): 10,
        ("Escuela Rural 1", "school"): 1,
        ("Ana Quenzor", "sport"): 12,
        ("Ana Quenzor", "finance"): 8,
    }
    rows = [
        article(
            f"{topic}/{name}/{n}",
            organization_names=[name],
            theme_codes=["NEWS", f"{topic}_1", f"{topic}_2"],
        )
        for (name, topic), count in article_counts.items()
        for n in range(count)
    ]
    rows.append(article("person", person_names=["Minera Torvalque", None, ""]))
    resolved = resolve_entities(make_articles_df(spark, *rows)).collect()
    assert len(resolved) == len(rows)
    entities = {
        ((row.name, row.gkg_record_id.split("/")[0]), (row.entity_id, row.entity_name))
        for row in resolved
    }
    assert len(entities) == len(article_counts) + 1
    return dict(entities)


def test_suffixed_misspelt_and_shortened_variants_resolve_to_same_entity(entity_of):
    for name in (
        "Minera Torvalque",
        "MINERA  TORVALQUE, S.A.",
        "Minera Torvale",
        "Torvalque",
    ):
        assert entity_of[name, "mining"] == (
            "organization:minera torvalque#1",
            "Minera Torvalque",
        )


def test_names_are_not_merged_when_ambiguous_or_topic_number_or_type_differs(entity_of):
    assert len({entity_id for entity_id, _ in entity_of.values()}) == len(entity_of) - 3


def test_entities_with_same_name_are_numbered_by_article_count(entity_of):
    assert entity_of["Ana Quenzor", "sport"][0] == "organization:ana quenzor#1"
    assert entity_of["Ana Quenzor", "finance"][0] == "organization:ana quenzor#2"


def get_top_organization_for_theme(articles, theme):
    matching_rows = [row for row in articles if theme in row["theme_codes"]]
    return Counter(
        name
        for row in matching_rows
        for name in get_distinct_values(row, "organization_names")
    ).most_common(1)[0][0]


def test_organizations_with_same_name_are_disambiguated(spark, sample_dir):
    rows = read_rows(sample_dir, "stored_articles")
    masked_names = {
        get_top_organization_for_theme(rows, "MINING_COPPER"),
        get_top_organization_for_theme(rows, "SPORT_LEAGUE"),
    }
    ground_truth = {}
    for row in rows:
        if (
            len(
                mentioned := masked_names
                & get_distinct_values(row, "organization_names")
            )
            == 1
        ):
            ground_truth[row["gkg_record_id"]] = mentioned.pop()
            row["organization_names"] = [
                "Shared" if name in masked_names else name
                for name in row["organization_names"]
            ]
    resolved = resolve_entities(make_articles_df(spark, *rows)).collect()
    assignment_counts = Counter(
        (row.entity_id, ground_truth[row.gkg_record_id])
        for row in resolved
        if row.name == "Shared"
    )
    (first, n_first), (second, n_second) = assignment_counts.most_common(2)
    assert first[0] != second[0] and first[1] != second[1]
    assert n_first + n_second >= 0.8 * len(ground_truth)
    assert {
        row.entity_name for row in resolved if not row.entity_id.endswith("#1")
    } == {"Shared"}


def test_every_edge_case_mention_is_resolved_exactly_once(spark, awkward_dir):
    mentions = [
        (row["gkg_record_id"], entity_type, name)
        for row in read_rows(awkward_dir, "stored_articles")
        for entity_type in ("organization", "person")
        for name in get_distinct_values(row, f"{entity_type}_names")
    ]
    assert sorted(
        row[:3] for row in entity_resolution(spark, awkward_dir).collect()
    ) == sorted(mentions)


def test_resolution_is_unchanged_with_large_scale_settings(spark, awkward_dir):
    expected = sorted(entity_resolution(spark, awkward_dir).collect())
    with settings(spark, LARGE_SCALE_SETTINGS):
        assert sorted(entity_resolution(spark, awkward_dir).collect()) == expected
