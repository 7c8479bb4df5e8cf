"""Tests for the DataFrame operators against brute-force results on skewed input."""

import random
import statistics
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from newsweir.operators import joins, pairs
from newsweir.operators.itemsets import find_frequent_itemsets
from newsweir.operators.keys import semi_join_keys, anti_join_keys
from newsweir.operators.ranking import exact_median, with_cumulative_counts
from newsweir.operators.sizes import BROADCAST_SETTING, measure
from tests.building import article, make_articles_df, make_df, settings
from tests.comparing import get_physical_plan


def test_cumulative_counts_are_exact_when_ties_span_partitions(spark, as_if_huge):
    rng = random.Random(2)
    rows = [
        (n, rng.choice("aaaaaaaabc"), rng.choice([5] * 20 + list(range(9))))
        for n in range(500)
    ]
    ranked = with_cumulative_counts(
        make_df(spark, "id int, key string, x int", rows),
        ["key"],
        "x",
        spread_by=["id"],
    )
    groups = {key: [x for _, row_key, x in rows if row_key == key] for key in "abc"}
    actual = ranked.collect()
    assert len(actual) == len(rows)
    for row in actual:
        assert (row.n_at_most, row.n_group) == (
            sum(x <= row.x for x in groups[row.key]),
            len(groups[row.key]),
        )
    medians = dict(ranked.groupBy("key").agg(exact_median("x")).collect())
    assert medians == {key: statistics.median(values) for key, values in groups.items()}


def make_skewed_df(spark, hot_key):
    key = F.when(F.col("id") % 2 == 0, hot_key).otherwise(F.col("id"))
    return spark.range(6000, numPartitions=6).select("id", key.alias("key"))


@pytest.fixture
def many_tasks(spark, as_if_huge):
    with settings(spark, {"spark.sql.shuffle.partitions": "24"}):
        yield


def collect_with_partition_id(df):
    return df.withColumn("task", F.spark_partition_id()).collect()


def test_group_stats_keep_hot_key_distributed_across_partitions(spark, many_tasks):
    joined = collect_with_partition_id(
        joins.with_group_stats(make_skewed_df(spark, 0), ["key"], size=F.count("*"))
    )
    assert sorted((row.id, row.size) for row in joined) == [
        (n, 1 if n % 2 else 3000) for n in range(6000)
    ]
    assert max(Counter(row.task for row in joined).values()) < 1000


@pytest.mark.parametrize("hot_key", [0, -1, None])
def test_lookup_join_distributes_matched_and_unmatched_hot_keys(
    spark, many_tasks, hot_key
):
    lookup = make_df(
        spark, "key long, label string", [(0, "a"), (0, "b"), (1, "c"), (None, "never")]
    )
    joined = collect_with_partition_id(
        joins.join_lookup(make_skewed_df(spark, hot_key), lookup, ["key"], "left")
    )
    expected_counts = (
        {"a": 3000, "b": 3000, None: 2999} if hot_key == 0 else {None: 5999}
    )
    assert Counter(row.label for row in joined) == expected_counts | {"c": 1}
    assert max(Counter(row.task for row in joined).values()) < len(joined) / 4


def test_lookup_is_broadcast_only_within_threshold(spark):
    df = make_skewed_df(spark, 0)
    lookup = spark.range(100).select(
        F.col("id").alias("key"), F.array(F.lit("x" * 1000))
    )
    for threshold, is_salted in ((50_000, True), (200_000, False)):
        with settings(spark, {BROADCAST_SETTING: str(threshold)}):
            assert (
                "salt"
                in get_physical_plan(
                    joins.join_lookup(df, lookup.toDF("key", "texts"), ["key"])
                )
            ) == is_salted


@pytest.mark.parametrize("limit", [100_000, 100])
def test_semi_and_anti_joins_are_exact_with_and_without_broadcast(spark, limit):
    target_df = spark.range(100_000).select(F.hex("id").alias("key"))
    source_df = spark.range(0, 200_000, 100).select(F.hex("id").alias("key"), "id")
    keys = source_df.select("key")
    with settings(spark, {BROADCAST_SETTING: str(limit)}):
        assert semi_join_keys(target_df, keys, measure(keys)).count() == 1000
        unmatched_rows = anti_join_keys(
            source_df, target_df, keys, measure(keys)
        ).collect()
    assert sorted(row.id for row in unmatched_rows) == list(
        range(100_000, 200_000, 100)
    )


def random_lists(seed, n_values, longest):
    rng = random.Random(seed)
    values = [*map(str, range(n_values)), "", None]
    return [rng.choices(values, k=rng.randint(0, longest)) for _ in range(40)]


@pytest.mark.parametrize("plan", [None, "as_if_huge"])
def test_frequent_itemsets_match_brute_force(spark, request, plan):
    if plan:
        request.getfixturevalue(plan)
    theme_lists = random_lists(4, n_values=7, longest=11)
    articles = make_articles_df(
        spark, *[article(n, theme_codes=values) for n, values in enumerate(theme_lists)]
    )
    transactions = [sorted(set(filter(None, values))) for values in theme_lists]
    counts = Counter(
        itemset
        for values in transactions
        for size in range(2, 8)
        for itemset in combinations(values, size)
    )
    actual = [
        (tuple(sorted(itemset)), n)
        for itemset, n in find_frequent_itemsets(articles, "theme_codes", 5).collect()
    ]
    assert sorted(actual) == sorted(
        (itemset, n) for itemset, n in counts.items() if n >= 5
    )
    assert max(len(itemset) for itemset, _ in actual) >= 4


def test_transaction_with_all_frequent_items_is_not_expanded_into_subsets(spark):
    values = [f"T{n}" for n in range(300)]
    theme_pairs = [sorted(values[i : i + 2]) for i in range(0, 300, 2)]
    theme_lists = [values, *theme_pairs]
    articles = make_articles_df(
        spark, *[article(n, theme_codes=themes) for n, themes in enumerate(theme_lists)]
    )
    actual = find_frequent_itemsets(articles, "theme_codes", 2).collect()
    assert sorted((sorted(itemset), n) for itemset, n in actual) == sorted(
        (pair, 2) for pair in theme_pairs
    )


def test_tiled_cooccurrence_counts_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(pairs, "TILE", 3)
    theme_lists = random_lists(3, n_values=60, longest=12)
    articles = make_articles_df(
        spark, *[article(n, theme_codes=values) for n, values in enumerate(theme_lists)]
    )
    counts = Counter(
        pair
        for values in theme_lists
        for pair in combinations(sorted(set(filter(None, values))), 2)
    )
    for min_count in (1, 2):
        actual = pairs.count_cooccurrences(articles, "theme_codes", min_count).collect()
        assert sorted(actual) == sorted(
            (*pair, n) for pair, n in counts.items() if n >= min_count
        )
