"""Test data mixing: exact splitting tree quotas, per-source targets and the sampled output."""

from collections import Counter

import numpy as np
import pytest

from newsweir.llm.mixing import cyclic_weights, plan_mix
from newsweir.llm.splitting_tree import draw_blocks, leaf_quotas, permute
from tests.building import LARGE_SCALE_SETTINGS, settings
from tests.comparing import assert_same_rows
from tests.llm.building import EDGE_CASE_ROWS, documents, with_clashing_columns

SOURCES = ["hot"] * 600 + ["tiny"] * 20 + [None] * 180 + ["unweighed"] * 200
ROWS = [(n, "word " * (5, 15)[n % 2], "en", source) for n, source in enumerate(SOURCES)]


def weights(spark):
    return spark.createDataFrame(
        [("hot", 1.0), ("tiny", 4.0), (None, 1.0), ("absent", 9.0)],
        ["source", "weight"],
    )


def plan_small_block_mix(docs):
    return plan_mix(
        docs, weights(docs.sparkSession), block_words=50, blocks_per_shard=40
    )


@pytest.mark.parametrize("size", [1, 2, 3, 16, 17, 1000])
def test_permute_returns_each_index_once(size):
    assert sorted(
        permute(np.arange(size), np.full(size, size), np.full(size, 7))
    ) == list(range(size))


@pytest.mark.parametrize("n_shards", [1, 7, 64])
def test_blocks_are_partitioned_evenly_across_shards(n_shards):
    quotas = np.array([500, 0, 3, 97])
    shards = [
        list(zip(*draw_blocks(quotas, shard, n_shards, seed=1)))
        for shard in range(n_shards)
    ]
    assert sorted(sum(shards, [])) == [
        (source, block) for source, quota in enumerate(quotas) for block in range(quota)
    ]
    assert max(map(len, shards)) - min(map(len, shards)) <= 1


def test_shard_quotas_follow_hypergeometric_distribution():
    counts = [
        leaf_quotas(np.array([300, 700]), 3, 5, seed)[1][0] for seed in range(2000)
    ]
    assert np.mean(counts) == pytest.approx(200 * 0.3, rel=0.01)
    assert np.var(counts) == pytest.approx(200 * 0.3 * 0.7 * 800 / 999, rel=0.1)


def test_cyclic_weights_follow_code_point_order_with_nulls_last(spark):
    docs = documents(
        spark,
        [
            (1, "", "en", source)
            for source in ["😀", None, "￮", "s10", "s2", "S3", "s2"]
        ],
    )
    expected = {"S3": 5, "s10": 2, "s2": 1, "￮": 5, "😀": 2, None: 1}
    assert dict(cyclic_weights(docs, (5, 2, 1)).collect()) == expected


def test_redistributes_shortfall_to_other_sources(spark):
    summary = plan_small_block_mix(documents(spark, ROWS)).summary().collect()
    targets = {"hot": 4700, "tiny": 600, None: 4700, "unweighed": 0}
    assert (
        len(summary) == len(ROWS)
        and {row.source: row.target for row in summary} == targets
    )
    for source, target in targets.items():
        source_rows = [row for row in summary if row.source == source]
        assert abs(sum(row.taken for row in source_rows) - target) <= 15 / 2
        repeats = {row.taken / row["size"] for row in source_rows}
        assert max(repeats) <= 3 and max(repeats) - min(repeats) <= 1


def test_short_documents_fill_quota_when_long_ones_exceed_it(spark):
    sizes = [1000] * 10 + [10] * 100
    docs = documents(
        spark, [(n, "word " * size, "en", "hot") for n, size in enumerate(sizes)]
    )
    summary = plan_mix(docs, weights(spark), share=0.03).summary().collect()
    assert sum(row.taken for row in summary) == summary[0].target == 330


def test_shards_contain_sampled_documents_with_sources_interleaved(spark):
    docs = with_clashing_columns(documents(spark, ROWS))
    mix = plan_small_block_mix(docs)
    mixed_rows = mix.apply(docs, shard_column="part").collect()
    assert Counter(row.doc_id for row in mixed_rows) == Counter(
        {r.doc_id: len(r.shards) for r in mix.summary().collect()}
    )
    assert {row.shard for row in mixed_rows} == {"mine"} and {
        row.part for row in mixed_rows
    } == set(range(5))
    sources = [row.source for row in mixed_rows if row.part == 0]
    assert sum(a != b for a, b in zip(sources, sources[1:])) > len(sources) / 3


def test_mix_plan_is_independent_of_partitioning(spark):
    expected = plan_small_block_mix(documents(spark, ROWS)).draws.collect()
    with settings(spark, LARGE_SCALE_SETTINGS | {"spark.sql.shuffle.partitions": "9"}):
        assert_same_rows(
            plan_small_block_mix(
                documents(spark, ROWS[::-1]).repartition(5)
            ).draws.collect(),
            expected,
        )


def test_single_source_mix_samples_each_non_blank_edge_case_row_once(spark):
    docs = documents(
        spark, [(doc_id, text, lang, None) for doc_id, text, lang, _ in EDGE_CASE_ROWS]
    )
    mixed_df = plan_mix(docs, cyclic_weights(docs, [1])).apply(docs)
    assert_same_rows(
        mixed_df.select("doc_id").collect(),
        [(903,), (904,), (905,), (905,), (None,), (-7,)],
    )
