"""End-to-end tests for the corpus queries and pipeline."""

import hashlib
import re
import zlib
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import duckdb
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from newsweir.llm import expected, queries
from newsweir.llm.__main__ import main
from newsweir.llm.pii.rules import KINDS, match_rules
from newsweir.llm.recipe import TOKENIZER
from newsweir.llm.tokenizing import resolve_tokenizer_path
from newsweir.scratch import materialize, tidy
from tests.building import read_rows
from tests.comparing import Result, assert_same_rows
from tests.llm.building import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_clashing_columns,
)

QUERIES = queries.QUERIES | {"pipeline": corpus_pipeline.run}


def run_all_queries(spark, corpus_dir):
    def run_query(query):
        with tidy():
            return Result.of(query(spark, corpus_dir))

    with ThreadPoolExecutor(max_workers=4) as pool:
        return {name: pool.submit(run_query, query) for name, query in QUERIES.items()}


@pytest.fixture(scope="module")
def on_empty(spark, empty_corpus):
    return run_all_queries(spark, empty_corpus)


@pytest.fixture(scope="module")
def result_of(spark, gappy_corpus):
    futures = run_all_queries(spark, gappy_corpus)
    return lambda name: futures[name].result()


@pytest.fixture(scope="module")
def texts(gappy_corpus):
    return {
        row["doc_id"]: row["text"] or "" for row in read_rows(gappy_corpus, "documents")
    }


@pytest.fixture
def stated(gappy_corpus, texts):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{gappy_corpus}/documents.parquet").create_view(
            "documents"
        )
        held_out = [zlib.crc32(str(doc_id).encode()) % 10 == 0 for doc_id in texts]
        connection.register(
            "folds", pa.table({"doc_id": list(texts), "held_out": held_out})
        )
        yield lambda sql: connection.sql(sql).fetchall()


@pytest.mark.parametrize("name", QUERIES)
def test_empty_input_returns_no_rows_with_same_schema(on_empty, result_of, name):
    assert on_empty[name].result()[:2] == (result_of(name).dtypes, [])
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", result_of(name).plan
    )


@pytest.mark.parametrize(
    "name", ["quality_cotraining", "language_id", "simhash_near_dedup", "personal_data"]
)
def test_returns_one_row_per_document(result_of, texts, name):
    assert sorted(row.doc_id for row in result_of(name).rows) == sorted(texts)


def test_exact_dedup_matches_reference_sql(result_of, stated):
    assert_same_rows(
        result_of("exact_dedup").rows, stated(expected.EXACT_DUPLICATES_SQL)
    )


def test_cli_writes_query_result(spark, gappy_corpus, result_of, tmp_path):
    main(["hamming_top_k", "--data", gappy_corpus, "--output", f"{tmp_path}/out"])
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/out").collect(), result_of("hamming_top_k").rows
    )


def test_fingerprints_are_sixteen_hex_digits(result_of):
    assert all(
        re.fullmatch("[0-9a-f]{16}", row.fingerprint)
        for row in result_of("simhash_near_dedup").rows
    )


def test_baseline_matches_reference_sql_and_model_scores_higher_on_holdout(
    result_of, stated
):
    rows = result_of("ngram_scoring").rows
    assert_same_rows([row[:-1] for row in rows], stated(expected.BASELINE_SCORES_SQL))
    assert sum(row.score - row.base_score for row in rows if row.held_out) > 0


def test_source_mixing_is_within_half_a_document_of_each_target(result_of, stated):
    rows = result_of("source_mixing").rows
    assert_same_rows([row[:3] for row in rows], stated(expected.SOURCE_SIZES_SQL))
    targets = {row.source: row.target for row in rows}
    assert sum(targets.values()) == pytest.approx(sum(row["size"] for row in rows))
    for source, target in targets.items():
        source_rows = [row for row in rows if row.source == source]
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row["size"] for row in source_rows) / 2
        )


def test_rule_based_pii_spans_are_counted_hashed_and_preserved(result_of, texts):
    for row in result_of("personal_data").rows:
        spans = match_rules(texts[row.doc_id])
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert [row[f"n_{kind}"] for kind in KINDS] == [
            sum(span.kind == kind for span in spans) for kind in KINDS
        ]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row.spans.split(","))


def test_null_html_pages_become_revisits_of_highest_page_id(result_of, gappy_corpus):
    null_html_ids = [
        row["page_id"]
        for row in read_rows(gappy_corpus, "pages")
        if row["html"] is None
    ]
    revisits = {
        row.page_id: row.refers_to
        for row in result_of("warc_round_trip").rows
        if row.record_type == "revisit"
    }
    assert revisits == dict.fromkeys(sorted(null_html_ids)[:-1], max(null_html_ids))


def test_packing_matches_token_checksums_and_uses_near_minimum_sequences(
    result_of, texts
):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(TOKENIZER))
    expected_rows = []
    for doc_id, text in texts.items():
        token_ids = tokenizer.encode(text, add_special_tokens=False).ids + [1]
        for piece, start in enumerate(range(0, len(token_ids), 4096)):
            token_bytes = b"".join(
                token.to_bytes(4, "little") for token in token_ids[start : start + 4096]
            )
            expected_rows.append(
                (doc_id, piece, start, len(token_bytes) // 4, zlib.crc32(token_bytes))
            )
    rows = result_of("best_fit_packing").rows
    assert_same_rows([row[:5] for row in rows], expected_rows)
    assert (
        len({row.sequence_id for row in rows})
        <= -(-sum(row.length for row in rows) // 4096) + 1
    )


def test_pipeline_packs_only_documents_retained_upstream(result_of, texts):
    packed_counts = Counter(
        row.doc_id for row in result_of("pipeline").rows if row.piece == 0
    )
    components = {
        row.doc_id: row.component_id for row in result_of("simhash_near_dedup").rows
    }
    assert set(packed_counts) <= {
        row.doc_id
        for row in result_of("exact_dedup").rows
        if row.kept and texts[row.doc_id]
    }
    assert (
        len({components[doc_id] for doc_id in packed_counts})
        == len(packed_counts)
        > len(texts) / 3
    )
    assert 1 < max(packed_counts.values()) <= 3


def test_stages_handle_edge_cases_and_preserve_input_columns(spark, empty_corpus):
    long_text = generate_text(1, 5000)
    other_text = generate_text(4, 5000)
    rows = [
        *EDGE_CASE_ROWS[:3],
        (1, long_text),
        (1, long_text),
        (2, f" {long_text}"),
        (3, f"{long_text} and"),
        (None, other_text, None, None),
    ]
    docs_df, ids_by_stage = with_clashing_columns(documents(spark, rows)), {}
    input_dtypes = docs_df.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = materialize(stage(spark, docs_df, empty_corpus))
        ids_by_stage[name] = Counter(row.doc_id for row in docs_df.collect())
    assert ids_by_stage["language_id"] == {1: 2, 2: 1, 3: 1, None: 1}
    assert ids_by_stage["exact_dedup"] == {2: 1, 3: 1, None: 1}
    assert (
        ids_by_stage["simhash_near_dedup"]
        == ids_by_stage["source_mixing"]
        == {2: 1, None: 1}
    )
    assert set(ids_by_stage["best_fit_packing"]) == {2, None}
