"""Corpus directory fixtures for end-to-end query tests."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

TABLES = ("documents", "pages", "labels", "embeddings")


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory, sample_dir):
    corpus_dir = tmp_path_factory.mktemp("empty_corpus")
    for name in TABLES:
        pq.write_table(
            pq.read_schema(f"{sample_dir}/{name}.parquet").empty_table(),
            corpus_dir / f"{name}.parquet",
        )
    return str(corpus_dir)


@pytest.fixture(scope="session")
def gappy_corpus(tmp_path_factory, sample_dir):
    """Copy the sample corpus, injecting nulls into every non-ID column."""
    corpus_dir = tmp_path_factory.mktemp("gappy_corpus")
    for name in TABLES:
        table = pq.read_table(f"{sample_dir}/{name}.parquet")
        rows = table.to_pylist()
        for i, column in enumerate(table.column_names[1:]):
            for row in rows[i + 1 :: 37]:
                row[column] = None
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), corpus_dir / f"{name}.parquet"
        )
    return str(corpus_dir)
