"""Tests for feed readers and store tables."""

import json
from collections import Counter
from contextvars import Context
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from newsweir import scratch
from newsweir.functions.periods import Grain
from newsweir.functions.relevance import Relevance
from newsweir.plans.loads import jobs
from newsweir.plans.parsing.export import articles_json_export
from newsweir.sources import json_export, schemas
from newsweir.sources.archive import FeedArchive
from newsweir.sources.feed import (
    normalize_feed,
    connect_feed,
    extract,
    extract_batches,
    read_feed,
    write_feed_by_day,
)
from newsweir.sources.snapshot import Snapshot
from newsweir.sources.store import KeyConstraintError
from tests.building import (
    article,
    make_articles_df,
    make_feed_df,
    make_df,
    make_feed_row,
    read_rows,
)
from tests.comparing import get_physical_plan

JANUARY = date(2020, 1, 1), date(2020, 2, 1)


def collect_first_column(df):
    return sorted(row[0] for row in df.collect())


def test_relevance_filter_matches_country_or_outlet(spark):
    hosts = {
        "local": "a.cl",
        "club": "a.club",
        "upper": "A.CL",
        "foreign": "a.example",
        "none": None,
    }
    rows = [make_feed_row(name, sourcecommonname=host) for name, host in hosts.items()]
    feed_df = make_feed_df(
        spark,
        *rows,
        make_feed_row(
            "feature", sourcecommonname=None, v2locations="1#X#QB#QB##1#1#CI#3"
        )
    )
    assert collect_first_column(extract(feed_df, *JANUARY)) == [
        "club",
        "feature",
        "local",
    ]
    assert collect_first_column(
        extract(feed_df, *JANUARY, Relevance(strict_outlets=True))
    ) == ["feature", "local", "upper"]
    assert collect_first_column(
        extract(feed_df, *JANUARY, Relevance("QB", ".example"))
    ) == ["feature", "foreign"]


def test_end_date_is_included_only_with_inclusive_end(spark):
    feed_df = make_feed_df(
        spark,
        make_feed_row("before", "2019-12-31"),
        make_feed_row("start", "2020-01-01"),
        make_feed_row("end", "2020-02-01"),
    )
    assert collect_first_column(extract(feed_df, *JANUARY)) == ["start"]
    assert collect_first_column(extract(feed_df, *JANUARY, inclusive_end=True)) == [
        "end",
        "start",
    ]


def test_archive_overwrites_only_delivered_date_partitions(spark, tmp_path):
    archive = FeedArchive(spark, str(tmp_path))
    archive.deliver(
        make_feed_df(
            spark,
            make_feed_row("stays", "2020-01-15", v2themes=""),
            make_feed_row("goes", "2020-02-15"),
        ),
        1,
    )
    for _ in range(2):
        archive.deliver(
            make_feed_df(
                spark,
                make_feed_row("twice", "2020-02-15"),
                make_feed_row("twice", "2020-02-15"),
            ),
            2,
        )
    feed_df = read_feed(spark, str(tmp_path))
    assert sorted(feed_df.select("gkgrecordid", "v2themes").collect()) == [
        ("stays", ""),
        ("twice", None),
        ("twice", None),
    ]
    for file in tmp_path.glob("ingest_date=2020-02-15/*/*.parquet"):
        file.write_text("made up: not a Parquet file")
    assert collect_first_column(extract(feed_df, *JANUARY)) == ["stays"]


def test_date_partitions_outside_batches_are_pruned(spark, tmp_path):
    source_df = make_feed_df(
        spark,
        make_feed_row("a", "2020-01-15"),
        make_feed_row("b", "2020-02-15"),
        make_feed_row("c", "2020-03-15"),
    )
    write_feed_by_day(source_df, str(tmp_path))
    (tmp_path / "ingest_date=2020-02-15" / "broken.parquet").write_text(
        "made up: not a Parquet file"
    )
    feed_df = read_feed(spark, str(tmp_path))
    assert collect_first_column(extract(feed_df, *JANUARY)) == ["a"]
    assert collect_first_column(
        extract_batches(feed_df, Grain.MONTH, [date(2020, 1, 1), date(2020, 3, 1)])
    ) == ["a", "c"]
    assert "StringContains(v2locations,#CI#)" in get_physical_plan(
        extract(feed_df, *JANUARY)
    )


def test_typed_source_columns_are_cast_to_string(spark):
    typed_df = make_df(
        spark,
        "DATE double, SourceCollectionIdentifier long",
        [(20200115120000.0, 1), (float("nan"), None)],
    )
    other_columns = {
        name.upper(): F.lit("x")
        for name in schemas.RAW_COLUMNS
        if name not in map(str.lower, typed_df.columns)
    }
    feed_df = normalize_feed(
        typed_df.withColumns(other_columns).withColumn("filed", F.lit("2020-01-15")),
        "filed",
    )
    assert feed_df.dtypes == make_feed_df(spark).dtypes
    assert [row[1:3] for row in feed_df.collect()] == [
        ("20200115120000", "1"),
        (None, None),
    ]


@pytest.mark.parametrize("source_format", ["orc", "json", "parquet"])
def test_feed_is_identical_across_source_formats(
    spark, awkward_dir, tmp_path, source_format
):
    feed_df = Snapshot(spark, awkward_dir).feed()
    path = str(tmp_path / "feed")
    feed_df.toDF(*map(str.upper, schemas.RAW_COLUMNS), "filed").write.save(
        path, source_format
    )
    assert Counter(
        connect_feed(spark, path, source_format, "filed").collect()
    ) == Counter(feed_df.collect())


def test_initialize_store_creates_empty_tables_with_metadata(store):
    jobs.initialize_store(store)
    assert all(
        table.exists() and table.read().isEmpty() for table in store.tables.values()
    )
    assert store.articles.read().schema == schemas.ARTICLES
    assert len(schemas.ARTICLES) == 17 and all(
        field.metadata["comment"] for field in schemas.ARTICLES
    )
    assert json.loads(Path(store.articles.current_folder(), "_table.json").read_text())[
        "description"
    ]


def test_column_comments_are_persisted_in_parquet(spark, store):
    store.adopt("articles", make_articles_df(spark, article("a")))
    jobs.initialize_store(store)
    assert collect_first_column(store.articles.read()) == ["a"]
    assert (
        spark.read.parquet(store.articles.current_folder()).schema["url"]
        == schemas.ARTICLES["url"]
    )


@pytest.mark.parametrize("keys", [["a", "a"], ["a", None]])
def test_duplicate_or_null_keys_are_rejected(spark, store, keys):
    with pytest.raises(KeyConstraintError):
        store.adopt(
            "articles",
            make_articles_df(spark, *[article("", gkg_record_id=key) for key in keys]),
        )
    assert not store.articles.exists()


def test_imported_control_rows_preserve_types(spark, store, sample_dir):
    store.adopt("batch_control", Snapshot(spark, sample_dir).control(Grain.MONTH))
    actual = pq.read_table(store.control[Grain.MONTH].current_folder())
    assert actual.equals(pq.read_table(Path(sample_dir, "batch_control.parquet")))


def test_failed_overwrite_leaves_table_unchanged(spark, store):
    store.staging.replace(make_feed_df(spark, make_feed_row("kept")))
    with pytest.raises(Exception, match="disk full"):
        store.staging.replace(
            store.staging.read().withColumn(
                "date", F.raise_error("disk full").cast("string")
            )
        )
    assert collect_first_column(store.staging.read()) == ["kept"]
    store.staging.replace(make_feed_df(spark, make_feed_row("next")))
    assert collect_first_column(store.staging.read()) == ["next"]


def test_time_range_read_prunes_month_partitions(spark, store):
    timestamps = [
        datetime(2019, 12, 31),
        datetime(2020, 1, 9),
        datetime(2020, 1, 31, 23),
        datetime(2020, 2, 1),
        None,
    ]
    store.articles.replace(
        make_articles_df(
            spark,
            *[
                article(i, published_at=timestamp)
                for i, timestamp in enumerate(timestamps)
            ]
        )
    )
    Path(
        store.articles.current_folder(), "published_month=2019-12-01", "broken.parquet"
    ).write_text("made up")
    assert collect_first_column(
        store.articles.read(date(2020, 1, 10), date(2020, 2, 1))
    ) == ["2"]
    assert store.articles.last_published_day() == date(2020, 2, 1)


def test_live_store_can_be_read_as_snapshot(spark, store):
    store.articles.replace(make_articles_df(spark, article("a")))
    assert collect_first_column(Snapshot(spark, store.root).articles()) == ["a"]
    assert (
        collect_first_column(Snapshot(spark, store.root).articles(start=JANUARY[1]))
        == []
    )


@pytest.mark.parametrize("file_format", json_export.FORMATS)
def test_export_round_trip_is_lossless(spark, awkward_dir, tmp_path, file_format):
    articles_df = Snapshot(spark, awkward_dir).articles()
    path = str(tmp_path / "export")
    json_export.write_export(articles_df, path, file_format)
    restored_df = json_export.restore_articles(
        json_export.read_export(spark, path, file_format)
    )
    assert sorted(restored_df.collect()) == sorted(articles_df.collect())


def test_exported_json_is_readable_without_spark(spark, awkward_dir):
    exported_by_id = {
        row.gkg_record_id: row
        for row in articles_json_export(spark, awkward_dir).collect()
    }
    for stored_row in read_rows(awkward_dir, "stored_articles"):
        row = exported_by_id.pop(stored_row["gkg_record_id"])
        for column, json_text, size in zip(json_export.JSON_COLUMNS, row[1:5], row[5:]):
            if stored_row[column] is None:
                assert (json_text, size) == (None, None)
            else:
                assert (json.loads(json_text, parse_float=Decimal), size) == (
                    stored_row[column],
                    len(stored_row[column]),
                )
    assert not exported_by_id


def test_cluster_session_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.new_folder(SimpleNamespace(conf={}, sparkContext=context), "step")


def test_local_session_falls_back_to_temporary_checkpoint_dir():
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    scratch_dir = Context().run(
        scratch.new_folder, SimpleNamespace(conf={}, sparkContext=context), "step"
    )
    assert (
        Path(scratch_dir).parent == Path(checkpoint_dirs[-1])
        and Path(checkpoint_dirs[-1]).is_dir()
    )


def test_scratch_tables_use_configured_checkpoint_dir():
    session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs://shared/work/"}, sparkContext=None
    )
    assert (
        Context()
        .run(scratch.new_folder, session, "step")
        .startswith("hdfs://shared/work/newsweir-step-")
    )


def test_scratch_cleanup_removes_only_dirs_created_in_scope(spark):
    outer_df = scratch.materialize(spark.range(3))
    with scratch.tidy():
        file = Path(
            scratch.materialize(spark.range(3)).inputFiles()[0].removeprefix("file://")
        )
        assert file.exists()
    assert not file.exists() and outer_df.count() == 3
