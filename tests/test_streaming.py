"""Tests for streaming queries with late data, restarts and replayed micro-batches."""

import re
from collections import Counter
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from newsweir.sources import schemas
from newsweir.sources.articles import ArticleTable
from newsweir.sources.feed import write_feed_by_day
from newsweir.streaming import articles, feed
from newsweir.streaming.runtime import replay, start, read_parquet_stream
from newsweir.streaming.upserts import UpsertTable, keep_latest_by_key
from tests.building import (
    make_arrow_table,
    article,
    make_articles_df,
    make_feed_df,
    make_df,
    make_feed_row,
)
from tests.comparing import query_snapshot


class FileStreamHarness:
    """Write files to a source directory and restart the streaming query after each one."""

    def __init__(self, spark, folder, schema, start):
        self.folder = folder / "inbox"
        self.target = str(folder / "store")
        self.schema = schema
        self.folder.mkdir()
        self.start = lambda: start(
            read_parquet_stream(spark, str(self.folder), schema),
            str(folder / "progress"),
            self.target,
        )

    def deliver(self, *rows):
        pq.write_table(
            make_arrow_table(self.schema, rows),
            self.folder / f"{len(list(self.folder.iterdir()))}.parquet",
        )
        self.start().awaitTermination()

    def deliver_and_crash(self, monkeypatch, patch_target, writer_name, *rows):
        """Write the batch, then fail before Spark commits it so that it is replayed on restart."""
        original_write = getattr(patch_target, writer_name)

        def write_then_fail(*args, **kwargs):
            original_write(*args, **kwargs)
            raise OSError("made-up crash")

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="made-up crash"
        ):
            patch.setattr(patch_target, writer_name, write_then_fail)
            self.deliver(*rows)


def test_ingest_keeps_first_arrival_and_replay_is_idempotent(
    spark, tmp_path, store, monkeypatch
):
    harness = FileStreamHarness(spark, tmp_path, schemas.FEED, feed.start_ingest)
    harness.deliver_and_crash(
        monkeypatch,
        feed,
        "insert_batch",
        make_feed_row("a"),
        make_feed_row("a", v2themes="FIRST,1"),
        make_feed_row(None),
    )
    harness.deliver(
        make_feed_row("a", v2themes="LATER_AND_RICHER,1"),
        make_feed_row("b"),
        make_feed_row("foreign", sourcecommonname="x.example"),
    )
    stored_rows = store.articles.read().select("gkg_record_id", "theme_codes").collect()
    assert sorted(stored_rows) == [("a", ["FIRST"]), ("b", [])]
    assert store.quarantine.read().count() == 1


def test_ingest_does_not_scan_existing_articles_and_recovers_from_crash_between_writes(
    spark, tmp_path, store, monkeypatch
):
    store.articles.replace(make_articles_df(spark, article("old")))
    harness = FileStreamHarness(spark, tmp_path, schemas.FEED, feed.start_ingest)
    harness.deliver_and_crash(
        monkeypatch,
        ArticleTable,
        "append_with",
        make_feed_row("a"),
        make_feed_row("old"),
    )
    harness.deliver(make_feed_row("b"))
    original_contents = {
        file: file.read_bytes()
        for file in Path(store.articles.current_folder()).glob("published*/*.parquet")
    }
    for file in original_contents:
        file.write_text("made up: not a Parquet file")
    harness.deliver(
        *[make_feed_row(key, "2023-03-03") for key in ("old", "a", "b", "c")]
    )
    for file, content in original_contents.items():
        file.write_bytes(content)
    assert sorted(row[0] for row in store.articles.read().collect()) == [
        "a",
        "b",
        "c",
        "old",
    ]


def test_ingest_inserts_one_source_record_per_new_id(spark, awkward_dir):
    candidate_rows = query_snapshot(
        awkward_dir,
        """SELECT gkgrecordid, published_at, sourcecommonname, documentidentifier, v2tone FROM relevant
        WHERE reason IS NULL AND gkgrecordid NOT IN (SELECT gkg_record_id FROM stored_articles)""",
    )
    inserted_rows = feed.stream_ingest(spark, awkward_dir).collect()
    assert sorted(row[0] for row in inserted_rows) == sorted(
        {row[0] for row in candidate_rows}
    )
    assert set(inserted_rows) <= set(candidate_rows)


def test_more_complete_duplicate_replaces_stored_record_and_replay_is_idempotent(
    spark, tmp_path, monkeypatch
):
    harness = FileStreamHarness(spark, tmp_path, schemas.FEED, feed.start_best_copy)
    harness.deliver_and_crash(
        monkeypatch, UpsertTable, "upsert", make_feed_row("a"), make_feed_row("a")
    )
    harness.deliver(make_feed_row("a", "2024-01-01", v2themes="RICH,1"))
    best_copy_df = feed.best_copy_table(spark, harness.target).read()
    assert best_copy_df.select("gkgrecordid", "v2themes", "n_copies").collect() == [
        ("a", "RICH,1", 3)
    ]


def test_daily_volume_detects_duplicate_years_later_and_replay_is_idempotent(
    spark, tmp_path, monkeypatch
):
    harness = FileStreamHarness(spark, tmp_path, schemas.FEED, feed.start_daily_volume)
    harness.deliver_and_crash(
        monkeypatch, UpsertTable, "upsert", make_feed_row("a"), make_feed_row("b")
    )
    harness.deliver(make_feed_row("a", ingest_date=date(2024, 1, 1)))
    actual = feed.daily_volume_table(spark, harness.target).read().collect()
    assert actual == [(date(2020, 1, 15), 3, 2, 1, date(2024, 1, 1))]


def test_daily_volume_tolerates_clock_moving_backwards(spark, tmp_path, monkeypatch):
    harness = FileStreamHarness(spark, tmp_path, schemas.FEED, feed.start_daily_volume)
    harness.deliver_and_crash(monkeypatch, UpsertTable, "upsert", make_feed_row("a"))
    offset_log = tmp_path / "progress/offsets/0"
    offset_log.write_text(
        re.sub(
            r'(?<="batchTimestampMs":)\d+',
            lambda match: str(int(match[0]) + 3_600_000),
            offset_log.read_text(),
        )
    )
    offset_log.with_name(".0.crc").unlink()
    harness.deliver(make_feed_row("a"))
    assert feed.daily_volume_table(spark, harness.target).read().first()[1:3] == (2, 1)


def test_late_article_merges_two_episodes(spark, tmp_path):
    def make_articles_at(*hour_offsets):
        timestamps = [
            datetime(2020, 1, 1) + timedelta(hours=offset) for offset in hour_offsets
        ]
        return [
            article(timestamp, published_at=timestamp, organization_names=["Norte"])
            for timestamp in timestamps
        ]

    def get_episode_sizes():
        organization_days_df = articles.organization_days_table(
            spark, harness.target
        ).read()
        return [
            row.n_articles
            for row in articles.sessionize_episodes(organization_days_df).collect()
        ]

    harness = FileStreamHarness(
        spark, tmp_path, schemas.ARTICLES, articles.start_organization_days
    )
    harness.deliver(*make_articles_at(0, 1, 145, 146))
    assert get_episode_sizes() == [2, 2]
    harness.deliver(*make_articles_at(73))
    assert get_episode_sizes() == [5]


def test_compaction_preserves_rows_and_deletes_only_parts_written_by_same_instance(
    spark, tmp_path
):
    def open_table():
        return UpsertTable(
            spark,
            str(tmp_path),
            "key int, value int",
            keep_latest_by_key("key"),
            fan_in=2,
        )

    open_table().upsert(make_df(spark, "key int, value int", [(9, 0)]), 0)
    table = open_table()
    for batch_id in (1, 2, 3, 3):
        table.upsert(make_df(spark, table.schema, [(batch_id % 2, batch_id)]), batch_id)
    assert sorted(open_table().read().collect()) == [(0, 2), (1, 3), (9, 0)]
    assert Path(tmp_path, "0-0").exists() and not Path(tmp_path, "1-1").exists()


def test_compaction_skips_older_parts_and_counts_each_batch_once(spark, tmp_path):
    table = UpsertTable(
        spark,
        str(tmp_path),
        "n long",
        lambda df: df.agg(F.sum("n").alias("n")),
        fan_in=2,
    )
    # Simulate the partial output of a failed compaction.
    Path(tmp_path, "0-6/1").mkdir(parents=True)
    for batch_id in (0, 1, 1, 2, 3, 4, 5, 5, 6):
        table.upsert(make_df(spark, table.schema, [(10**batch_id,)]), batch_id)
    assert table.read().first().n == 1111111
    assert {Path(file).parents[1].name for file in table.read().inputFiles()} == {
        "0-3",
        "4-5",
        "6-6",
    }


def test_backlog_is_processed_in_size_limited_batches(spark, tmp_path):
    write_feed_by_day(
        make_feed_df(
            spark, make_feed_row("a", "2020-01-01"), make_feed_row("a", "2020-01-02")
        ),
        f"{tmp_path}/feed",
    )
    backlog_df = read_parquet_stream(
        spark, f"{tmp_path}/feed", schemas.FEED, batch_bytes=1
    )
    feed.start_best_copy(
        backlog_df, f"{tmp_path}/progress", f"{tmp_path}/copies"
    ).awaitTermination()
    assert sorted(part.name for part in Path(tmp_path, "copies").iterdir()) == [
        "0-0",
        "1-1",
    ]
    assert (
        feed.best_copy_table(spark, f"{tmp_path}/copies").read().first().n_copies == 2
    )


def test_replay_delivers_each_row_once_in_order_despite_date_skew(spark):
    rows = [make_feed_row(str(n), "2020-01-02") for n in range(88)] + [
        make_feed_row("first", "2020-01-01"),
        make_feed_row(None, "2020-01-03"),
    ]
    batches = []

    def start_query(stream_df, checkpoint):
        return start(
            stream_df,
            lambda batch_df, _: batches.append([row[0] for row in batch_df.collect()]),
            checkpoint,
        )

    replay(make_feed_df(spark, *rows), "ingest_date", start_query)
    assert Counter(sum(batches, [])) == Counter(row["gkgrecordid"] for row in rows)
    assert len(batches) == 3 and min(map(len, batches)) > 20
    assert "first" in batches[0] and None in batches[2]
