"""Tests for the load jobs: deduplication, validation, resumability and idempotency."""

import re
from collections import Counter
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pytest

from newsweir.functions.periods import Grain
from newsweir.functions.relevance import HOME, Relevance
from newsweir.operators.articles import LoadMetadata
from newsweir.operators.control import upsert_attempts
from newsweir.operators.copies import deduplicate_records
from newsweir.plans.loads import jobs
from newsweir.plans.loads.batches import BatchLoader
from newsweir.plans.loads.inserting import BatchOutcome
from newsweir.plans.loads.repair import repair_themeless
from newsweir.plans.loads.rescoping import rescope
from newsweir.sources import schemas
from newsweir.sources.feed import read_feed, write_feed_by_day
from newsweir.sources.snapshot import Snapshot
from tests.building import (
    article,
    make_articles_df,
    make_feed_df,
    make_df,
    make_feed_row,
    read_rows,
)

JANUARY, FEBRUARY, MARCH = (date(2020, month, 1) for month in (1, 2, 3))


def stored(store, column="url"):
    rows = store.articles.read().select("gkg_record_id", column).collect()
    assert len(rows) == len(dict(rows)), "an id is stored twice"
    return dict(rows)


def read_control_rows(store, grain):
    return [
        (row[0], row.status, row.rows_loaded)
        for row in sorted(store.control[grain].read().collect())
    ]


def test_deduplication_prefers_themes_then_size_then_lexicographic_order(spark):
    duplicates = [
        make_feed_row("themes", v2themes="", v2organizations="x" * 99),
        make_feed_row("themes", v2themes=";", documentidentifier="won"),
        make_feed_row("size", v2themes="ñññ"),
        make_feed_row("size", v2themes="A", v2persons="abc", documentidentifier="won"),
        make_feed_row("tie", documentidentifier=None),
        make_feed_row("tie", documentidentifier="x"),
        make_feed_row("tie", documentidentifier="won"),
    ]
    for rows in (duplicates, duplicates[::-1]):
        assert [
            row.documentidentifier
            for row in deduplicate_records(make_feed_df(spark, *rows)).collect()
        ] == ["won"] * 3


def test_load_parses_all_article_fields(spark, store):
    raw_fields = {
        "v2tone": "-1.5,2",
        "v2themes": "A,1;A,2",
        "v2persons": "Ana,3",
        "v2locations": "1#L#CI###1#2#F#9",
    }
    raw_fields |= {
        "amounts": "5,tons,7",
        "quotations": "1|1||q",
        "allnames": "Ana,3",
        "documentidentifier": "u",
    }
    metadata = LoadMetadata(loaded_at=datetime(2020, 2, 2))
    jobs.load_days(
        store,
        make_feed_df(spark, make_feed_row("a", **raw_fields)),
        JANUARY,
        FEBRUARY,
        stamp=metadata,
    )
    (row,) = store.articles.read().collect()
    assert row[:8] == (
        "a",
        datetime(2020, 1, 15, 12),
        None,
        "diario.cl.example",
        "u",
        None,
        Decimal("-1.5"),
        "-1.5,2",
    )
    assert row[8:12] == (["A"], [], ["Ana"], [(1, "L", "CI", None, None, 1, 2, "F", 9)])
    assert row[12:] == (
        [(5, "tons", 7)],
        "1|1||q",
        [("Ana", 3)],
        datetime(2020, 2, 2),
        "historico",
    )


def test_range_load_is_idempotent_and_empty_range_inserts_nothing(spark, store):
    store.articles.replace(make_articles_df(spark, article("old", url="stored")))
    invalid_rows = [
        make_feed_row(None),
        make_feed_row(None),
        make_feed_row("new", date="garbage", v2themes="RICH,1"),
    ]
    feed = make_feed_df(
        spark,
        make_feed_row("old", v2themes="RICH,1"),
        make_feed_row("new", documentidentifier="sound"),
        *invalid_rows,
    )
    assert jobs.load_days(store, feed, JANUARY, FEBRUARY) == BatchOutcome(
        JANUARY, "done", 5, 3, 1
    )
    assert jobs.load_days(store, feed, JANUARY, FEBRUARY) == BatchOutcome(
        JANUARY, "done", 5, 3, 0
    )
    assert store.staging.read().count() == 5
    assert jobs.load_days(store, feed, FEBRUARY, MARCH) == BatchOutcome(FEBRUARY)
    assert store.staging.read().isEmpty()
    assert stored(store) == {"old": "stored", "new": "sound"}
    assert sorted(row.reason for row in store.quarantine.read().collect()) == [
        "bad_date",
        "null_id",
        "null_id",
    ]


def test_failed_month_inserts_nothing_and_is_the_only_one_retried(spark, store):
    january_rows = [
        make_feed_row("a", "2020-01-05", v2themes="T,1"),
        make_feed_row("a", "2020-01-06", date="only the poorer copy is broken"),
    ]
    later_rows = [
        make_feed_row("b", "2020-02-05"),
        make_feed_row("c", "2020-02-05"),
        make_feed_row("c", "2020-03-05", documentidentifier="march"),
    ]
    jobs.backfill(
        store,
        make_feed_df(
            spark, *january_rows, *later_rows, make_feed_row("d", "2020-02-06", date="")
        ),
        MARCH,
        first_month=JANUARY,
    )
    assert read_control_rows(store, Grain.MONTH) == [
        (JANUARY, "done", 2),
        (FEBRUARY, "error", 0),
        (MARCH, "done", 1),
    ]
    assert stored(store) == {"a": None, "c": "march"}

    retried = jobs.backfill(
        store,
        make_feed_df(spark, *january_rows, *later_rows),
        MARCH,
        first_month=JANUARY,
    )
    assert retried == [BatchOutcome(FEBRUARY, "done", 2, 0, 1)]
    assert stored(store, "extraction_batch_id") == dict.fromkeys("abc", "historico")
    attempts = [
        row
        for row in sorted(store.history.read().collect())
        if row.batch_start == FEBRUARY
    ]
    assert [(row.failure, row.rows_inserted) for row in attempts] == [
        ("bad_date", 0),
        (None, 1),
    ]


def test_corrupt_feed_file_fails_only_its_month(spark, store, tmp_path):
    path = tmp_path / "feed"
    write_feed_by_day(
        make_feed_df(
            spark,
            make_feed_row("a", "2020-01-05"),
            make_feed_row("b", "2020-02-05"),
            make_feed_row("c", "2020-03-05"),
        ),
        str(path),
    )
    (path / "ingest_date=2020-02-05" / "broken.parquet").write_text(
        "made up: not a Parquet file"
    )
    outcomes = jobs.backfill(
        store, read_feed(spark, str(path)), MARCH, first_month=JANUARY
    )
    assert [outcome.status for outcome in outcomes] == ["done", "error", "done"]
    assert "broken.parquet" in outcomes[1].failure
    assert set(stored(store)) == {"a", "c"}


def test_corrupt_store_aborts_backfill_without_updating_control_table(spark, store):
    store.articles.replace(make_articles_df(spark, article("old")))
    Path(
        store.articles.current_folder(), "published_month=2020-01-01/broken.parquet"
    ).write_text("made up: no Parquet")
    with pytest.raises(Exception, match="broken.parquet"):
        jobs.backfill(
            store,
            make_feed_df(spark, make_feed_row("a"), make_feed_row("b", "2020-02-05")),
            MARCH,
            first_month=JANUARY,
        )
    assert read_control_rows(store, Grain.MONTH) == []


def test_daily_loads_are_recorded_in_passes_sized_by_row_count(
    spark, store, monkeypatch
):
    store.articles.replace(
        make_articles_df(spark, article("old", published_at=datetime(2020, 1, 10)))
    )
    feed = make_feed_df(
        spark,
        *[
            make_feed_row(str(n), f"2020-01-{day}")
            for n, day in enumerate((11, 11, 11, 12, 14))
        ],
    )
    passes = []
    monkeypatch.setattr(
        BatchLoader,
        "record",
        lambda _, outcomes: passes.append((len(outcomes), len(stored(store)))),
    )
    jobs.update_daily(store, feed, date(2020, 1, 15), rows_per_pass=2)
    assert passes == [(1, 4), (3, 6)]


def test_overlapping_ranges_quarantine_row_once_with_ingest_date(spark, store):
    feed = make_feed_df(spark, make_feed_row(None, "2020-01-15"))
    for start in (JANUARY, date(2020, 1, 10)):
        jobs.load_days(store, feed, start, FEBRUARY)
    jobs.load_staged(store)
    assert store.quarantine.read().select("ingest_date", "reason").collect() == [
        (date(2020, 1, 15), "null_id")
    ]


def test_rescope_withdraws_and_adds_articles_idempotently(spark, store):
    out_of_scope_df = make_articles_df(
        spark,
        article("accident", media_outlet="a.club.example", theme_codes=["KEPT_WHOLE"]),
    )
    store.articles.replace(
        out_of_scope_df.union(
            make_articles_df(spark, article("local", media_outlet="a.cl.example"))
        )
    )
    feed = make_feed_df(
        spark,
        *[
            make_feed_row(key, sourcecommonname="b.CL.example")
            for key in ("missed", "accident")
        ],
    )
    assert [
        rescope(store, feed, HOME, Relevance(strict_outlets=True)) for _ in range(2)
    ] == [(1, 1), (0, 0)]
    assert stored(store, "media_outlet") == {
        "local": "a.cl.example",
        "missed": "b.CL.example",
    }
    assert store.withdrawn.read().collect() == out_of_scope_df.collect()


def test_cancelled_load_raises_instead_of_marking_months_failed(spark, store):
    loader = BatchLoader(
        store, make_feed_df(spark, make_feed_row("a")), Grain.MONTH, LoadMetadata()
    )
    spark.sparkContext.setJobGroup("unwanted", "a load that an operator cancels")
    spark.sparkContext._jsc.sc().cancelJobGroupAndFutureJobs("unwanted")
    try:
        with pytest.raises(Exception, match="cancelled"):
            loader.insert([JANUARY, FEBRUARY])
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


def test_backfill_interrupted_before_recording_resumes_without_duplicates(
    spark, store, monkeypatch
):
    feed = make_feed_df(
        spark,
        make_feed_row("a", "2020-01-05"),
        make_feed_row("b", "2020-02-05"),
        make_feed_row("b", "2020-03-05", v2themes="RICH,1"),
    )
    original_record = BatchLoader.record

    def interrupt_february_batch(loader, outcomes):
        if outcomes[0].batch_start == FEBRUARY:
            raise KeyboardInterrupt
        original_record(loader, outcomes)

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(BatchLoader, "record", interrupt_february_batch)
        jobs.backfill(store, feed, MARCH, first_month=JANUARY, months_per_pass=1)
    assert (
        set(stored(store)) == {"a", "b"}
        and len(read_control_rows(store, Grain.MONTH)) == 1
    )
    resumed = jobs.backfill(store, feed, MARCH, first_month=JANUARY)
    assert resumed == [
        BatchOutcome(FEBRUARY, "done", 1),
        BatchOutcome(MARCH, "done", 1),
    ]
    assert stored(store, "theme_codes") == {"a": [], "b": []}


def test_closed_months_only_skips_current_month(spark, store):
    jobs.backfill(
        store,
        make_feed_df(spark),
        date(2020, 3, 10),
        first_month=JANUARY,
        closed_months_only=True,
    )
    assert read_control_rows(store, Grain.MONTH) == [
        (JANUARY, "done", 0),
        (FEBRUARY, "done", 0),
    ]


def reference_monthly_load(rows):
    """Return the deduplicated records of a sequential month-by-month load, keyed by record ID."""

    def completeness_sort_key(row):
        size = sum(
            len(row[name] or "")
            for name in ("v2themes", "v2organizations", "v2persons", "v2locations")
        )
        return (
            not row["v2themes"],
            -size,
            [(row[name] is None, row[name] or "") for name in schemas.RAW_COLUMNS],
        )

    def is_valid_record(row):
        text = row["date"] if row["date"] is not None else "20200101000000"
        try:
            datetime(
                *map(int, re.fullmatch("([0-9]{4})" + "([0-9]{2})" * 5, text).groups())
            )
        except (AttributeError, ValueError):
            return False
        return row["gkgrecordid"] is not None

    records_by_month, loaded = {}, {}
    for row in sorted(rows, key=completeness_sort_key):
        if "#CI#" in (row["v2locations"] or "") or ".cl" in (
            row["sourcecommonname"] or ""
        ):
            records_by_month.setdefault(
                row["ingest_date"].replace(day=1), {}
            ).setdefault(row["gkgrecordid"], row)
    for _, records in sorted(records_by_month.items()):
        if all(map(is_valid_record, records.values())):
            loaded = records | loaded
    return loaded


@pytest.mark.parametrize("months_per_pass", [None, 31])
def test_backfill_matches_sequential_monthly_load(
    spark, store, awkward_dir, months_per_pass
):
    feed = Snapshot(spark, awkward_dir).feed()
    jobs.backfill(
        store,
        feed,
        date(2020, 7, 1),
        first_month=date(2015, 1, 1),
        months_per_pass=months_per_pass,
    )
    expected = reference_monthly_load(read_rows(awkward_dir, "news_feed"))
    assert len(expected) > 30
    assert stored(store) == {
        key: row["documentidentifier"] for key, row in expected.items()
    }
    assert stored(store, "tone_raw") == {
        key: row["v2tone"] for key, row in expected.items()
    }


def test_daily_update_raises_without_history(spark, store):
    store.articles.replace(
        make_articles_df(spark, article("undated", published_at=None))
    )
    with pytest.raises(jobs.NoHistoryError, match="backfill"):
        jobs.update_daily(store, make_feed_df(spark), FEBRUARY)


def test_daily_update_is_noop_when_store_is_up_to_date(spark, store):
    store.articles.replace(
        make_articles_df(spark, article("old", published_at=datetime(2020, 1, 10)))
    )
    assert (
        jobs.update_daily(
            store,
            make_feed_df(spark, make_feed_row("today", "2020-01-11")),
            date(2020, 1, 11),
        )
        == []
    )
    assert not store.control[Grain.DAY].exists()


def test_daily_update_logs_when_blocked_by_future_dated_article(spark, store, caplog):
    store.articles.replace(
        make_articles_df(
            spark, article("misdated", published_at=datetime(9999, 12, 31))
        )
    )
    assert (
        jobs.update_daily(store, make_feed_df(spark, make_feed_row("new")), FEBRUARY)
        == []
    )
    assert "dated 9999-12-31" in caplog.text


def test_catch_up_loads_failed_day_skipped_by_daily_update(spark, store):
    store.articles.replace(
        make_articles_df(spark, article("old", published_at=datetime(2020, 1, 10)))
    )
    feed = make_feed_df(
        spark,
        make_feed_row("a", "2020-01-11"),
        make_feed_row(None, "2020-01-11"),
        make_feed_row("b", "2020-01-12"),
    )
    today = date(2020, 1, 13)
    assert [outcome.status for outcome in jobs.update_daily(store, feed, today)] == [
        "error",
        "done",
    ]
    assert jobs.update_daily(store, feed, today) == []
    assert jobs.catch_up(store, feed, today) == [
        BatchOutcome(date(2020, 1, 11), "done", 2, 1, 1)
    ]
    assert jobs.catch_up(store, feed, today) == []
    assert stored(store, "extraction_batch_id") == {
        "old": "earlier",
        "a": "daily-20200111",
        "b": "daily-20200112",
    }
    assert store.quarantine.read().count() == 1


def test_rebuild_records_every_month_and_quarantines_invalid_rows(spark, store):
    jobs.rebuild_store(
        store,
        make_feed_df(
            spark,
            make_feed_row("a", "2020-01-31"),
            make_feed_row(None, "2020-01-31"),
            make_feed_row("b", "2020-03-01"),
        ),
    )
    assert read_control_rows(store, Grain.MONTH) == [
        (JANUARY, "done", 2),
        (FEBRUARY, "done", 0),
        (MARCH, "done", 1),
    ]
    assert set(stored(store)) == {"a", "b"} and store.quarantine.read().count() == 1


def test_repair_replaces_only_articles_without_themes_and_is_idempotent(spark, store):
    unchanged_df = make_articles_df(
        spark, article("themed", theme_codes=["OLD"]), article("unhelped")
    )
    store.articles.replace(
        unchanged_df.unionByName(make_articles_df(spark, article("bare")))
    )
    rows_with_themes = [
        make_feed_row(key, v2themes="NEW,1") for key in ("bare", "themed", "new")
    ]
    feed = make_feed_df(
        spark, *rows_with_themes, make_feed_row("unhelped", v2themes=";")
    )
    assert [repair_themeless(store, feed), repair_themeless(store, feed)] == [1, 0]
    repaired, *others = sorted(store.articles.read().collect())
    assert repaired.theme_codes == ["NEW"] and others == unchanged_df.collect()


def test_file_count_scales_with_month_partition_size(spark, store, monkeypatch):
    monkeypatch.setattr("newsweir.sources.articles.MIN_ROWS_PER_FILE", 10)
    rows = [
        make_feed_row(str(n), "2020-01-15" if n % 20 == 0 else "2020-02-15")
        for n in range(400)
    ]
    jobs.load_days(store, make_feed_df(spark, *rows), JANUARY, MARCH)
    n_files = Counter(
        re.search("published_month=([^/]+)", file)[1]
        for file in store.articles.read().inputFiles()
    )
    assert n_files["2020-01-01"] == 1 and n_files["2020-02-01"] > 1


def test_compaction_merges_files_and_preserves_rows(spark, store):
    for key in "abc":
        jobs.load_days(
            store,
            make_feed_df(
                spark,
                make_feed_row(key, v2themes="T,1"),
                make_feed_row(key, date="broken"),
            ),
            JANUARY,
            FEBRUARY,
        )
    before = [
        sorted(table.read().collect()) for table in (store.articles, store.quarantine)
    ]
    old_version = store.articles.current_folder()
    jobs.compact(store)
    assert [
        sorted(table.read().collect()) for table in (store.articles, store.quarantine)
    ] == before
    assert (
        len(store.articles.read().inputFiles())
        == len(store.quarantine.read().inputFiles())
        == 1
    )
    assert store.articles.superseded_folders() == [old_version]


def test_upsert_attempts_preserves_row_count_on_failure_and_is_idempotent(spark):
    earlier = datetime(2020, 4, 1)
    later = datetime(2020, 4, 2)
    control = make_df(
        spark,
        schemas.control("month_start"),
        [(JANUARY, "done", 3_000_000_000, earlier)],
    )
    attempt_rows = [(JANUARY, "error", None, later), (FEBRUARY, "error", None, later)]
    attempt_rows += [(MARCH, "done", 5, later), (MARCH, "error", None, earlier)]
    attempts = make_df(
        spark,
        schemas.ATTEMPTS,
        [(number, "month", *row) for number, row in enumerate(attempt_rows)],
    )
    expected = [
        (JANUARY, "error", 3_000_000_000, earlier),
        (FEBRUARY, "error", 0, later),
        (MARCH, "done", 5, earlier),
    ]
    for _ in range(2):
        control = upsert_attempts(control, attempts, Grain.MONTH)
        assert sorted(control.collect()) == expected
