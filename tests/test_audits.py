"""Test the post-load audit reports against hand-written expected rows."""

from datetime import date, datetime

from newsweir.operators.articles import LoadMetadata, parse_articles
from newsweir.plans.loads import jobs
from newsweir.plans.loads.monitoring import batch_count_drift, unfetched_days
from newsweir.plans.quality.loads import profile_loads
from tests.building import make_feed_df, make_feed_row

JANUARY = date(2020, 1, 1)
FEBRUARY = date(2020, 2, 1)


def create_feed_for_store(store, *rows):
    feed_df = make_feed_df(store.spark, *rows)
    feed_df.write.parquet(f"{store.root}/news_feed.parquet")
    return feed_df


def load_january(store, feed_df, loaded_at):
    jobs.backfill(
        store,
        feed_df,
        JANUARY,
        first_month=JANUARY,
        stamp=LoadMetadata(loaded_at=loaded_at),
    )


def test_unparseable_numbers_count_as_malformed_per_list_column(spark):
    # The malformed blocks are synthetic.
    rows = [
        make_feed_row(
            "sound",
            v2locations="4#Town#CI###-33.4#-70.6#7#12",
            amounts="45,tons,3",
            allnames="Ana,3",
        ),
        make_feed_row("decimal commas", v2locations="4#Town#CI###-33,4#-70,6#7#12"),
        make_feed_row("shifted", v2locations="4#Town#CI#CI###-33.4#-70.6#7#12"),
        make_feed_row("grouped digits", amounts="4.500.000,tons,3"),
        make_feed_row("bare"),
    ]
    assert profile_loads(
        parse_articles(make_feed_df(spark, *rows), LoadMetadata())
    ).first()[-4:] == (3, 2, 1, 0)


def test_failed_month_reloaded_after_month_end_has_no_unfetched_days(spark, store):
    load_january(
        store,
        make_feed_df(spark, make_feed_row(None, "2020-01-05")),
        datetime(2020, 1, 10),
    )
    load_january(
        store,
        create_feed_for_store(
            store, make_feed_row("a", "2020-01-05"), make_feed_row("b", "2020-01-20")
        ),
        datetime(2020, 2, 15),
    )
    assert unfetched_days(spark, store.root).collect() == []


def test_range_load_clears_unfetched_days_and_count_drift(spark, store):
    first_loaded_at = datetime(2020, 1, 30, 9)
    load_january(
        store, make_feed_df(spark, make_feed_row("a", "2020-01-30")), first_loaded_at
    )
    feed_df = create_feed_for_store(
        store,
        make_feed_row("a", "2020-01-30"),
        *[make_feed_row(key, "2020-01-31") for key in ("a", "b", "b", None)],
    )
    expected_unfetched = [
        (date(2020, 1, 30), first_loaded_at, 0),
        (date(2020, 1, 31), first_loaded_at, 2),
    ]
    assert sorted(unfetched_days(spark, store.root).collect()) == expected_unfetched
    assert batch_count_drift(spark, store.root).collect() == [
        ("month", JANUARY, 1, 5, 1)
    ]

    jobs.load_days(store, feed_df, date(2020, 1, 30), FEBRUARY)
    assert (
        unfetched_days(spark, store.root).collect()
        == batch_count_drift(spark, store.root).collect()
        == []
    )
