"""Load and maintenance jobs for a store. Each can be interrupted and rerun without creating duplicate articles."""

import logging
from collections.abc import Callable, Mapping
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsweir.functions.periods import FIRST_MONTH, Grain
from newsweir.functions.relevance import HOME, Relevance
from newsweir.operators.articles import LoadMetadata
from newsweir.operators.control import (
    BY_RANGE,
    batches_between,
    days_since_first_update,
)
from newsweir.parallel import run_concurrently
from newsweir.plans.loads.batches import ROWS_PER_PASS, BatchLoader
from newsweir.plans.loads.inserting import (
    BadRowPolicy,
    BatchOutcome,
    outcomes_to_history,
    insert_batch,
)
from newsweir.sources.feed import extract
from newsweir.sources.store import ArticleStore, StoreError

log = logging.getLogger(__name__)

DAILY_LABEL = "daily-{batch}"
RANGE_LABEL = "range-{batch}"
ONE_DAY = timedelta(days=1)


class NoHistoryError(StoreError):
    """Raised when the store has no dated article to use as the daily update's high-water mark."""


def initialize_store(
    store: ArticleStore, existing: Mapping[str, DataFrame] | None = None
) -> list[str]:
    """Create the store's tables and seed them from ``existing``, which maps table names to rows.

    Non-empty tables are never overwritten, so this is idempotent. Returns the tables whose seed rows were skipped.
    """
    existing = existing or {}
    skipped_tables = [
        name for name in existing if not store.tables[name].read().isEmpty()
    ]
    tasks = [
        (
            partial(store.adopt, name, existing[name])
            if name in existing and name not in skipped_tables
            else table.create
        )
        for name, table in store.tables.items()
    ]
    run_concurrently(store.spark, *tasks)
    return skipped_tables


def overwrite_staging(store: ArticleStore, df: DataFrame) -> None:
    """Overwrite the staging table with a batch of raw rows."""
    store.staging.replace(df)


def load_staged(
    store: ArticleStore, stamp: LoadMetadata | None = None, start: date | None = None
) -> BatchOutcome:
    """Transform the staged batch, insert new articles and quarantine invalid rows."""
    return insert_batch(store, store.staging.read(), stamp or LoadMetadata(), start)


def load_days(
    store: ArticleStore,
    feed: DataFrame,
    start: date,
    end: date,
    *,
    relevance: Relevance = HOME,
    inclusive_end: bool = False,
    stamp: LoadMetadata | None = None,
) -> BatchOutcome:
    """Extract, stage and insert a date range as one batch, and record the outcome. ``end`` is exclusive by default."""
    extracted = extract(feed, start, end, relevance, inclusive_end)
    stamp = stamp or LoadMetadata(RANGE_LABEL)
    overwrite_staging(store, extracted)
    outcome = insert_batch(
        store, store.staging.read(), stamp, start, extracted=extracted
    )
    attempt = outcomes_to_history(store.spark, [outcome], BY_RANGE, stamp)
    store.history.append(
        attempt.withColumn("batch_end", F.date_add(F.lit(end), int(inclusive_end)))
    )
    return outcome


def backfill(
    store: ArticleStore,
    feed: DataFrame,
    today: date,
    *,
    first_month: date = FIRST_MONTH,
    closed_months_only: bool = False,
    rows_per_pass: int = ROWS_PER_PASS,
    months_per_pass: int | None = None,
    after_pass: Callable[[list[BatchOutcome]], None] | None = None,
    bad_rows: BadRowPolicy = BadRowPolicy.FAIL_BATCH,
    relevance: Relevance = HOME,
    stamp: LoadMetadata | None = None,
) -> list[BatchOutcome]:
    """Load every unfinished month through the current one, and record each outcome.

    Progress is saved after each pass of at most ``rows_per_pass`` extracted rows, and ``after_pass`` is called with
    that pass's outcomes. The current month is marked done even though it has not ended; set ``closed_months_only`` to
    leave it to the daily update.
    """
    last_day = today.replace(day=1) - ONE_DAY if closed_months_only else today
    loader = BatchLoader(
        store, feed, Grain.MONTH, stamp or LoadMetadata(), bad_rows, relevance
    )
    months = batches_between(store.spark, Grain.MONTH, first_month, last_day)
    return loader.run(months, rows_per_pass, months_per_pass, after_pass)


def find_pending_days(store: ArticleStore, today: date) -> DataFrame:
    """Return the days after the latest stored publication date, through yesterday."""
    high_water_mark = store.articles.last_published_day()
    if high_water_mark is None:
        raise NoHistoryError(
            f"The store at {store.root} has no dated articles; run the backfill first."
        )
    if high_water_mark > today:
        log.warning(
            "An article is dated %s. Until then the daily update finds nothing to do; use catch-up.",
            high_water_mark,
        )
    return batches_between(
        store.spark, Grain.DAY, min(high_water_mark, today) + ONE_DAY, today - ONE_DAY
    )


def update_daily(
    store: ArticleStore,
    feed: DataFrame,
    today: date,
    *,
    days: DataFrame | None = None,
    rows_per_pass: int = ROWS_PER_PASS,
    bad_rows: BadRowPolicy = BadRowPolicy.FAIL_BATCH,
    relevance: Relevance = HOME,
) -> list[BatchOutcome]:
    """Incrementally load the pending days. This is a no-op if the store is up to date.

    A failed day falls behind the high-water mark as soon as a later one loads; use :func:`catch_up` to retry it. Pass
    the result of :func:`find_pending_days` as ``days`` if it has already been computed.
    """
    loader = BatchLoader(
        store, feed, Grain.DAY, LoadMetadata(DAILY_LABEL), bad_rows, relevance
    )
    return loader.run(days or find_pending_days(store, today), rows_per_pass)


def catch_up(
    store: ArticleStore,
    feed: DataFrame,
    today: date,
    *,
    rows_per_pass: int = ROWS_PER_PASS,
    relevance: Relevance = HOME,
) -> list[BatchOutcome]:
    """Load every failed or missed day since daily updates began, quarantining invalid rows so they cannot block a day."""
    loader = BatchLoader(
        store,
        feed,
        Grain.DAY,
        LoadMetadata(DAILY_LABEL),
        BadRowPolicy.QUARANTINE,
        relevance,
    )
    return loader.run(
        days_since_first_update(store.control[Grain.DAY].read(), today - ONE_DAY),
        rows_per_pass,
    )


def rebuild_store(
    store: ArticleStore,
    feed: DataFrame,
    *,
    relevance: Relevance = HOME,
    stamp: LoadMetadata | None = None,
) -> list[BatchOutcome]:
    """Backfill a new store from every month in the feed, quarantining invalid rows."""
    first_day, last_day = feed.agg(F.min("ingest_date"), F.max("ingest_date")).first()
    if first_day is None:
        return []
    return backfill(
        store,
        feed,
        last_day,
        first_month=first_day,
        bad_rows=BadRowPolicy.QUARANTINE,
        relevance=relevance,
        stamp=stamp,
    )


def compact(store: ArticleStore) -> None:
    """Rewrite the articles, quarantine and history tables to merge the small files left by repeated appends."""
    store.articles.replace(store.articles.read())
    for table in (store.quarantine, store.history):
        table.replace(table.read().hint("rebalance"))
