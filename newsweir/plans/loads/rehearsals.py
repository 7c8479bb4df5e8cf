"""Dry runs that execute each load on a working copy of a snapshot and report on the tables it wrote.

The snapshot itself is never modified, so these preview a job's effect before it runs against a production store.
"""

import logging
import math
from collections.abc import Sequence
from datetime import date
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsweir.functions.aggregates import tone
from newsweir.functions.periods import FIRST_MONTH, Grain
from newsweir.operators.articles import LoadMetadata
from newsweir.operators.control import (
    DONE,
    upsert_attempts,
    batches_between,
    with_batch_status,
)
from newsweir.parallel import run_concurrently
from newsweir.plans.loads import jobs
from newsweir.plans.loads.batches import BatchLoader
from newsweir.plans.loads.inserting import BadRowPolicy, BatchOutcome, insert_batch
from newsweir.plans.loads.repair import REPAIR_LABEL, find_repairs, is_themeless
from newsweir.scratch import new_folder
from newsweir.sources.feed import extract
from newsweir.sources.snapshot import SNAPSHOT_DAY, Snapshot
from newsweir.sources.store import PRIMARY_KEYS, ArticleStore, StoreError
from newsweir.sources.table import empty_frame

log = logging.getLogger(__name__)

STAGING_RANGES = (
    (date(2020, 5, 1), date(2020, 6, 1)),
    (date(2020, 6, 2), date(2020, 6, 3)),
    (date(2020, 6, 3), date(2020, 6, 18)),
)

# Encodes the batch month in the batch id, so a stored article can be traced to the month that loaded it.
_MONTHLY_LABEL = "month-{batch}"
_COUNT_COLUMNS = ("rows_loaded", "rows_rejected", "rows_inserted")


def _month_from_label() -> Column:
    year, month = (
        F.substring("extraction_batch_id", pos, length).try_cast("int")
        for pos, length in ((-8, 4), (-4, 2))
    )
    return F.make_date(year, month, F.lit(1)).alias("month_start")


def create_scratch_store(spark: SparkSession) -> ArticleStore:
    """Create an empty store in a scratch directory."""
    return ArticleStore(spark, new_folder(spark, "store"))


def create_working_copy(snapshot: Snapshot, *grains: Grain) -> ArticleStore:
    """Create a scratch store with the snapshot's articles and its control tables for ``grains``."""
    store = create_scratch_store(snapshot.spark)
    control_tasks = [
        partial(store.control[grain].replace, snapshot.control(grain))
        for grain in grains
    ]
    run_concurrently(
        snapshot.spark,
        partial(store.articles.copy, snapshot.articles()),
        *control_tasks,
    )
    return store


def _build_batch_report(
    store: ArticleStore, grain: Grain, batches: DataFrame
) -> DataFrame:
    """Return the status and inserted row count of every batch, even skipped ones. Assumes a single run on ``store``."""
    inserted_counts = store.history.read().select("batch_start", "rows_inserted")
    report = with_batch_status(batches, store.control[grain].read(), grain).join(
        inserted_counts, "batch_start", "left"
    )
    return report.fillna(0, "rows_inserted").withColumnRenamed("batch_start", grain.key)


def profile_columns(table_name: str, df: DataFrame) -> DataFrame:
    """Return one row per column of a store table, with its position, primary key flag, row count and null count."""
    counts = df.agg(
        F.count("*").alias("n_rows"), F.array(*map(F.count, df.columns)).alias("filled")
    )
    column_name = F.get(F.lit(df.columns), F.col("position"))
    return counts.select(
        "n_rows", F.posexplode("filled").alias("position", "n_filled")
    ).select(
        F.lit(table_name).alias("table_name"),
        column_name.alias("column_name"),
        (F.col("position") + 1).alias("column_position"),
        column_name.eqNullSafe(PRIMARY_KEYS.get(table_name)).alias("is_key"),
        "n_rows",
        (F.col("n_rows") - F.col("n_filled")).alias("n_null"),
    )


def store_setup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed newly created tables with existing rows, validating their keys, and profile the result."""
    store = create_scratch_store(spark)
    existing = Snapshot(spark, data_dir).store_tables()
    jobs.initialize_store(store, existing)
    return reduce(
        DataFrame.unionByName,
        [profile_columns(name, store.tables[name].read()) for name in existing],
    )


def transform_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transform the staged batch, and return the inserted articles with the sizes of their array columns."""
    snapshot = Snapshot(spark, data_dir)
    metadata = LoadMetadata()
    store = create_working_copy(snapshot)
    insert_batch(store, snapshot.staging(), metadata)
    inserted = store.articles.read().filter(metadata.wrote())
    return inserted.select(
        "gkg_record_id",
        "published_at",
        "media_type",
        "media_outlet",
        "url",
        tone(),
        "tone_raw",
        F.array_size("theme_codes").alias("n_themes"),
        F.array_size("organization_names").alias("n_organizations"),
        F.array_size("person_names").alias("n_persons"),
        F.array_size("location_mentions").alias("n_locations"),
        F.array_size("mentioned_amounts").alias("n_amounts"),
        F.array_size("additional_names").alias("n_names"),
        "mentioned_quotes",
    )


def load_range(
    spark: SparkSession,
    data_dir: str,
    start: date = date(2020, 4, 1),
    end: date = date(2020, 6, 10),
) -> DataFrame:
    """Load one date range, and return all stored articles with the newly inserted ones flagged."""
    snapshot = Snapshot(spark, data_dir)
    metadata = LoadMetadata(jobs.RANGE_LABEL)
    store = create_working_copy(snapshot)
    jobs.load_days(store, snapshot.feed(), start, end, stamp=metadata)
    return store.articles.read().select(
        "gkg_record_id",
        metadata.wrote().alias("inserted"),
        "published_at",
        "media_outlet",
        "url",
        "tone_raw",
    )


def staging_overwrite(
    spark: SparkSession,
    data_dir: str,
    ranges: Sequence[tuple[date, date]] = STAGING_RANGES,
) -> DataFrame:
    """Overwrite staging with the snapshot's staged batch and then each range, and return its counts after each write."""
    snapshot = Snapshot(spark, data_dir)
    store = create_scratch_store(spark)
    feed, summaries = snapshot.feed(), []
    for batch_index, batch in enumerate(
        [snapshot.staging(), *(extract(feed, start, end) for start, end in ranges)]
    ):
        jobs.overwrite_staging(store, batch)
        summaries.append(
            store.staging.read().agg(
                F.lit(batch_index).alias("landing"),
                F.count("*").alias("n_rows"),
                F.count_distinct("gkgrecordid").alias("n_ids"),
                F.count_if(F.isnull("v2themes")).alias("n_null_themes"),
                F.count_if(F.col("v2themes") == "").alias("n_empty_themes"),
            )
        )
    return reduce(DataFrame.unionByName, summaries)


def historical_backfill(
    spark: SparkSession, data_dir: str, today: date = SNAPSHOT_DAY
) -> DataFrame:
    """Run the backfill, and return the resulting status of every month."""
    snapshot = Snapshot(spark, data_dir)
    store = create_working_copy(snapshot, Grain.MONTH)
    jobs.backfill(store, snapshot.feed(), today)
    return _build_batch_report(
        store, Grain.MONTH, batches_between(spark, Grain.MONTH, FIRST_MONTH, today)
    )


def backfill_restart(
    spark: SparkSession, data_dir: str, today: date = SNAPSHOT_DAY
) -> DataFrame:
    """Simulate a worst-case backfill interruption, restart it, and return the articles inserted across both runs.

    The first run loads half the pending months and stops after writing the last one's articles, before its control row.
    """
    snapshot = Snapshot(spark, data_dir)
    store = create_working_copy(snapshot, Grain.MONTH)
    feed = snapshot.feed()
    interrupted_loader = BatchLoader(
        store, feed, Grain.MONTH, LoadMetadata(_MONTHLY_LABEL)
    )
    if months := interrupted_loader.pending(
        batches_between(spark, Grain.MONTH, FIRST_MONTH, today)
    ):
        interrupted_loader.record(
            interrupted_loader.insert(months[: (len(months) + 1) // 2])[:-1]
        )

    reopened_store = ArticleStore(spark, store.root)
    restart_metadata = LoadMetadata(_MONTHLY_LABEL)
    jobs.backfill(reopened_store, feed, today, stamp=restart_metadata)
    inserted = reopened_store.articles.read().filter(
        interrupted_loader.stamp.wrote() | restart_metadata.wrote()
    )
    return inserted.select(
        "gkg_record_id", _month_from_label(), "published_at", "url", "tone_raw"
    )


def backfill_in_passes(
    spark: SparkSession, data_dir: str, today: date = SNAPSHOT_DAY, n_splits: int = 5
) -> DataFrame:
    """Backfill an empty store with a budget of ``1 / n_splits`` of the rows per pass, and return per-pass metrics."""
    store = create_scratch_store(spark)
    feed = Snapshot(spark, data_dir).feed()
    pass_metrics = []

    def record_metrics(outcomes: list[BatchOutcome]) -> None:
        counts = {
            name: sum(getattr(outcome, name) for outcome in outcomes)
            for name in _COUNT_COLUMNS
        }
        counts["months_done"] = (
            store.control[Grain.MONTH].read().filter(F.col("status") == DONE).count()
        )
        counts["n_stored"] = store.articles.read().count()
        month_range = {
            "first_month": outcomes[0].batch_start,
            "last_month": outcomes[-1].batch_start,
        }
        pass_metrics.append(
            {"pass_number": len(pass_metrics) + 1} | month_range | counts
        )

    rows_per_pass = math.ceil(
        extract(feed, FIRST_MONTH, Grain.MONTH.following(today)).count() / n_splits
    )
    jobs.backfill(
        store,
        feed,
        today,
        rows_per_pass=rows_per_pass,
        after_pass=record_metrics,
        bad_rows=BadRowPolicy.QUARANTINE,
    )
    report = spark.createDataFrame(pa.Table.from_pylist(pass_metrics))
    return report.withColumn("pass_number", F.col("pass_number").cast("int"))


def daily_update(
    spark: SparkSession, data_dir: str, today: date = SNAPSHOT_DAY
) -> DataFrame:
    """Run the daily update, and return the status of each day it covers, or no rows if there are no dated articles."""
    snapshot = Snapshot(spark, data_dir)
    store = create_working_copy(snapshot, Grain.DAY)
    try:
        days = jobs.find_pending_days(store, today)
        jobs.update_daily(store, snapshot.feed(), today, days=days)
    except jobs.NoHistoryError as exc:
        log.warning("%s", exc)
        days = empty_frame(spark, "batch_start date")
    return _build_batch_report(store, Grain.DAY, days)


def daily_catch_up(
    spark: SparkSession, data_dir: str, today: date = SNAPSHOT_DAY
) -> DataFrame:
    """Reload the failed and missed days, and return each day's previous status and new counts."""
    snapshot = Snapshot(spark, data_dir)
    store = create_working_copy(snapshot, Grain.DAY)
    jobs.catch_up(store, snapshot.feed(), today)
    previous_statuses = snapshot.control(Grain.DAY).select(
        "day_start", F.col("status").alias("previous_status")
    )
    days = (
        store.history.read()
        .withColumnRenamed("batch_start", "day_start")
        .join(previous_statuses, "day_start", "left")
    )
    return days.select("day_start", "previous_status", *_COUNT_COLUMNS)


def full_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a new store from the full feed, and return its articles with the batch month that loaded each."""
    store = create_scratch_store(spark)
    jobs.rebuild_store(
        store, Snapshot(spark, data_dir).feed(), stamp=LoadMetadata(_MONTHLY_LABEL)
    )
    return store.articles.read().select(
        "gkg_record_id",
        _month_from_label(),
        "published_at",
        "media_type",
        "media_outlet",
        "url",
        "tone_raw",
        F.array_size("location_mentions").alias("n_locations"),
    )


def first_install_run(
    spark: SparkSession,
    data_dir: str,
    installed_on: date = date(2020, 4, 30),
    today: date = SNAPSHOT_DAY,
) -> DataFrame:
    """Create a store, backfill it as of ``installed_on``, update it as of ``today``, and return both runs' batches."""
    store = create_scratch_store(spark)
    feed = Snapshot(spark, data_dir).feed()
    jobs.initialize_store(store)
    outcomes = jobs.backfill(store, feed, installed_on)
    try:
        outcomes += jobs.update_daily(ArticleStore(spark, store.root), feed, today)
    except jobs.NoHistoryError as exc:
        log.warning("%s", exc)

    n_inserted = sum(outcome.rows_inserted for outcome in outcomes)
    n_stored = store.articles.read().count()
    if n_stored != n_inserted:
        raise StoreError(
            f"The loads inserted {n_inserted} articles, but the store holds {n_stored}."
        )
    return store.history.read().select(
        "granularity", "batch_start", "status", "rows_loaded", "rows_inserted"
    )


def control_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the unrecorded attempts into both control tables, and return their rows."""
    snapshot = Snapshot(spark, data_dir)
    store = create_scratch_store(spark)
    results = []
    for grain, table in store.control.items():
        table.replace(
            upsert_attempts(snapshot.control(grain), snapshot.attempts(), grain)
        )
        control_rows = table.read().withColumnRenamed(grain.key, "batch_start")
        results.append(
            control_rows.select(F.lit(grain.value).alias("granularity"), "*")
        )
    return reduce(DataFrame.unionByName, results)


def repair_themeless_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair articles with no themes in a copy of the store, and return all articles with the repaired ones flagged."""
    snapshot = Snapshot(spark, data_dir)
    store = create_scratch_store(spark)
    metadata = LoadMetadata(REPAIR_LABEL)
    repairs = find_repairs(snapshot.articles(), snapshot.feed(), metadata)
    store.articles.copy(
        snapshot.articles().filter(~is_themeless()).unionByName(repairs.articles)
    )
    n_themes = F.array_size("theme_codes").alias("n_themes")
    return store.articles.read().select(
        "gkg_record_id", metadata.wrote().alias("repaired"), "url", "tone_raw", n_themes
    )
