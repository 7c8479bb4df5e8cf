"""Load monitoring reports: pending batches, failed batches, and records missing from the store."""

from datetime import date, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsweir.functions.aggregates import total
from newsweir.functions.lists import map_by_kind
from newsweir.functions.periods import (
    FIRST_MONTH,
    Grain,
    truncate_to_month,
    unpartitioned_calendar_window,
)
from newsweir.functions.records import is_valid_record
from newsweir.functions.relevance import HOME, Relevance
from newsweir.operators.control import (
    BY_RANGE,
    DONE,
    ERROR,
    MISSING,
    batches_between,
    days_since_first_update,
    get_unfinished_batches,
    with_batch_status,
)
from newsweir.scratch import materialize
from newsweir.sources.feed import extract
from newsweir.sources.snapshot import SNAPSHOT_DAY, Snapshot


def _months_through(spark: SparkSession, today: date) -> DataFrame:
    return batches_between(spark, Grain.MONTH, FIRST_MONTH, today)


def _filter_to_days(feed: DataFrame, days: DataFrame) -> DataFrame:
    """Filter the feed to the ``ingest_date`` values in ``days``, pruning partitions if it is partitioned by day."""
    # The calendar bounds the number of distinct dates; broadcasting them enables dynamic partition pruning.
    return feed.join(
        F.broadcast(days.select("ingest_date").distinct()), "ingest_date", "left_semi"
    )


def _count_rows_per_day(
    feed: DataFrame, days: DataFrame, relevance: Relevance
) -> DataFrame:
    """Count the relevant rows for each ``ingest_date`` in ``days`` as ``n_rows``."""
    return (
        _filter_to_days(feed.filter(relevance.holds()), days)
        .groupBy("ingest_date")
        .agg(F.count("*").alias("n_rows"))
    )


def plan_next_runs(
    feed: DataFrame,
    monthly_control: DataFrame,
    daily_control: DataFrame,
    today: date,
    relevance: Relevance = HOME,
) -> DataFrame:
    """Return the unfinished monthly and daily batches, with the number of relevant feed rows in each."""
    start = F.col("batch_start")
    months = get_unfinished_batches(
        _months_through(feed.sparkSession, today), monthly_control, Grain.MONTH
    )
    days = get_unfinished_batches(
        days_since_first_update(daily_control, today - timedelta(days=1)),
        daily_control,
        Grain.DAY,
    )
    pending_days = reduce(
        DataFrame.unionByName,
        [
            batches.select(
                F.lit(grain.value).alias("granularity"),
                start,
                F.when(F.isnull("status"), MISSING).otherwise(ERROR).alias("reason"),
                F.explode(Grain.DAY.starts(start, last_day)).alias("ingest_date"),
            )
            for grain, batches, last_day in (
                (Grain.MONTH, months, F.last_day(start)),
                (Grain.DAY, days, start),
            )
        ],
    )
    pending_counts = pending_days.join(
        _count_rows_per_day(feed, pending_days, relevance), "ingest_date", "left"
    )
    return pending_counts.groupBy("granularity", "batch_start", "reason").agg(
        total("n_rows").alias("rows_waiting")
    )


def pending_batches(
    spark: SparkSession, data_dir: str, today: date = SNAPSHOT_DAY
) -> DataFrame:
    """Report the batches that the next backfill and catch-up will process."""
    snapshot = Snapshot(spark, data_dir)
    return plan_next_runs(
        snapshot.feed(),
        snapshot.control(Grain.MONTH),
        snapshot.control(Grain.DAY),
        today,
    )


def verify_loads(
    articles: DataFrame,
    monthly_control: DataFrame,
    daily_control: DataFrame,
    today: date,
) -> DataFrame:
    """Return each month's status, its counts of done days, failed days and articles, and whether it needs attention."""
    article_stats = materialize(
        articles.groupBy(
            truncate_to_month(F.col("published_at")).alias("batch_start")
        ).agg(
            F.count("*").alias("n_articles"),
            F.max("published_at").cast("date").alias("last_day"),
        )
    )
    day_counts = daily_control.groupBy(
        truncate_to_month(F.col("day_start")).alias("batch_start")
    ).agg(
        F.count_if(F.col("status") == DONE).alias("done_days"),
        F.count_if(F.col("status") == ERROR).alias("error_days"),
    )
    months = (
        with_batch_status(
            _months_through(articles.sparkSession, today), monthly_control, Grain.MONTH
        )
        .join(day_counts, "batch_start", "left")
        .join(article_stats, "batch_start", "left")
        .fillna({"status": MISSING, "done_days": 0, "error_days": 0, "n_articles": 0})
    )
    needs_attention = (
        (F.col("status") == ERROR)
        | (F.col("error_days") > 0)
        | (F.col("n_articles") == 0)
    )
    return months.select(
        F.col("batch_start").alias("month_start"),
        "status",
        "rows_loaded",
        "done_days",
        "error_days",
        "n_articles",
        needs_attention.alias("needs_attention"),
        article_stats.agg(total("n_articles")).scalar().alias("total_articles"),
        article_stats.agg(F.max("last_day")).scalar().alias("last_published_day"),
    )


def load_verification(
    spark: SparkSession, data_dir: str, today: date = SNAPSHOT_DAY
) -> DataFrame:
    """Run the post-load verification on a snapshot."""
    snapshot = Snapshot(spark, data_dir)
    return verify_loads(
        snapshot.articles(),
        snapshot.control(Grain.MONTH),
        snapshot.control(Grain.DAY),
        today,
    )


def compare_end_rules(
    feed: DataFrame, today: date, relevance: Relevance = HOME
) -> DataFrame:
    """Count extracted rows and first-seen ids per month, for both exclusive and inclusive end dates."""
    last_month = today.replace(day=1)
    ingest_date = F.col("ingest_date")

    def month_if_in_range(date_col: Column) -> Column:
        return F.when(
            truncate_to_month(date_col).between(FIRST_MONTH, last_month),
            truncate_to_month(date_col),
        )

    # With an inclusive end date, the first day of a month also falls in the previous month's batch.
    extracted = extract(
        feed,
        FIRST_MONTH,
        Grain.MONTH.following(last_month),
        relevance,
        inclusive_end=True,
    ).select(
        "gkgrecordid",
        month_if_in_range(ingest_date).alias("own"),
        F.when(
            F.dayofmonth(ingest_date) == 1,
            month_if_in_range(F.date_sub(ingest_date, 1)),
        ).alias("spilled"),
    )
    ids = extracted.filter(F.isnotnull("gkgrecordid")).groupBy("gkgrecordid")
    ids = ids.agg(
        F.min("own").alias("first_own"),
        F.min(F.least("own", "spilled")).alias("first_either"),
    )
    unpivoted = extracted.unpivot(
        [], ["own", "spilled"], "measure", "batch_start"
    ).unionByName(
        ids.unpivot([], ["first_own", "first_either"], "measure", "batch_start")
    )
    measure = F.col("measure")
    counts = unpivoted.groupBy("batch_start").agg(
        F.count_if(measure == "own").alias("rows_half_open"),
        F.count_if(measure.isin("own", "spilled")).alias("rows_inclusive"),
        F.count_if(measure == "first_own").alias("ids_half_open"),
        F.count_if(measure == "first_either").alias("ids_inclusive"),
    )
    months = _months_through(feed.sparkSession, today).join(
        counts, "batch_start", "left"
    )
    return months.fillna(0).withColumnRenamed("batch_start", "month_start")


def inclusive_end_overlap(
    spark: SparkSession, data_dir: str, today: date = SNAPSHOT_DAY
) -> DataFrame:
    """Report how monthly extracts change with an inclusive end date, as used by older loads."""
    return compare_end_rules(Snapshot(spark, data_dir).feed(), today)


def reconcile(
    feed: DataFrame, articles: DataFrame, relevance: Relevance = HOME
) -> DataFrame:
    """Count the ids per month that are in both the feed and the store, only the feed, or only the store.

    An id is counted in the month it was first ingested. Store-only ids use the publication month, falling back to the
    load month.
    """
    feed_ids = feed.filter(relevance.holds() & F.isnotnull("gkgrecordid")).select(
        F.col("gkgrecordid").alias("gkg_record_id"), "ingest_date"
    )
    stored_ids = articles.select(
        "gkg_record_id",
        F.coalesce("published_at", "loaded_at").cast("date").alias("stored_day"),
    )
    all_ids = (
        feed_ids.unionByName(stored_ids, allowMissingColumns=True)
        .groupBy("gkg_record_id")
        .agg(
            F.min("ingest_date").alias("feed_day"),
            F.min("stored_day").alias("stored_day"),
        )
    )
    return all_ids.groupBy(
        truncate_to_month(F.coalesce("feed_day", "stored_day")).alias("month_start")
    ).agg(
        F.count_if(F.isnotnull("feed_day") & F.isnotnull("stored_day")).alias("n_both"),
        F.count_if(F.isnull("stored_day")).alias("n_feed_only"),
        F.count_if(F.isnull("feed_day")).alias("n_store_only"),
    )


def feed_store_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report counts of relevant records that were never loaded and of stored articles no longer in the feed."""
    snapshot = Snapshot(spark, data_dir)
    return reconcile(snapshot.feed(), snapshot.articles())


def find_gaps(
    articles: DataFrame, monthly_control: DataFrame, daily_control: DataFrame
) -> DataFrame:
    """Find each range of consecutive days with no published articles, and count its days that are in a failed batch."""
    published_days = (
        articles.select(F.col("published_at").cast("date").alias("day"))
        .dropna()
        .distinct()
    )
    gaps = published_days.select(
        F.date_add("day", 1).alias("gap_start"),
        F.date_sub(
            F.lead("day").over(unpartitioned_calendar_window().orderBy("day")), 1
        ).alias("gap_end"),
    )
    gap_days = (
        gaps.withColumn(
            "day_start",
            F.explode(Grain.DAY.starts(F.col("gap_start"), F.col("gap_end"))),
        )
        .withColumn("month_start", truncate_to_month(F.col("day_start")))
        .join(
            daily_control.select("day_start", F.col("status").alias("day_status")),
            "day_start",
            "left",
        )
        .join(
            monthly_control.select(
                "month_start", F.col("status").alias("month_status")
            ),
            "month_start",
            "left",
        )
    )
    in_failed_batch = (F.col("day_status") == ERROR) | (F.col("month_status") == ERROR)
    return gap_days.groupBy("gap_start", "gap_end").agg(
        F.count("*").cast("int").alias("n_days"),
        F.count_if(in_failed_batch).cast("int").alias("n_failed_days"),
    )


def coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """The holes in the store's timeline."""
    snapshot = Snapshot(spark, data_dir)
    return find_gaps(
        snapshot.articles(), snapshot.control(Grain.MONTH), snapshot.control(Grain.DAY)
    )


def _find_missing_ids(
    feed: DataFrame, articles: DataFrame, relevance: Relevance
) -> DataFrame:
    """Count the valid, relevant feed rows per ``ingest_date`` and ``gkg_record_id`` for ids missing from the store."""
    valid_rows = feed.filter(relevance.holds() & is_valid_record()).withColumnRenamed(
        "gkgrecordid", "gkg_record_id"
    )
    return (
        valid_rows.groupBy("ingest_date", "gkg_record_id")
        .count()
        .join(articles, "gkg_record_id", "left_anti")
    )


def find_unfetched_days(
    feed: DataFrame,
    articles: DataFrame,
    monthly_control: DataFrame,
    daily_control: DataFrame,
    history: DataFrame,
    relevance: Relevance = HOME,
) -> DataFrame:
    """Find days that had not ended when their month was loaded, and that no daily batch or later range load fetched.

    ``rows_waiting`` counts the rows whose ids are missing from the store. They need a range load, because the backfill
    never reprocesses a completed month. A control row holds the time of a month's first attempt, so the latest success
    in ``history`` takes precedence.
    """
    successes = history.filter(F.col("status") == DONE)
    start = F.col("batch_start")
    loads_by_month = successes.filter(
        F.col("granularity") == Grain.MONTH.value
    ).groupBy(start.alias("month_start"))
    months = monthly_control.filter(F.col("status") == DONE)
    months = months.join(
        loads_by_month.agg(F.max("processed_at").alias("loaded_at")),
        "month_start",
        "left",
    )
    recorded_at = F.coalesce("loaded_at", "processed_at")
    month = F.col("month_start")
    remaining_days = Grain.DAY.starts(
        F.greatest(month, recorded_at.cast("date")), F.last_day(month)
    )

    elapsed_days = Grain.DAY.starts(
        start, F.date_sub(F.least("batch_end", F.col("processed_at").cast("date")), 1)
    )
    range_days = successes.filter(F.col("granularity") == BY_RANGE).select(
        F.explode(elapsed_days)
    )
    fetched_days = (
        daily_control.filter(F.col("status") == DONE)
        .select(F.col("day_start").alias("ingest_date"))
        .union(range_days)
    )
    days = months.select(
        F.explode(remaining_days).alias("ingest_date"),
        recorded_at.alias("month_recorded_at"),
    )
    days = days.join(fetched_days, "ingest_date", "left_anti")

    missing_by_day = _find_missing_ids(
        _filter_to_days(feed, days), articles, relevance
    ).groupBy("ingest_date")
    report = days.join(
        missing_by_day.agg(F.sum("count").alias("rows_waiting")), "ingest_date", "left"
    ).fillna(0)
    return report.withColumnRenamed("ingest_date", "day_start")


def unfetched_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the days that a mid-month backfill marked done without fetching them."""
    snapshot = Snapshot(spark, data_dir)
    control_tables = snapshot.control(Grain.MONTH), snapshot.control(Grain.DAY)
    return find_unfetched_days(
        snapshot.feed(), snapshot.articles(), *control_tables, snapshot.history()
    )


def find_count_drift(
    feed: DataFrame,
    articles: DataFrame,
    monthly_control: DataFrame,
    daily_control: DataFrame,
    relevance: Relevance = HOME,
) -> DataFrame:
    """Find completed batches that have missing ids and whose relevant feed row count differs from the recorded count.

    No job reprocesses a completed batch, so late-arriving rows for a past day need a range load. Once they are loaded,
    the batch no longer appears in this report.
    """
    batch_keys = ["granularity", "batch_start"]
    batch_start_by_grain = map_by_kind(
        {grain.value: grain.start_of(F.col("ingest_date")) for grain in Grain}
    )

    def aggregate_by_batch(df: DataFrame, agg_expr: Column) -> DataFrame:
        return (
            df.select("*", F.explode(batch_start_by_grain).alias(*batch_keys))
            .groupBy(batch_keys)
            .agg(agg_expr)
        )

    daily_counts = feed.filter(relevance.holds()).groupBy("ingest_date").count()
    feed_counts = aggregate_by_batch(daily_counts, F.sum("count").alias("rows_in_feed"))
    missing_counts = aggregate_by_batch(
        _find_missing_ids(feed, articles, relevance),
        F.count_distinct("gkg_record_id").alias("ids_missing"),
    )
    recorded_counts = [
        control.filter(F.col("status") == DONE).select(
            F.lit(grain.value), grain.key, F.col("rows_loaded").cast("long")
        )
        for grain, control in (
            (Grain.MONTH, monthly_control),
            (Grain.DAY, daily_control),
        )
    ]
    completed = reduce(DataFrame.union, recorded_counts).toDF(
        *batch_keys, "rows_loaded"
    )
    return (
        completed.join(feed_counts, batch_keys)
        .join(missing_counts, batch_keys)
        .filter(F.col("rows_loaded") != F.col("rows_in_feed"))
    )


def batch_count_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report completed months and days whose source row count has changed since loading and that are missing articles."""
    snapshot = Snapshot(spark, data_dir)
    control_tables = snapshot.control(Grain.MONTH), snapshot.control(Grain.DAY)
    return find_count_drift(snapshot.feed(), snapshot.articles(), *control_tables)
