"""Load multiple batches in a single pass, with the same result as loading them sequentially.

When batches load oldest first, each id gets the best record from the first successful batch that contains it. A batch's
success depends only on its own rows, so failed batches are identified first and the rest are deduplicated in a single
aggregation. Years of history therefore cost one shuffle and one store scan instead of one per month.
"""

from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date
from enum import Enum

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsweir.functions.periods import (
    is_in_dates,
    truncate_to_month,
    timestamp_ntz_literal,
)
from newsweir.functions.records import (
    BAD_DATE,
    NULL_ID,
    is_valid_record,
    published_day,
    reject_reason,
    row_digest,
)
from newsweir.operators.articles import LoadMetadata, select_new_records, parse_articles
from newsweir.operators.control import DONE, ERROR
from newsweir.operators.copies import best_record_agg
from newsweir.operators.keys import semi_join_keys
from newsweir.operators.sizes import Size, estimate_row_bytes
from newsweir.sources import schemas
from newsweir.sources.ids import ArticleIdIndex
from newsweir.sources.store import ArticleStore


class BadRowPolicy(Enum):
    """How a load handles rows with a null id or an invalid date."""

    FAIL_BATCH = "fail"
    QUARANTINE = "quarantine"


@dataclass(frozen=True, order=True)
class BatchOutcome:
    """A batch's status, counts and failure reason. ``rows_loaded`` counts all extracted rows, including duplicates."""

    batch_start: date
    status: str = DONE
    rows_loaded: int = 0
    rows_rejected: int = 0
    rows_inserted: int = 0
    failure: str | None = None


@dataclass
class BatchStats:
    """Batch statistics from an initial column-pruned scan, used to choose and plan the remaining steps."""

    ids: Size = Size()
    bad_ids: Size = Size()
    has_null_id: bool = False
    rows_by_month: Counter = field(default_factory=Counter)


def collect_batch_stats(df: DataFrame) -> dict[date, BatchStats]:
    """Collect per-batch statistics. Grouping by ``batch_start`` and publication month bounds the rows collected."""
    id_bytes = estimate_row_bytes([schemas.FEED["gkgrecordid"]])
    counts = df.groupBy(
        "batch_start", truncate_to_month(published_day()), reject_reason()
    ).agg(F.count("*"), F.sum(id_bytes))
    batch_stats = defaultdict(BatchStats)
    for start, month, reason, n_rows, n_bytes in counts.collect():
        stats = batch_stats[start]
        stats.ids += Size(n_rows, n_bytes)
        stats.rows_by_month[month] += n_rows
        if reason:
            stats.bad_ids += Size(n_rows, n_bytes)
            stats.has_null_id |= reason == NULL_ID
    return dict(batch_stats)


def outcomes_to_history(
    spark: SparkSession,
    outcomes: Sequence[BatchOutcome],
    granularity: str,
    metadata: LoadMetadata,
) -> DataFrame:
    """Convert batch outcomes to load history rows."""
    # Unlike a list of rows, an Arrow table can be passed to Spark without starting Python workers.
    columns = {
        name: [getattr(outcome, name) for outcome in outcomes]
        for name in schemas.OUTCOMES.names
    }
    run_columns = {
        "granularity": F.lit(granularity),
        "processed_at": timestamp_ntz_literal(metadata.loaded_at),
        "batch_end": F.lit(None),
    }
    return (
        spark.createDataFrame(pa.table(columns), schemas.OUTCOMES)
        .withColumns(run_columns)
        .coalesce(1)
    )


def quarantine_bad_rows(
    store: ArticleStore, df: DataFrame, metadata: LoadMetadata
) -> None:
    """Append invalid rows to quarantine in full with a reject reason, skipping any that are already there.

    Rows are matched on their raw columns, and also on ``ingest_date`` when both sides have one.
    """
    if "ingest_date" not in df.columns:
        df = df.withColumn("ingest_date", F.lit(None).cast("date"))
    invalid_rows = df.filter(~is_valid_record()).withColumns(
        {"reason": reject_reason(), "extraction_batch_id": metadata.batch_id()}
    )
    digest = row_digest(schemas.RAW_COLUMNS)
    quarantined = store.quarantine.read().select(
        digest.alias("known_digest"), F.col("ingest_date").alias("known_day")
    )
    is_quarantined = (digest == F.col("known_digest")) & F.coalesce(
        F.col("ingest_date") == F.col("known_day"), F.lit(True)
    )
    store.quarantine.append(
        invalid_rows.join(quarantined.distinct(), is_quarantined, "left_anti").hint(
            "rebalance"
        )
    )


def insert_batches(
    store: ArticleStore,
    df: DataFrame,
    batch_stats: Mapping[date, BatchStats],
    metadata: LoadMetadata,
    policy: BadRowPolicy,
) -> list[BatchOutcome]:
    """Insert new articles from raw rows tagged with ``batch_start``, and return one outcome per ``batch_stats`` entry."""
    invalid_stats = {
        start: stats for start, stats in batch_stats.items() if stats.bad_ids.n_rows
    }
    failures = (
        _find_failed_batches(df, invalid_stats)
        if policy is BadRowPolicy.FAIL_BATCH
        else {}
    )
    if invalid_stats and policy is BadRowPolicy.QUARANTINE:
        quarantine_bad_rows(
            store, df.filter(is_in_dates("batch_start", invalid_stats)), metadata
        )

    passed_stats = {
        start: stats for start, stats in batch_stats.items() if start not in failures
    }
    successes = _append_new(
        store, df.filter(~is_in_dates("batch_start", failures)), passed_stats, metadata
    )
    return [
        BatchOutcome(start, ERROR, failure=reason) for start, reason in failures.items()
    ] + successes


def insert_batch(
    store: ArticleStore,
    df: DataFrame,
    metadata: LoadMetadata,
    start: date | None = None,
    extracted: DataFrame | None = None,
    stored_ids: ArticleIdIndex | None = None,
) -> BatchOutcome:
    """Insert the new articles from a single batch. ``start`` defaults to the load date.

    Invalid rows are quarantined. They are read from ``extracted`` if given, as it still has the ``ingest_date`` that
    staging drops. Passing ``stored_ids`` avoids scanning existing articles, but the index must be kept up to date.
    """
    start = start or metadata.loaded_at.date()
    df, extracted = (
        frame.withColumn("batch_start", F.lit(start)) for frame in (df, extracted or df)
    )
    if not (batch_stats := collect_batch_stats(df)):
        return BatchOutcome(start)
    if batch_stats[start].bad_ids.n_rows:
        quarantine_bad_rows(store, extracted, metadata)
    (outcome,) = _append_new(store, df, batch_stats, metadata, stored_ids)
    return outcome


def _find_failed_batches(
    df: DataFrame, invalid_stats: Mapping[date, BatchStats]
) -> dict[date, str]:
    """Return the failure reason for each batch with a null id, or with an invalid date that survives deduplication."""
    failures = {
        start: NULL_ID for start, stats in invalid_stats.items() if stats.has_null_id
    }
    if bad_date_batches := invalid_stats.keys() - failures.keys():
        batch_rows = df.filter(is_in_dates("batch_start", bad_date_batches))
        bad_date_ids = batch_rows.filter(~is_valid_record()).select("gkgrecordid")
        candidates = semi_join_keys(
            batch_rows,
            bad_date_ids,
            sum((invalid_stats[start].bad_ids for start in bad_date_batches), Size()),
        )
        # The date is the first tiebreaker, so later columns cannot change which date is selected.
        deduplicated = candidates.groupBy("gkgrecordid", "batch_start").agg(
            best_record_agg(["date"])["date"].alias("date")
        )
        failed_batches = (
            deduplicated.filter(~is_valid_record()).select("batch_start").distinct()
        )
        failures |= {row.batch_start: BAD_DATE for row in failed_batches.collect()}
    return failures


def _append_new(
    store: ArticleStore,
    df: DataFrame,
    batch_stats: Mapping[date, BatchStats],
    metadata: LoadMetadata,
    stored_ids: ArticleIdIndex | None = None,
) -> list[BatchOutcome]:
    """Append the articles not yet in the store, and return an outcome for each batch in ``batch_stats``."""
    if not batch_stats:
        return []
    ids_size = sum((stats.ids for stats in batch_stats.values()), Size())
    rows_by_month = sum(
        (stats.rows_by_month for stats in batch_stats.values()), Counter()
    )
    existing = (
        stored_ids.covering(df.select("gkgrecordid"))
        if stored_ids
        else store.articles.read()
    )
    articles = parse_articles(
        select_new_records(df, existing, ids_size, earliest="batch_start"),
        metadata,
        "batch_start",
    )
    count_exprs = ", ".join(
        f"count_if(batch_start = DATE '{start}')" for start in batch_stats
    )
    inserted_counts = store.articles.append_with(
        articles, F.expr(f"array({count_exprs})"), rows_by_month
    )
    if stored_ids:
        stored_ids.catch_up(rows_by_month)
    return [
        BatchOutcome(start, DONE, stats.ids.n_rows, stats.bad_ids.n_rows, n_inserted)
        for (start, stats), n_inserted in zip(batch_stats.items(), inserted_counts)
    ]
