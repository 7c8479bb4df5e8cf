"""Loading pending monthly or daily batches and recording their outcomes."""

import logging
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from typing import TypeVar

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsweir.functions.periods import Grain
from newsweir.functions.relevance import HOME, Relevance
from newsweir.operators.articles import LoadMetadata
from newsweir.operators.control import ERROR, upsert_attempts, get_unfinished_batches
from newsweir.parallel import run_concurrently
from newsweir.plans.loads.inserting import (
    BadRowPolicy,
    BatchOutcome,
    BatchStats,
    outcomes_to_history,
    insert_batches,
    collect_batch_stats,
)
from newsweir.sources.feed import extract_batches
from newsweir.sources.store import ArticleStore

log = logging.getLogger(__name__)

# Limits reprocessing after an interrupted run to this many extracted rows, or to one batch if it is larger.
ROWS_PER_PASS = 200_000_000

Result = TypeVar("Result")


@dataclass(frozen=True)
class BatchLoader:
    """Loads monthly or daily batches from a feed into a store and records their outcomes.

    Articles are written before control rows. If a run stops between the two writes, its batches remain pending and the
    next run detects that their articles are already stored.
    """

    store: ArticleStore
    feed: DataFrame
    grain: Grain
    stamp: LoadMetadata
    bad_rows: BadRowPolicy = BadRowPolicy.FAIL_BATCH
    relevance: Relevance = HOME

    def run(
        self,
        batches_df: DataFrame,
        rows_per_pass: int = ROWS_PER_PASS,
        batches_per_pass: int | None = None,
        after_pass: Callable[[list[BatchOutcome]], None] | None = None,
    ) -> list[BatchOutcome]:
        """Load the pending batches in ``batches_df``, oldest first, recording each pass before starting the next.

        Each pass includes at least one batch and adds more up to the ``rows_per_pass`` and ``batches_per_pass`` limits.
        """
        if not (batch_starts := self.pending(batches_df)):
            return []
        batch_stats, read_failures = self._on_readable(
            batch_starts,
            lambda readable_starts: collect_batch_stats(self._rows(readable_starts)),
            {},
        )
        outcomes = []
        for pass_starts in _split_into_passes(
            batch_starts, batch_stats, rows_per_pass, batches_per_pass
        ):
            insert_outcomes = self.insert(
                [start for start in pass_starts if start not in read_failures],
                batch_stats,
            )
            pass_outcomes = sorted(
                insert_outcomes
                + [
                    read_failures[start]
                    for start in pass_starts
                    if start in read_failures
                ]
            )
            self.record(pass_outcomes)
            if after_pass:
                after_pass(pass_outcomes)
            outcomes += pass_outcomes
        return outcomes

    def pending(self, batches_df: DataFrame) -> list[date]:
        """Return the start dates of unfinished batches, oldest first."""
        pending_df = get_unfinished_batches(
            batches_df, self.store.control[self.grain].read(), self.grain
        )
        return sorted(row.batch_start for row in pending_df.collect())

    def insert(
        self,
        batch_starts: Sequence[date],
        batch_stats: Mapping[date, BatchStats] | None = None,
    ) -> list[BatchOutcome]:
        """Insert the articles of the given batches, oldest first, computing ``batch_stats`` if not provided."""

        def load(readable_starts: Sequence[date]) -> list[BatchOutcome]:
            extracted_df = self._rows(readable_starts)
            all_stats = (
                collect_batch_stats(extracted_df)
                if batch_stats is None
                else batch_stats
            )
            selected_stats = {
                start: all_stats[start]
                for start in readable_starts
                if start in all_stats
            }
            return insert_batches(
                self.store, extracted_df, selected_stats, self.stamp, self.bad_rows
            )

        outcomes, read_failures = self._on_readable(batch_starts, load, [])
        outcomes_by_start = {
            outcome.batch_start: outcome for outcome in outcomes
        } | read_failures
        return [
            outcomes_by_start.get(start, BatchOutcome(start)) for start in batch_starts
        ]

    def record(self, outcomes: Sequence[BatchOutcome]) -> None:
        """Upsert the outcomes into the control table and append them to the history table."""
        spark = self.store.spark
        control_table = self.store.control[self.grain]
        attempts_df = outcomes_to_history(
            spark, outcomes, self.grain.value, self.stamp
        ).withColumn("attempt_id", F.lit(0))
        run_concurrently(
            spark,
            lambda: control_table.replace(
                upsert_attempts(control_table.read(), attempts_df, self.grain)
            ),
            lambda: self.store.history.append(attempts_df),
        )

    def _rows(self, batch_starts: Sequence[date]) -> DataFrame:
        return extract_batches(self.feed, self.grain, batch_starts, self.relevance)

    def _on_readable(
        self,
        batch_starts: Sequence[date],
        operation: Callable[[Sequence[date]], Result],
        empty_result: Result,
    ) -> tuple[Result, dict[date, BatchOutcome]]:
        """Run ``operation`` on the readable batches and return its result with failure outcomes for the rest.

        If the operation fails but every batch is readable, the error is not batch-specific and is re-raised.
        """
        try:
            return operation(batch_starts) if batch_starts else empty_result, {}
        except (PySparkException, Py4JJavaError) as error:
            if not _is_possible_batch_error(error) or not (
                read_failures := self._find_unreadable(batch_starts)
            ):
                raise
        readable_starts = [
            start for start in batch_starts if start not in read_failures
        ]
        return (
            operation(readable_starts) if readable_starts else empty_result
        ), read_failures

    def _find_unreadable(
        self, batch_starts: Sequence[date]
    ) -> dict[date, BatchOutcome]:
        """Isolate unreadable batches by scanning them into a no-op sink and recursively bisecting on failure."""
        try:
            self._rows(batch_starts).write.format("noop").mode("overwrite").save()
        except (PySparkException, Py4JJavaError) as error:
            if not _is_possible_batch_error(error):
                raise
            if len(batch_starts) > 1:
                middle = len(batch_starts) // 2
                return self._find_unreadable(
                    batch_starts[:middle]
                ) | self._find_unreadable(batch_starts[middle:])
            log.exception(
                "The %s of %s could not be read", self.grain.value, batch_starts[0]
            )
            return {
                batch_starts[0]: BatchOutcome(
                    batch_starts[0], ERROR, failure=_error_summary(error)
                )
            }
        return {}


def _split_into_passes(
    batch_starts: Sequence[date],
    batch_stats: Mapping[date, BatchStats],
    max_rows: int,
    max_batches: int | None,
) -> Iterator[list[date]]:
    pass_starts, n_rows = [], 0
    for start in batch_starts:
        n_batch_rows = batch_stats.get(start, BatchStats()).ids.n_rows
        if pass_starts and (
            n_rows + n_batch_rows > max_rows or len(pass_starts) == max_batches
        ):
            yield pass_starts
            pass_starts, n_rows = [], 0
        pass_starts.append(start)
        n_rows += n_batch_rows
    yield pass_starts


def _error_summary(error: Exception) -> str:
    """Return the first line of the error message, without the stack trace."""
    return str(
        error.java_exception if isinstance(error, Py4JJavaError) else error
    ).partition("\n")[0]


def _is_possible_batch_error(error: Exception) -> bool:
    """Return whether a batch could have caused the error, which excludes analysis errors and job cancellations."""
    return not isinstance(
        error, AnalysisException
    ) and "SPARK_JOB_CANCELLED" not in str(error)
