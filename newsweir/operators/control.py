"""Control table operations: find unfinished batches and record the outcome of load attempts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsweir.functions.periods import Grain

DONE = "done"
ERROR = "error"
MISSING = "missing"

# Granularity recorded in the history for range loads, which have no control table.
BY_RANGE = "range"


def batches_between(
    spark: SparkSession, grain: Grain, start_date: date, end_date: date
) -> DataFrame:
    """Return one ``batch_start`` per month or day from ``start_date`` to ``end_date``, inclusive."""
    batch_starts = grain.starts(F.lit(start_date), F.lit(end_date))
    return spark.range(1, numPartitions=1).select(
        F.explode(batch_starts).alias("batch_start")
    )


def days_since_first_update(daily_control: DataFrame, end_date: date) -> DataFrame:
    """Return one ``batch_start`` per day from the earliest recorded day to ``end_date``, inclusive.

    The result is empty if the control table is empty.
    """
    first_day = daily_control.agg(F.min("day_start").alias("first"))
    return first_day.select(
        F.explode(Grain.DAY.starts(F.col("first"), F.lit(end_date))).alias(
            "batch_start"
        )
    )


def with_batch_status(
    batches: DataFrame, control: DataFrame, grain: Grain
) -> DataFrame:
    """Add each batch's recorded ``status`` and ``rows_loaded``, null where it has no control row."""
    batch_status = control.select(
        F.col(grain.key).alias("batch_start"),
        "status",
        F.col("rows_loaded").cast("long"),
    )
    return batches.join(batch_status, "batch_start", "left")


def get_unfinished_batches(
    batches: DataFrame, control: DataFrame, grain: Grain
) -> DataFrame:
    """Return the batches that failed or never ran, with their recorded state."""
    return with_batch_status(batches, control, grain).filter(
        ~F.col("status").eqNullSafe(DONE)
    )


def upsert_attempts(control: DataFrame, attempts: DataFrame, grain: Grain) -> DataFrame:
    """Return the control table with the attempts for ``grain`` upserted in order of timestamp and id.

    The last attempt sets the status. Only a successful one sets the row count, so a failure keeps the last good
    count, or 0 for a new batch. ``processed_at`` remains the time at which the batch was first recorded.
    """
    relevant_attempts = attempts.filter(
        (F.col("granularity") == grain.value) & F.col("status").isin(DONE, ERROR)
    )
    # A batch's existing control row has a null attempt id and sorts before all of its attempts.
    history = control.unionByName(
        relevant_attempts.withColumnRenamed("batch_start", grain.key),
        allowMissingColumns=True,
    )
    sort_key = F.struct(F.isnotnull("attempt_id"), "processed_at", "attempt_id")
    has_valid_count = F.isnull("attempt_id") | (F.col("status") == DONE)
    row_count = F.when(has_valid_count, F.col("rows_loaded")).otherwise(0).cast("long")
    return history.groupBy(grain.key).agg(
        F.max_by("status", sort_key).alias("status"),
        F.max_by(row_count, F.struct(has_valid_count, sort_key)).alias("rows_loaded"),
        F.min_by("processed_at", sort_key).alias("processed_at"),
    )
