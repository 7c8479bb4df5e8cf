"""Feed quality metrics: malformed values and arrival delay."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsweir.functions.parsing import AMOUNT_BLOCK, LOCATION_BLOCK, NAME_BLOCK, blocks
from newsweir.functions.periods import unpartitioned_calendar_window
from newsweir.functions.records import published_day
from newsweir.functions.relevance import HOME, Relevance
from newsweir.sources.snapshot import Snapshot

_BLOCK_PATTERNS = {
    "v2themes": NAME_BLOCK,
    "v2organizations": NAME_BLOCK,
    "v2persons": NAME_BLOCK,
    "v2locations": LOCATION_BLOCK,
    "amounts": AMOUNT_BLOCK,
    "allnames": NAME_BLOCK,
}


def count_malformed_blocks(feed: DataFrame) -> DataFrame:
    """Count total blocks, malformed blocks and affected rows per ingestion year and field."""

    def validate_blocks(field: str, pattern: str) -> Column:
        valid_flags = F.transform(
            blocks(F.col(field)), lambda block: block.rlike(pattern)
        )
        return F.struct(F.lit(field).alias("field_name"), valid_flags.alias("fits"))

    checks = F.array(
        [validate_blocks(field, pattern) for field, pattern in _BLOCK_PATTERNS.items()]
    )
    fields = feed.select(
        F.year("ingest_date").alias("ingest_year"), F.inline(checks)
    ).filter(F.array_size("fits") > 0)
    counts = fields.groupBy("ingest_year", "field_name").agg(
        F.sum(F.array_size("fits")).alias("n_blocks"),
        F.sum(F.array_size(F.array_remove("fits", True))).alias("n_malformed"),
        F.count_if(F.array_contains("fits", False)).alias("n_rows_affected"),
    )
    return counts.withColumn(
        "malformed_share", F.col("n_malformed") / F.col("n_blocks")
    )


def malformed_value_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much data is lost to permissive parsing."""
    return count_malformed_blocks(Snapshot(spark, data_dir).feed())


def measure_arrival_delay(feed: DataFrame, relevance: Relevance = HOME) -> DataFrame:
    """Compute the distribution of days between publication and first ingestion for relevant records."""
    record_delays = (
        feed.filter(relevance.holds() & F.isnotnull("gkgrecordid"))
        .groupBy("gkgrecordid")
        .agg(F.min(F.datediff("ingest_date", published_day())).alias("delay_days"))
    )
    counts = (
        record_delays.filter(F.isnotnull("delay_days"))
        .groupBy("delay_days")
        .agg(F.count("*").alias("n_ids"))
    )
    running_total = F.sum("n_ids").over(
        unpartitioned_calendar_window().orderBy("delay_days")
    )
    return counts.withColumn(
        "cumulative_share",
        running_total / F.sum("n_ids").over(unpartitioned_calendar_window()),
    )


def arrival_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report arrival delays, showing how long it takes for a day's data to be complete."""
    return measure_arrival_delay(Snapshot(spark, data_dir).feed())
