"""Daily archiving of raw feed deliveries, with statistics on each day's scan size."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsweir.functions.relevance import HOME, Relevance
from newsweir.scratch import new_folder
from newsweir.sources import schemas
from newsweir.sources.archive import FeedArchive
from newsweir.sources.snapshot import Snapshot


def describe_days(archive: FeedArchive, relevance: Relevance = HOME) -> DataFrame:
    """Return each archived day's source delivery, counts of rows, distinct IDs and relevant rows, and text bytes."""
    text_bytes = sum(
        F.coalesce(F.octet_length(name), F.lit(0)).cast("long")
        for name in schemas.RAW_COLUMNS
    )
    daily_stats_df = (
        archive.read()
        .groupBy("ingest_date")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("gkgrecordid").alias("n_ids"),
            F.count_if(relevance.holds()).alias("n_relevant"),
            F.sum(text_bytes).alias("text_bytes"),
        )
    )
    return archive.days.read().drop("filing").join(daily_stats_df, "ingest_date")


def feed_day_archive(
    spark: SparkSession,
    data_dir: str,
    first_end_date: date = date(2020, 6, 1),
    second_start_date: date = date(2020, 5, 15),
) -> DataFrame:
    """Archive the full feed in two overlapping deliveries and return statistics for each archived day."""
    feed_df = Snapshot(spark, data_dir).feed()
    archive = FeedArchive(spark, new_folder(spark, "archive"))
    archive.deliver(feed_df.filter(F.col("ingest_date") < first_end_date), 1)
    archive.deliver(feed_df.filter(F.col("ingest_date") >= second_start_date), 2)
    return describe_days(archive)
