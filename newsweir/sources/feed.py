"""Read the raw feed and extract date ranges from it."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from newsweir.functions.periods import Grain, is_in_dates
from newsweir.functions.relevance import HOME, Relevance
from newsweir.sources import schemas
from newsweir.sources.archive import FeedArchive


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet feed, or a :class:`FeedArchive`, with its declared schema."""
    archive = FeedArchive(spark, path)
    return (
        archive.read()
        if archive.days.exists()
        else spark.read.schema(schemas.FEED).parquet(path)
    )


def connect_feed(
    spark: SparkSession,
    source: str,
    source_format: str,
    ingest_column: str = "ingest_date",
    **options: str
) -> DataFrame:
    """Read the feed from any Spark data source, such as ORC files or a warehouse connector."""
    return normalize_feed(
        spark.read.load(source, source_format, **options), ingest_column
    )


def normalize_feed(source: DataFrame, ingest_column: str = "ingest_date") -> DataFrame:
    """Conform ``source`` to the feed schema, matching raw columns by case-insensitive name and casting them to string.

    Tools that store nullable integers as floats use NaN for missing values and print numbers like 2.015E13. These are
    converted to null and plain digits, respectively.
    """
    fields = {field.name.lower(): field for field in source.schema}
    columns = []
    for name in schemas.RAW_COLUMNS:
        value = F.col(fields[name].name)
        if isinstance(fields[name].dataType, DoubleType | FloatType):
            as_long = value.try_cast("long")
            value = F.when(as_long == value, as_long.cast("string")).when(
                ~F.isnan(value), value.cast("string")
            )
        columns.append(value.cast("string").alias(name))
    return source.select(
        *columns, F.col(ingest_column).cast("date").alias("ingest_date")
    )


def write_feed_by_day(feed: DataFrame, path: str) -> None:
    """Append rows to a feed partitioned by ``ingest_date``, so that extraction benefits from partition pruning."""
    feed.hint("rebalance", "ingest_date").write.parquet(
        path, mode="append", partitionBy="ingest_date"
    )


def extract(
    feed: DataFrame,
    start: date,
    end: date,
    relevance: Relevance = HOME,
    inclusive_end: bool = False,
) -> DataFrame:
    """Return the relevant rows with an ingest date in ``[start, end)``.

    ``inclusive_end`` also includes the end date, as older loads did. The date column is compared directly to allow
    predicate pushdown.
    """
    day = F.col("ingest_date")
    return feed.filter(
        (day >= start)
        & (day <= end if inclusive_end else day < end)
        & relevance.holds()
    )


def extract_batches(
    feed: DataFrame,
    grain: Grain,
    batch_starts: Sequence[date],
    relevance: Relevance = HOME,
) -> DataFrame:
    """Extract the relevant rows for the given months or days in a single scan, adding a ``batch_start`` column."""
    df = extract(feed, min(batch_starts), grain.following(max(batch_starts)), relevance)
    df = df.withColumn("batch_start", grain.start_of(F.col("ingest_date")))
    return df.filter(is_in_dates("batch_start", batch_starts))
