"""Helpers for building small test inputs. All names, hosts and malformed strings in the tests are synthetic."""

from contextlib import contextmanager
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from newsweir.operators.sizes import BROADCAST_SETTING
from newsweir.sources import schemas

# Force small inputs through the code paths for data too large to broadcast, inline or process in a single task.
LARGE_SCALE_SETTINGS = {
    BROADCAST_SETTING: "-1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

SNAPSHOT_SCHEMAS = {
    "news_feed": schemas.FEED,
    "staging_batch": schemas.STAGING,
    "stored_articles": schemas.ARTICLES,
    "article_reviews": schemas.REVIEWS,
    "batch_control": schemas.control("month_start", schemas.INT),
    "daily_control": schemas.control("day_start", schemas.INT),
    "batch_attempts": schemas.ATTEMPTS,
    "category_rules": schemas.RULES,
    "saved_searches": schemas.SEARCHES,
}


def make_feed_row(record_id, day="2020-01-15", **overrides):
    """Build a valid, relevant feed row published and ingested on ``day``."""
    return {
        "gkgrecordid": record_id,
        "date": f"{day.replace('-', '')}120000",
        "sourcecommonname": "diario.cl.example",
        "ingest_date": date.fromisoformat(day),
    } | overrides


def article(record_id, **overrides):
    """Build a stored article row whose theme, organization and person arrays default to empty."""
    return {
        "gkg_record_id": str(record_id),
        "published_at": datetime(2020, 1, 10, 12),
        "theme_codes": [],
        "organization_names": [],
        "person_names": [],
        "loaded_at": datetime(2020, 1, 11),
        "extraction_batch_id": "earlier",
    } | overrides


def make_arrow_table(schema, rows):
    """Build an Arrow table from rows given as dicts or tuples."""
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(spark, schema, rows):
    """Build a DataFrame from ``rows``. ``schema`` may be a StructType or a DDL string."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def make_feed_df(spark, *rows):
    return make_df(spark, schemas.FEED, rows)


def make_articles_df(spark, *rows):
    return make_df(spark, schemas.ARTICLES, rows)


def write_snapshot(folder, **tables):
    """Write a snapshot to ``folder`` and return its path. Omitted tables are written empty."""
    for name, schema in SNAPSHOT_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])),
            Path(folder, f"{name}.parquet"),
        )
    return str(folder)


def read_rows(folder, table_name):
    """Read a snapshot table as a list of dicts."""
    return pq.read_table(Path(folder, f"{table_name}.parquet")).to_pylist()


def get_distinct_values(row, column):
    """Return the distinct, non-empty values in an article's array column."""
    return {value for value in row[column] if value}


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session settings, restoring the original values on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
