"""The articles table and its storage layout."""

import math
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date
from typing import Any

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from newsweir.functions.building import typed_literal
from newsweir.functions.periods import truncate_to_month, timestamp_ntz_literal
from newsweir.session import get_shuffle_partitions
from newsweir.sources import files, schemas
from newsweir.sources.table import ParquetTable, conform_to_schema

# Bounds on the target file size when a load splits a large month into multiple files.
MIN_ROWS_PER_FILE = 10_000
MAX_ROWS_PER_FILE = 2_000_000

_MONTH_COLUMN = "published_month"
# Spark's directory name for rows whose partition value is null.
_DEFAULT_PARTITION = f"{_MONTH_COLUMN}=__HIVE_DEFAULT_PARTITION__"


def published_between(
    articles: DataFrame, start: date | None, end: date | None
) -> DataFrame:
    """Return articles published in ``[start, end)``. Each bound is a date, a datetime, or None for unbounded."""
    if start is not None:
        articles = articles.filter(
            F.col("published_at") >= timestamp_ntz_literal(start)
        )
    if end is not None:
        articles = articles.filter(F.col("published_at") < timestamp_ntz_literal(end))
    return articles


def _stored_schema() -> StructType:
    return StructType([*schemas.ARTICLES, StructField(_MONTH_COLUMN, schemas.DAY)])


def _with_month(df: DataFrame) -> DataFrame:
    return df.withColumn(_MONTH_COLUMN, truncate_to_month(F.col("published_at")))


def _gathered(df: DataFrame) -> DataFrame:
    """Add the month column and rebalance on it, so a small month goes to one file and a large one to many tasks."""
    return _with_month(df).hint("rebalance", _MONTH_COLUMN)


def _repartition_by_month_size(
    df: DataFrame, month_sizes: Mapping[date | None, int]
) -> DataFrame:
    """Like :func:`_gathered`, but allocate tasks in proportion to each month's estimated row count.

    The rebalance hint considers only byte size, which would leave one task writing nearly all of a daily load.
    """
    n_tasks = get_shuffle_partitions(df.sparkSession)
    n_rows = sum(month_sizes.values())
    rows_per_file = min(max(n_rows / n_tasks, MIN_ROWS_PER_FILE), MAX_ROWS_PER_FILE)
    # Number files consecutively across months, largest month first, and assign them to partitions round-robin.
    files_by_month, n_files = {}, 0
    for month, size in sorted(month_sizes.items(), key=lambda item: -item[1]):
        files_by_month[str(month or "")] = {
            "first": n_files,
            "count": math.ceil(size / rows_per_file),
        }
        n_files += math.ceil(size / rows_per_file)
    month_key = F.coalesce(F.col(_MONTH_COLUMN).cast("string"), F.lit(""))
    file_range = typed_literal(
        files_by_month, "map<string, struct<first: int, count: int>>"
    )[month_key]
    file_number = file_range["first"] + F.pmod(
        F.hash("gkg_record_id"), file_range["count"]
    )
    n_partitions = max(min(n_tasks, n_files), n_rows // MAX_ROWS_PER_FILE)
    return _with_month(df).repartitionById(n_partitions, file_number)


def _sort_within_partitions(df: DataFrame) -> DataFrame:
    return df.sortWithinPartitions(_MONTH_COLUMN, "media_outlet", "published_at")


@dataclass(frozen=True)
class ArticleTable(ParquetTable):
    """Articles partitioned by publication month and sorted by outlet and time to enable data skipping on both.

    The default (null) partition holds undated articles and those written by :meth:`copy`.
    """

    schema: StructType = field(default_factory=_stored_schema)
    description: str = (
        "One row per news article that mentions the country or comes from one of its outlets."
    )
    partition_by: Sequence[str] = (_MONTH_COLUMN,)

    def read(self, start: date | None = None, end: date | None = None) -> DataFrame:
        """Read all articles, or only those published in ``[start, end)``, pruning the other month partitions."""
        df, month = super().read(), F.col(_MONTH_COLUMN)
        if start is not None:
            df = df.filter(
                month.isNull()
                | (month >= truncate_to_month(timestamp_ntz_literal(start)))
            )
        if end is not None:
            df = df.filter(
                month.isNull() | (month.cast(schemas.TIME) < timestamp_ntz_literal(end))
            )
        return published_between(df.drop(_MONTH_COLUMN), start, end)

    def last_published_day(self) -> date | None:
        """Return the latest publication date (the high-water mark), or None if no article is dated.

        Scans only the latest month partition and the default partition.
        """
        root = self.current_folder()
        names = files.list_names(self.spark, root) if root else []
        month_partitions = [
            name
            for name in names
            if name.startswith(_MONTH_COLUMN) and name != _DEFAULT_PARTITION
        ]
        paths = [
            f"{root}/{name}"
            for name in (*month_partitions[-1:], _DEFAULT_PARTITION)
            if name in names
        ]
        if not paths:
            return None
        latest = self.spark.read.schema(schemas.ARTICLES).parquet(*paths)
        return latest.agg(F.max("published_at").cast("date")).first()[0]

    def list_files(self, months: Collection[date | None] | None = None) -> list[str]:
        """List all data file paths, or only those for ``months``. A None entry selects the default partition."""
        if months is None:
            return super().read().inputFiles()
        root = self.current_folder()
        paths = [
            (
                f"{root}/{_MONTH_COLUMN}={month}"
                if month
                else f"{root}/{_DEFAULT_PARTITION}"
            )
            for month in months
        ]
        existing_paths = [path for path in paths if files.exists(self.spark, path)]
        return (
            self.spark.read.schema(schemas.ARTICLES)
            .parquet(*existing_paths)
            .inputFiles()
        )

    def append(self, df: DataFrame) -> None:
        """Append articles to their month partitions."""
        super().append(_sort_within_partitions(_gathered(df)))

    def append_with(
        self, df: DataFrame, aggregate: Column, month_sizes: Mapping[date | None, int]
    ) -> Any:
        """Like :meth:`append`, but also return ``aggregate`` over ``df``, which may include extra columns for it.

        The metric is observed in the write tasks, which Spark counts only once even if they are retried.
        """
        observation = Observation()
        super().append(
            _sort_within_partitions(
                _repartition_by_month_size(df, month_sizes).observe(
                    observation, aggregate.alias("value")
                )
            )
        )
        return observation.get["value"]

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``, partitioned by month into as few files as the data size allows."""
        super().replace(_sort_within_partitions(_gathered(df)))

    def copy(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``, writing every row to the default partition.

        This avoids a shuffle and is suitable for short-lived copies.
        """
        with self._new_version() as version_dir:
            conform_to_schema(df, schemas.ARTICLES).write.parquet(
                f"{version_dir}/{_DEFAULT_PARTITION}"
            )

    def exchange(self, delete_condition: Column, new_articles: DataFrame) -> None:
        """Atomically delete the articles matching ``delete_condition`` and insert ``new_articles``.

        Retained articles are rewritten by the tasks that read them, so only the new ones are shuffled.
        """
        retained = super().read().filter(~delete_condition.eqNullSafe(True))
        super().replace(
            _sort_within_partitions(retained.unionByName(_gathered(new_articles)))
        )
