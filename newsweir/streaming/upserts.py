"""A merge-on-read Parquet table for streaming upserts."""

import re
from collections.abc import Callable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from newsweir.sources import files
from newsweir.sources.table import ParquetTable, empty_frame


def keep_latest_by_key(*keys: str) -> Callable[[DataFrame], DataFrame]:
    """Return a merge function that keeps the row from the latest micro-batch for each key."""

    def merge(df: DataFrame) -> DataFrame:
        value_struct = F.struct(
            [name for name in df.columns if name not in (*keys, "batch")]
        )
        return (
            df.groupBy(*keys)
            .agg(F.max_by(value_struct, "batch").alias("latest"))
            .select(*keys, "latest.*")
        )

    return merge


class _BatchRange(NamedTuple):
    """Inclusive range of micro-batch IDs covered by one part of the table."""

    first: int
    last: int


class UpsertTable:
    """A table with one row per key. Parquet is immutable, so each micro-batch writes its changes as a separate part.

    On read, rows from all parts are tagged with their ``batch`` and ``merge`` reduces them to one per key. Every
    ``fan_in`` parts covering equally many batches are compacted into one, which limits the part count and keeps write
    amplification logarithmic. Parts are named by batch range, so a replayed batch replaces its previous attempt.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        merge: Callable[[DataFrame], DataFrame],
        fan_in: int = 16,
    ):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.merge = merge
        self.fan_in = fan_in
        self._made_here: set[_BatchRange] = set()

    def upsert(self, changes_df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch's changes, which must have one row per key, and compact if due."""
        self._write(_BatchRange(batch_id, batch_id), changes_df)
        n_batches = 1
        while (batch_id + 1) % (n_batches * self.fan_in) == 0:
            n_batches *= self.fan_in
        self.compact(since=batch_id + 1 - n_batches)

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        return self._merged(self._current_spans())

    def compact(self, since: int = 0) -> None:
        """Compact all parts from batch ID ``since`` onward into one.

        The input parts are retained for active readers. Previously compacted parts this instance created are deleted.
        """
        active_ranges = self._current_spans()
        input_ranges = [
            batch_range for batch_range in active_ranges if batch_range.first >= since
        ]
        if len(input_ranges) > 1:
            for batch_range in self._made_here.difference(active_ranges):
                self._made_here.remove(batch_range)
                files.remove(self.spark, self._part(batch_range).path)
            self._write(
                _BatchRange(input_ranges[0].first, input_ranges[-1].last),
                self._merged(input_ranges),
            )

    def _part(self, batch_range: _BatchRange) -> ParquetTable:
        return ParquetTable(
            self.spark,
            f"{self.path}/{batch_range.first}-{batch_range.last}",
            self.schema,
        )

    def _write(self, batch_range: _BatchRange, df: DataFrame) -> None:
        part = self._part(batch_range)
        if not files.exists(self.spark, part.path):
            self._made_here.add(batch_range)
        part.replace(df)

    def _current_spans(self) -> list[_BatchRange]:
        """Return the widest committed batch ranges that together cover each batch exactly once, oldest first."""
        part_names = [
            name
            for name in files.list_names(self.spark, self.path)
            if re.fullmatch("[0-9]+-[0-9]+", name)
        ]
        ranges = [_BatchRange(*map(int, name.split("-"))) for name in part_names]
        active_ranges = []
        for batch_range in sorted(ranges, key=lambda r: (r.first, -r.last)):
            if (
                not active_ranges or batch_range.first > active_ranges[-1].last
            ) and self._part(batch_range).exists():
                active_ranges.append(batch_range)
        return active_ranges

    def _merged(self, ranges: Sequence[_BatchRange]) -> DataFrame:
        if len(ranges) <= 1:
            return (
                self._part(ranges[0]).read()
                if ranges
                else empty_frame(self.spark, self.schema)
            )
        part_dfs = [
            self._part(r).read().withColumn("batch", F.lit(r.last)) for r in ranges
        ]
        return self.merge(reduce(DataFrame.unionByName, part_dfs)).select(
            self.schema.names
        )
