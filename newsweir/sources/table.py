"""A versioned Parquet table that supports append and replace without overwriting files."""

import json
import secrets
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass
from types import MappingProxyType

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from newsweir.sources import files

_MANIFEST = "_table.json"

# Hadoop commits all completed task files under an attempt ID, including those left by a killed writer.
# A unique attempt ID per write prevents those orphaned files from being committed as duplicates.
_ATTEMPT_NUMBER = "mapreduce.job.application.attempt.id"


def empty_frame(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return an empty DataFrame with ``schema`` that the optimizer can prune from joins and unions."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return (
        spark.range(1)
        .select(F.lit(None).cast(struct_type).alias("row"))
        .select("row.*")
        .limit(0)
    )


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the columns of ``schema`` in order, applying its types and metadata. Raise if a column is missing.

    Avoids ``DataFrame.to``, which copies every array element by element even when nothing changes.
    """

    def conform_column(field: StructField) -> Column | str:
        source_field = df.schema[field.name]
        if source_field.dataType.simpleString() != field.dataType.simpleString():
            return (
                F.col(field.name)
                .cast(field.dataType)
                .alias(field.name, metadata=field.metadata)
            )
        if source_field.metadata != field.metadata:
            return F.col(field.name).alias(field.name, metadata=field.metadata)
        return field.name

    return df.select([conform_column(field) for field in schema])


@dataclass(frozen=True)
class ParquetTable:
    """A table stored in numbered version directories. The highest version with a manifest is current.

    A replace writes to a new directory and commits the manifest last, so a failed write leaves the previous version
    intact and a table can be replaced by a query that reads from it. Assumes a single writer at a time.
    """

    spark: SparkSession
    path: str
    schema: StructType
    description: str = ""
    partition_by: Sequence[str] = ()
    options: Mapping[str, str] = MappingProxyType({})

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return self.current_folder() is not None

    def create(self) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists():
            self.replace(empty_frame(self.spark, self.schema))

    def read(self) -> DataFrame:
        """Read the current version. Without data files, return a DataFrame that the optimizer knows is empty."""
        version_dir = self.current_folder()
        if version_dir is None or not files.has_data(self.spark, version_dir):
            return empty_frame(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(version_dir)

    def append(self, df: DataFrame) -> None:
        """Append ``df``, creating the table if it does not exist."""
        version_dir = self.current_folder()
        with (
            nullcontext(version_dir) if version_dir else self._new_version()
        ) as target_dir:
            self._write(df, target_dir)

    def replace(self, df: DataFrame) -> None:
        """Atomically replace the table's contents with ``df``."""
        with self._new_version() as version_dir:
            self._write(df, version_dir)

    def current_folder(self) -> str | None:
        """Return the current version's directory, which external tools can read, or None if there is none."""
        for version in reversed(files.list_numbers(self.spark, self.path)):
            if files.exists(self.spark, f"{self.path}/{version}/{_MANIFEST}"):
                return f"{self.path}/{version}"
        return None

    def superseded_folders(self) -> list[str]:
        """List the directories of older versions, which are safe to delete once they have no active readers."""
        version_dirs = [
            f"{self.path}/{version}"
            for version in files.list_numbers(self.spark, self.path)
        ]
        current_dir = self.current_folder()
        return version_dirs[: version_dirs.index(current_dir)] if current_dir else []

    @contextmanager
    def _new_version(self) -> Iterator[str]:
        """Yield a new version directory and commit it if the block exits without an error."""
        version_dir = f"{self.path}/{max(files.list_numbers(self.spark, self.path), default=0) + 1}"
        yield version_dir
        manifest = {"description": self.description, "schema": self.schema.jsonValue()}
        files.write_text(
            self.spark, f"{version_dir}/{_MANIFEST}", json.dumps(manifest, indent=1)
        )

    def _write(self, df: DataFrame, target_dir: str) -> None:
        writer = conform_to_schema(df, self.schema).write.option(
            _ATTEMPT_NUMBER, secrets.randbits(31)
        )
        writer.options(**self.options).parquet(
            target_dir, mode="append", partitionBy=list(self.partition_by)
        )
