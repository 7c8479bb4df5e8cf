"""The article store: article, staging, quarantine and load audit tables under one root directory."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from newsweir.functions.casts import register_sql_casts
from newsweir.functions.periods import Grain
from newsweir.sources import schemas
from newsweir.sources.articles import ArticleTable
from newsweir.sources.table import ParquetTable

PRIMARY_KEYS = {
    "articles": "gkg_record_id",
    **{grain.control_table: grain.key for grain in Grain},
}


class StoreError(RuntimeError):
    """Raised when the store or its input does not meet a job's preconditions."""


class KeyConstraintError(StoreError):
    """Raised when input rows have a null or duplicate primary key."""


class ArticleStore:
    """Tables written by load jobs and read by research queries. A table that was never written reads as empty."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.articles = ArticleTable(spark, f"{root}/articles")
        self.staging = self._table(
            "staging", schemas.STAGING, "The batch landed last, as raw text."
        )
        self.quarantine = self._table(
            "quarantine", schemas.QUARANTINE, "Raw rows that no load can take, and why."
        )
        self.history = self._table(
            "load_history",
            schemas.HISTORY,
            "Every attempt at a batch, with its counts.",
        )
        self.withdrawn = self._table(
            "withdrawn",
            schemas.ARTICLES,
            "Articles that a revised outlet rule took out.",
        )
        self.control = {
            grain: self._table(
                grain.control_table,
                schemas.control(grain.key),
                f"How each {grain.value}'s load ended.",
            )
            for grain in Grain
        }
        self.tables = {
            "articles": self.articles,
            "staging": self.staging,
            "quarantine": self.quarantine,
            "load_history": self.history,
            "withdrawn": self.withdrawn,
            **{grain.control_table: table for grain, table in self.control.items()},
        }

    def _table(self, name: str, schema: StructType, description: str) -> ParquetTable:
        return ParquetTable(self.spark, f"{self.root}/{name}", schema, description)

    def adopt(self, name: str, df: DataFrame) -> None:
        """Validate the primary key, if any, and overwrite the named table with ``df`` as is."""
        table = self.tables[name]
        if key := PRIMARY_KEYS.get(name):
            violation = (
                df.groupBy(key)
                .count()
                .filter(F.col(key).isNull() | (F.col("count") > 1))
                .first()
            )
            if violation:
                raise KeyConstraintError(
                    f"{name}: {violation['count']} row(s) have {key} = {violation[key]!r}"
                )
        if (
            table in self.control.values()
            and df.schema["rows_loaded"].dataType == schemas.INT
        ):
            # Write 32-bit counts without casting; they are widened on read.
            table = replace(table, schema=schemas.control(key, schemas.INT))
        table.replace(df)

    def open_to_sql(self) -> None:
        """Register the lenient SQL cast functions and a temp view of each table's current contents."""
        register_sql_casts(self.spark)
        for name, table in self.tables.items():
            table.read().createOrReplaceTempView(name)
