"""Index of stored article ids, so that small batches can detect new ids without scanning the articles table."""

from collections.abc import Collection
from datetime import date

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from newsweir.sources.articles import ArticleTable
from newsweir.sources.table import ParquetTable

# Maximum number of ids to push down to the scan, where Parquet statistics and Bloom filters can skip row groups.
MAX_PUSHDOWN_IDS = 10_000

_ID_SCHEMA = "gkg_record_id string"


class ArticleIdIndex:
    """Index of the ids in an article table. It is derived from the data files, so it may lag but is never ahead.

    The index is stored in the table's current version directory, so overwriting the table starts a new index.
    """

    def __init__(self, articles: ArticleTable):
        articles.create()
        self.articles = articles
        spark = articles.spark
        index_dir = f"{articles.current_folder()}/_ids"
        bloom_options = {
            "parquet.bloom.filter.enabled": "true",
            "parquet.bloom.filter.adaptive.enabled": "true",
        }
        self.ids = ParquetTable(
            spark,
            f"{index_dir}/ids",
            StructType.fromDDL(_ID_SCHEMA),
            options=bloom_options,
        )
        self.covered = ParquetTable(
            spark, f"{index_dir}/files", StructType.fromDDL("file string")
        )

    def catch_up(self, months: Collection[date | None] | None = None) -> None:
        """Add the ids from article files that are not yet indexed, optionally limited to the ``months`` partitions."""
        spark = self.articles.spark
        data_files = spark.createDataFrame(
            pa.table({"file": pa.array(self.articles.list_files(months), pa.string())})
        )
        new_files = data_files.join(self.covered.read(), "file", "left_anti").toArrow()
        if len(new_files):
            ids = spark.read.schema(_ID_SCHEMA).parquet(*new_files["file"].to_pylist())
            self.ids.append(ids.sortWithinPartitions("gkg_record_id"))
            self.covered.append(spark.createDataFrame(new_files).coalesce(1))

    def covering(self, lookup_ids: DataFrame) -> DataFrame:
        """Return the indexed ids that appear in the single-column DataFrame ``lookup_ids``.

        If there are too many lookup ids to push down, all indexed ids are returned instead.
        """
        id_rows = lookup_ids.dropna().distinct().take(MAX_PUSHDOWN_IDS + 1)
        if len(id_rows) > MAX_PUSHDOWN_IDS:
            return self.ids.read()
        literals = ", ".join(
            f"string(X'{value.encode().hex()}')" for (value,) in id_rows
        )
        return self.ids.read().filter(
            f"gkg_record_id IN ({literals})" if id_rows else "false"
        )
