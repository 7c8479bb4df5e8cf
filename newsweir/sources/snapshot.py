"""Read a point-in-time snapshot of the feed and store from a directory of Parquet tables."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from newsweir.functions.periods import Grain
from newsweir.sources import schemas
from newsweir.sources.articles import published_between
from newsweir.sources.store import ArticleStore

# Default run date for jobs that run on a snapshot.
SNAPSHOT_DAY = date(2020, 6, 18)


@dataclass(frozen=True)
class Snapshot:
    """Reader for ``<folder>/<table>.parquet``, which may be a single file or a (partitioned) directory.

    If ``folder`` is the root of a live store, the current contents of the store's tables are read instead.
    """

    spark: SparkSession
    folder: str

    def _read(
        self, table_name: str, schema: StructType, in_store: str | None = None
    ) -> DataFrame:
        store = ArticleStore(self.spark, self.folder)
        if in_store and (store.tables[in_store].exists() or store.articles.exists()):
            return store.tables[in_store].read()
        return self.spark.read.schema(schema).parquet(
            f"{self.folder}/{table_name}.parquet"
        )

    def feed(self) -> DataFrame:
        """Read the raw feed records, including duplicate deliveries."""
        return self._read("news_feed", schemas.FEED)

    def staging(self) -> DataFrame:
        """Read the staged batch awaiting transformation."""
        return self._read("staging_batch", schemas.STAGING, in_store="staging")

    def articles(self, start: date | None = None, end: date | None = None) -> DataFrame:
        """Read stored articles, one row per ID, optionally filtered to publication dates in ``[start, end)``."""
        live_table = ArticleStore(self.spark, self.folder).articles
        if live_table.exists():
            return live_table.read(start, end)
        return published_between(
            self._read("stored_articles", schemas.ARTICLES), start, end
        )

    def control(self, grain: Grain) -> DataFrame:
        """Read the control table for the monthly backfill or the daily update."""
        return self._read(
            grain.control_table,
            schemas.control(grain.key, schemas.INT),
            in_store=grain.control_table,
        )

    def history(self) -> DataFrame:
        """Read all load attempts recorded by a live store. The result is empty for a static snapshot."""
        return ArticleStore(self.spark, self.folder).history.read()

    def store_tables(self) -> dict[str, DataFrame]:
        """Return the DataFrames to import into a store, keyed by target table name."""
        control_dfs = {grain.control_table: self.control(grain) for grain in Grain}
        return {"articles": self.articles(), "staging": self.staging(), **control_dfs}

    def attempts(self) -> DataFrame:
        """Read batch outcomes not yet reflected in the control tables."""
        return self._read("batch_attempts", schemas.ATTEMPTS)

    def rules(self) -> DataFrame:
        """Read the curated rules that define the research categories."""
        return self._read("category_rules", schemas.RULES)

    def reviews(self) -> DataFrame:
        """Read curators' article reviews."""
        return self._read("article_reviews", schemas.REVIEWS)

    def searches(self) -> DataFrame:
        """Read researchers' saved searches."""
        return self._read("saved_searches", schemas.SEARCHES)
