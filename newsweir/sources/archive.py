"""Archive of the raw feed, partitioned by ingest date so that loads benefit from partition pruning."""

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from newsweir.functions.building import typed_literal
from newsweir.session import get_shuffle_partitions
from newsweir.sources import schemas
from newsweir.sources.table import ParquetTable, conform_to_schema, empty_frame


class FeedArchive:
    """Feed partitioned by ``ingest_date``, where each date holds the rows of the latest delivery that included it.

    A delivery is written alongside the existing data and becomes visible only once its write id (``filing``) is
    committed to the ``days`` manifest. A failed write therefore has no effect, and no file is ever overwritten.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        schema = StructType.fromDDL("ingest_date date, delivery int, filing string")
        self.days = ParquetTable(
            spark,
            f"{path}/_days",
            schema,
            "The delivery that each day of the archive holds.",
        )

    def deliver(self, df: DataFrame, delivery: int) -> None:
        """Replace only the date partitions present in ``df``. This operation is idempotent."""
        write_id = f"f{uuid.uuid4().hex}"
        observation = Observation()
        # Range partitioning balances the load: each task gets several small dates or part of a large one.
        range_keys = "ingest_date", F.hash(*schemas.RAW_COLUMNS)
        by_day = conform_to_schema(df, schemas.FEED).repartitionByRange(
            get_shuffle_partitions(self.spark), *range_keys
        )
        by_day = by_day.withColumn("filing", F.lit(write_id))
        by_day = by_day.observe(
            observation,
            F.collect_set(F.col("ingest_date").cast("string")).alias("days"),
        )
        by_day.write.parquet(
            self.path, mode="append", partitionBy=["ingest_date", "filing"]
        )

        day = F.explode(
            typed_literal(list(observation.get["days"]), "array<string>").cast(
                "array<date>"
            )
        ).alias("ingest_date")
        updates = self.spark.range(1).select(
            day, F.lit(delivery).alias("delivery"), F.lit(write_id).alias("filing")
        )
        self.days.replace(
            self.days.read()
            .join(updates, "ingest_date", "left_anti")
            .union(updates)
            .coalesce(1)
        )

    def read(self) -> DataFrame:
        """Read the committed feed. Filters on ``ingest_date`` prune partitions."""
        paths = [
            f"{self.path}/ingest_date={day}/filing={write_id}"
            for day, _, write_id in self.days.read().collect()
        ]
        if not paths:
            return empty_frame(self.spark, schemas.FEED)
        return (
            self.spark.read.schema(schemas.FEED)
            .option("basePath", self.path)
            .parquet(*paths)
            .drop("filing")
        )
