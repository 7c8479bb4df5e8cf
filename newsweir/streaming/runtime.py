"""Helpers for starting streaming queries and replaying a table as a stream."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from newsweir.scratch import new_folder
from newsweir.session import SHUFFLE_PARTITIONS_SETTING, get_shuffle_partitions
from newsweir.sources import files

# State grows with every new key, so keep it on disk in RocksDB and use changelog checkpointing.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the row count for progress metrics would add a lookup before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_parquet_stream(
    spark: SparkSession, path: str, schema: StructType, batch_bytes: int | None = None
) -> DataFrame:
    """Read Parquet files arriving anywhere under ``path`` as a stream.

    If ``batch_bytes`` is set, a backlog is processed in micro-batches of about that size, oldest files first.
    """
    options = {"maxBytesPerTrigger": batch_bytes} if batch_bytes else {}
    return (
        spark.readStream.schema(schema)
        .options(**options)
        .parquet(path)
        .select(schema.names)
    )


@contextmanager
def _temporary_session_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def start(
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that passes each micro-batch's new or updated rows to ``write_batch``, which must be idempotent.

    ``interval`` sets a processing-time trigger, such as ``'15 minutes'``. If omitted, the query processes all
    available input and stops.
    """
    spark = stream_df.sparkSession
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(write_batch)
        .trigger(**trigger)
    )
    # A streaming query copies the session config at startup.
    with _temporary_session_defaults(spark, _STATE_SETTINGS):
        return writer.start(checkpointLocation=checkpoint)


def replay(
    df: DataFrame,
    arrival_column: str,
    start_stream: Callable[[DataFrame, str], StreamingQuery],
    n_deliveries: int = 3,
) -> None:
    """Replay all rows of ``df``, unchanged, through a stream in deliveries of roughly equal size.

    Rows are ordered by the date in ``arrival_column`` and then by a hash of the first column, so that a high-volume
    day can be split. ``start_stream`` receives the streaming DataFrame and a checkpoint directory. The query stops
    after each delivery and restarts for the next, as it would under a scheduler.
    """
    spark = df.sparkSession
    replay_dir = new_folder(spark, "replay")
    sort_key = (
        F.unix_date(F.col(arrival_column).cast("date"))
        + F.hash(df.columns[0]) / 2.0**32
    )
    quantiles = [i / n_deliveries for i in range(1, n_deliveries + 1)]
    boundaries = df.agg(F.percentile_approx(sort_key, quantiles, 100)).first()[0] or []
    delivery_index = sum(
        ((sort_key > boundary).cast("int") for boundary in boundaries[:-1]), F.lit(0)
    )
    df.withColumn("delivery", delivery_index).write.parquet(
        f"{replay_dir}/waiting", partitionBy="delivery"
    )
    # Spark cannot coalesce streaming state partitions, so the default of 200 rarely suits the cluster.
    with _temporary_session_defaults(
        spark, {SHUFFLE_PARTITIONS_SETTING: str(get_shuffle_partitions(spark))}
    ):
        for partition in (f"delivery={i}" for i in range(n_deliveries)):
            if files.exists(spark, f"{replay_dir}/waiting/{partition}"):
                files.move(
                    spark,
                    f"{replay_dir}/waiting/{partition}",
                    f"{replay_dir}/inbox/{partition}",
                )
                stream_df = read_parquet_stream(spark, f"{replay_dir}/inbox", df.schema)
                start_stream(stream_df, f"{replay_dir}/progress").awaitTermination()
