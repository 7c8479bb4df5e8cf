"""Streaming ingestion, deduplication and volume monitoring for the raw feed."""

import uuid
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructField, StructType

from newsweir.functions.records import published_day
from newsweir.functions.relevance import HOME, Relevance
from newsweir.operators.articles import LoadMetadata
from newsweir.operators.copies import deduplicate_records
from newsweir.plans.loads.inserting import insert_batch
from newsweir.plans.loads.rehearsals import create_working_copy
from newsweir.scratch import new_folder
from newsweir.sources import schemas
from newsweir.sources.ids import ArticleIdIndex
from newsweir.sources.snapshot import Snapshot
from newsweir.sources.store import ArticleStore
from newsweir.streaming.runtime import replay, start
from newsweir.streaming.upserts import UpsertTable, keep_latest_by_key

_N_SALTS = 256


def start_ingest(
    feed: DataFrame,
    checkpoint: str,
    store_root: str,
    relevance: Relevance = HOME,
    every: str | None = None,
    label: str = "stream",
) -> StreamingQuery:
    """Ingest each micro-batch using the batch load logic, tagging its articles with ``label`` and the batch ID.

    The store's ID index tracks existing articles, so the stream is stateless and a replayed batch inserts nothing.
    Only the first batch after startup lists the store's files, to index any left by a crash or another job.
    """
    store, id_index = ArticleStore(feed.sparkSession, store_root), None

    def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
        nonlocal id_index
        if not id_index:
            id_index = ArticleIdIndex(store.articles)
            id_index.catch_up()
        insert_batch(
            store, batch_df, LoadMetadata(f"{label}-{batch_id}"), stored_ids=id_index
        )

    return start(feed.filter(relevance.holds()), ingest_batch, checkpoint, every)


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the full feed into a working copy of the store and return the inserted articles."""
    snapshot = Snapshot(spark, data_dir)
    label = f"replay-{uuid.uuid4().hex}"
    store = create_working_copy(snapshot)
    replay(
        snapshot.feed(),
        "ingest_date",
        partial(start_ingest, store_root=store.root, label=label),
    )
    inserted_df = store.articles.read().filter(
        F.col("extraction_batch_id").startswith(label)
    )
    return inserted_df.select(
        "gkg_record_id", "published_at", "media_outlet", "url", "tone_raw"
    )


def best_copy_table(spark: SparkSession, path: str) -> UpsertTable:
    """Return the table of the most complete record seen for each ID, with its ``n_copies`` count."""
    schema = StructType([*schemas.STAGING, StructField("n_copies", schemas.LONG)])
    return UpsertTable(
        spark, path, schema, lambda df: deduplicate_records(df.drop("batch"))
    )


def start_best_copy(
    feed: DataFrame,
    checkpoint: str,
    path: str,
    relevance: Relevance = HOME,
    every: str | None = None,
) -> StreamingQuery:
    """Start a stream that updates the :func:`best_copy_table` at ``path``.

    Deduplicating within and then across batches is equivalent to deduplicating globally, so the table is the only
    state and records need not be duplicated in a state store.
    """
    table = best_copy_table(feed.sparkSession, path)
    raw_df = feed.filter(relevance.holds() & F.isnotnull("gkgrecordid")).select(
        *schemas.RAW_COLUMNS
    )
    return start(
        raw_df,
        lambda df, batch_id: table.upsert(deduplicate_records(df), batch_id),
        checkpoint,
        every,
    )


def stream_best_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the full feed and return the most complete record for each ID."""
    snapshot = Snapshot(spark, data_dir)
    table = best_copy_table(spark, new_folder(spark, "copies"))
    replay(snapshot.feed(), "ingest_date", partial(start_best_copy, path=table.path))
    table.compact()
    return table.read().select(
        "gkgrecordid",
        "date",
        "sourcecommonname",
        "documentidentifier",
        "v2tone",
        "v2themes",
        "n_copies",
    )


def daily_volume_table(spark: SparkSession, path: str) -> UpsertTable:
    """Return the table of relevant row, distinct ID and late row counts and last ingest date per publication day."""
    schema = "published_day date, n_rows long, n_ids long, n_late long, last_ingest_date date"
    return UpsertTable(spark, path, schema, keep_latest_by_key("published_day"))


def start_daily_volume(
    feed: DataFrame,
    checkpoint: str,
    path: str,
    relevance: Relevance = HOME,
    every: str | None = None,
) -> StreamingQuery:
    """Start a stream that updates the :func:`daily_volume_table` at ``path``.

    Streaming does not support distinct counts, so IDs are deduplicated per day, unioned with all rows and counted
    separately. A salted first pass reduces skew by deduplicating a hot ID across many tasks before the final pass.
    """
    dedup_keys = ["published_day", "gkgrecordid"]
    valid_df = (
        feed.filter(relevance.holds())
        .withColumn("published_day", published_day())
        .dropna(subset=dedup_keys)
    )
    salted_df = valid_df.select(
        *dedup_keys, F.spark_partition_id() % _N_SALTS
    ).dropDuplicates()
    distinct_ids_df = salted_df.select(dedup_keys).dropDuplicates()
    events_df = valid_df.select("published_day", "ingest_date").unionByName(
        distinct_ids_df, allowMissingColumns=True
    )
    daily_df = events_df.groupBy("published_day").agg(
        F.count_if(F.isnull("gkgrecordid")).alias("n_rows"),
        F.count("gkgrecordid").alias("n_ids"),
        F.count_if(F.col("ingest_date") > F.col("published_day")).alias("n_late"),
        F.max("ingest_date").alias("last_ingest_date"),
    )
    return start(
        daily_df, daily_volume_table(feed.sparkSession, path).upsert, checkpoint, every
    )


def stream_daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the full feed and return the final daily volume metrics."""
    snapshot = Snapshot(spark, data_dir)
    path = new_folder(spark, "volume")
    feed = snapshot.feed().select(
        "gkgrecordid", "date", "sourcecommonname", "v2locations", "ingest_date"
    )
    replay(feed, "ingest_date", partial(start_daily_volume, path=path))
    return daily_volume_table(spark, path).read()
