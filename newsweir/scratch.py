"""Scratch directories and intermediate tables on shared storage that survives executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from newsweir.sources import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Scratch paths allocated in the innermost tidy() block, each mapped to the session that can access it.
_scoped_scratch_paths: ContextVar[dict[str, SparkSession]] = ContextVar("made_in_block")


def _shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="newsweir-"))
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch path under the cluster's shared directory, without creating it."""
    path = f"{_shared_root(spark)}/newsweir-{purpose}-{uuid.uuid4().hex}"
    _scoped_scratch_paths.get({})[path] = spark
    return path


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a scratch table and read it back, so it is computed only once.

    This truncates lineage in a way that survives executor loss, and gives the optimizer accurate size statistics.
    """
    path = new_folder(df.sparkSession, "step")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_with_metrics(df: DataFrame, *aggregates: Column) -> tuple:
    """Return the result of :func:`materialize`, followed by the values of ``aggregates`` observed during the write."""
    observation = Observation()
    metrics = [aggregate.alias(f"value_{i}") for i, aggregate in enumerate(aggregates)]
    return materialize(df.observe(observation, *metrics)), *observation.get.values()


@contextmanager
def tidy() -> Iterator[None]:
    """Delete the scratch directories created in the block on exit. Consume lazy results before the block ends.

    Directories created concurrently by other threads are not affected.
    """
    scratch_paths = {}
    token = _scoped_scratch_paths.set(scratch_paths)
    try:
        yield
    finally:
        _scoped_scratch_paths.reset(token)
        for path, spark in scratch_paths.items():
            files.remove(spark, path)
