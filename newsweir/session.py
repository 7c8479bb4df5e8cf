"""Spark session setup for the CLI. The library itself works with any session."""

from pyspark.sql import SparkSession

SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"

DEFAULTS = {
    "spark.app.name": "newsweir",
    "spark.ui.enabled": "false",
    # Optimize skewed joins even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Capturing the Python call site of every column makes plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Iterative jobs reuse the same generated code; the default cache of 100 classes is too small for them.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def get_session(overrides: dict[str, str] | None = None) -> SparkSession:
    """Return the active session, or create one with ``overrides`` applied on top of ``DEFAULTS``."""
    return (
        SparkSession.getActiveSession()
        or SparkSession.builder.config(map=DEFAULTS | (overrides or {})).getOrCreate()
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions, or the default parallelism if it is unset."""
    return int(
        spark.conf.get(SHUFFLE_PARTITIONS_SETTING, None)
        or spark.sparkContext.defaultParallelism
    )
