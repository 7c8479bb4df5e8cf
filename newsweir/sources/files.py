"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession


def _hadoop_class(spark: SparkSession, name: str) -> JavaClass:
    return getattr(spark._jvm, f"org.apache.hadoop.fs.{name}")


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = _hadoop_class(spark, "Path")(path)
    return (
        hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()),
        hadoop_path,
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def has_data(spark: SparkSession, directory: str) -> bool:
    """Return whether ``directory`` contains anything other than the marker and checksum files that Spark ignores."""
    fs, hadoop_path = _resolve_hadoop_path(spark, directory)
    return (
        len(fs.listStatus(hadoop_path, _hadoop_class(spark, "GlobFilter")("[^_.]*")))
        > 0
    )


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names directly under ``directory``, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def list_numbers(spark: SparkSession, directory: str) -> list[int]:
    """Return the numeric entry names in ``directory`` as integers, in ascending order."""
    return sorted(
        int(name) for name in list_names(spark, directory) if name.isdecimal()
    )


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file, failing if it already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a directory so that all its files appear at ``target`` at once."""
    fs, target_path = _resolve_hadoop_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if not fs.rename(_resolve_hadoop_path(spark, source)[1], target_path):
        raise OSError(f"Could not move {source} to {target}")


def remove(spark: SparkSession, directory: str) -> None:
    """Recursively delete a directory. Callers must only pass directories they created during the current run."""
    fs, hadoop_path = _resolve_hadoop_path(spark, directory)
    fs.delete(hadoop_path, True)
