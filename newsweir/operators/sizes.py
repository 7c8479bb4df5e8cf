"""Table size measurement, so that broadcast decisions are based on the actual data."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from newsweir.functions.aggregates import total
from newsweir.scratch import materialize_with_metrics

BROADCAST_SETTING = "spark.newsweir.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 << 20

# Fixed overhead per value in a row, excluding string content.
_BYTES_PER_VALUE = 16


@dataclass(frozen=True)
class Size:
    """Row count and estimated in-memory size of a table."""

    n_rows: int = 0
    n_bytes: int = 0

    def __add__(self, other: "Size") -> "Size":
        return Size(self.n_rows + other.n_rows, self.n_bytes + other.n_bytes)


def fits_broadcast(spark: SparkSession, n_bytes: int) -> bool:
    """Return whether ``n_bytes`` is within the threshold for collecting or broadcasting data."""
    return n_bytes <= int(
        spark.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES))
    )


def estimate_row_bytes(fields: Sequence[StructField]) -> Column:
    """Return an expression that estimates the in-memory size of ``fields`` per row, in bytes."""
    terms = [f"{_BYTES_PER_VALUE * len(fields)}L"]
    for field in fields:
        if isinstance(field.dataType, StringType | ArrayType | StructType):
            terms.append(f"coalesce(octet_length(string(`{field.name}`)), 0)")
        if isinstance(field.dataType, ArrayType):
            terms.append(
                f"coalesce({_BYTES_PER_VALUE}L * array_size(`{field.name}`), 0)"
            )
    return F.expr(" + ".join(terms))


def _size_aggregates(df: DataFrame) -> tuple[Column, Column]:
    return F.count("*"), total(estimate_row_bytes(df.schema.fields))


def measure(df: DataFrame) -> Size:
    """Compute the size of ``df``. This triggers a Spark job, so the input should be cheap to read."""
    return Size(*df.agg(*_size_aggregates(df)).first())


def materialize_with_size(df: DataFrame, *aggregates: Column) -> tuple:
    """Materialize ``df`` and return it with its :class:`Size` and the values of any additional ``aggregates``."""
    materialized_df, n_rows, n_bytes, *metrics = materialize_with_metrics(
        df, *_size_aggregates(df), *aggregates
    )
    return materialized_df, Size(n_rows, n_bytes), *metrics


def check_broadcastable(
    df: DataFrame, max_bytes: int | None = None
) -> tuple[DataFrame, bool]:
    """Return ``df`` and whether it is small enough to broadcast.

    No job runs if the upper bound ``max_bytes`` is within the threshold. Otherwise ``df`` is materialized and measured,
    so a result that is too large to broadcast is still cheap to reread.
    """
    if max_bytes is not None and fits_broadcast(df.sparkSession, max_bytes):
        return df, True
    materialized_df, size = materialize_with_size(df)
    return materialized_df, fits_broadcast(df.sparkSession, size.n_bytes)
