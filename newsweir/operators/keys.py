"""Semi and anti joins of a batch's keys against a much larger table, which is not shuffled if the batch is small."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsweir.operators.sizes import Size, fits_broadcast


def semi_join_keys(table: DataFrame, keys: DataFrame, keys_size: Size) -> DataFrame:
    """Return the rows of ``table`` that match ``keys``, broadcasting the keys if ``keys_size`` allows."""
    can_broadcast = fits_broadcast(table.sparkSession, keys_size.n_bytes)
    return table.join(
        F.broadcast(keys) if can_broadcast else keys.distinct(),
        keys.columns,
        "left_semi",
    )


def anti_join_keys(
    df: DataFrame, table: DataFrame, keys: DataFrame, keys_size: Size
) -> DataFrame:
    """Return the rows of ``df`` whose key is not in ``table``. ``keys`` must hold the keys of ``df``."""
    existing_keys = table.select(keys.columns)
    if fits_broadcast(df.sparkSession, keys_size.n_bytes):
        # The table's keys are unique, so the matches are no larger than the batch's keys and can be broadcast too.
        existing_keys = F.broadcast(semi_join_keys(existing_keys, keys, keys_size))
    return df.join(existing_keys, keys.columns, "left_anti")
