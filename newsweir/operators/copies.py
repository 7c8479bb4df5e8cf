"""Deduplication of records that the source delivered more than once."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsweir.functions.records import content_chars, has_themes


def best_record_agg(columns: Sequence[str], earliest: str | None = None) -> Column:
    """Return an aggregate that selects each group's best record as a struct of ``columns``.

    Records with themes rank first, then those with more content. Ties are broken by ``columns`` (ascending, nulls
    last), so the result is independent of input order. If given, the ``earliest`` column is the primary sort key
    (ascending), so a record from an older batch is kept even if a later duplicate is more complete.

    Using an aggregate rather than a window means each task shuffles only one record for a hot id.
    """
    sort_keys = [earliest] if earliest else []
    sort_keys += [
        (~has_themes()).alias("lacks_themes"),
        (-content_chars()).alias("shortfall"),
    ]
    nulls_last = ", ".join(
        f"`{name}` IS NULL AS `lacks_{name}`, `{name}`" for name in columns
    )
    return F.min(F.struct(*sort_keys, F.expr(f"struct({nulls_last}) AS copy")))["copy"]


def deduplicate_records(df: DataFrame, earliest: str | None = None) -> DataFrame:
    """Keep the record that :func:`best_record_agg` selects for each id, with the id's row count as ``n_copies``.

    An existing ``n_copies`` column in ``df`` is summed, so results can be deduplicated again.
    """
    columns = [name for name in df.columns if name not in ("gkgrecordid", "n_copies")]
    n_copies = F.sum("n_copies") if "n_copies" in df.columns else F.count("*")
    deduplicated = df.groupBy("gkgrecordid").agg(
        best_record_agg(columns, earliest).alias("best"), n_copies.alias("n_copies")
    )
    return deduplicated.selectExpr(
        "gkgrecordid", *[f"best.`{name}`" for name in columns], "n_copies"
    )
