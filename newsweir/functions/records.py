"""Validation and completeness expressions for raw records."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from newsweir.functions.building import built_once
from newsweir.functions.casts import safe_timestamp
from newsweir.functions.logic import is_non_empty

NULL_ID = "null_id"
BAD_DATE = "bad_date"

_CONTENT_COLUMNS = ("v2themes", "v2organizations", "v2persons", "v2locations")


@built_once
def reject_reason() -> Column:
    """Return the record's rejection reason, or null if it is valid. Null dates are allowed; invalid dates are not."""
    date = F.col("date")
    is_invalid_date = date.isNotNull() & safe_timestamp(date).isNull()
    return F.when(F.col("gkgrecordid").isNull(), NULL_ID).when(
        is_invalid_date, BAD_DATE
    )


def is_valid_record() -> Column:
    """Check whether the record passes validation."""
    return reject_reason().isNull()


@built_once
def published_day() -> Column:
    """Return the record's publication date; null if missing or unparseable."""
    return safe_timestamp(F.col("date")).cast("date")


def has_themes() -> Column:
    """Check whether ``v2themes`` is neither null nor empty."""
    return is_non_empty(F.col("v2themes"))


@built_once
def content_chars() -> Column:
    """Return the total length, in code points, of the theme, organization, person and location columns."""
    return sum(F.coalesce(F.length(name), F.lit(0)) for name in _CONTENT_COLUMNS)


def row_digest(columns: Sequence[str]) -> Column:
    """Return a 128-bit hash to shuffle instead of full rows. It is column-sensitive and separates null from empty."""
    hash_args = ", ".join(f"`{name}` IS NULL, `{name}`" for name in columns)
    return F.expr(
        f"struct(xxhash64(1, {hash_args}) AS low, xxhash64(2, {hash_args}) AS high)"
    )
