"""Safe casts that return null for malformed strings instead of failing the batch.

Each cast validates the format first, because Spark's built-in casts also accept control characters and non-ASCII
digits, and reject invalid input by throwing an expensive exception.
"""

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from newsweir.sources.schemas import NUMBER

_MANTISSA = r"(?:[0-9]++\.?[0-9]*+|\.[0-9]++)"
_INTEGER = r"^ *[+-]?[0-9]+ *\z"
# Limit exponents to four digits, because rescaling by a longer one takes seconds per value.
_DECIMAL = rf"^ *[+-]?{_MANTISSA}(?:[eE][+-]?0*[0-9]{{1,4}})? *\z"
_UNDERFLOW_OR_ZERO = (
    rf"^ *[+-]?(?:{_MANTISSA}[eE]-0*+[0-9]{{5,}}|(?:0++\.?0*+|\.0++)[eE]\+?[0-9]+) *\z"
)
# yyyyMMddHHmmss from year 0001, without leap seconds.
_TIMESTAMP = r"^(?!0000)[0-9]{12}[0-5][0-9]\z"
_TIMESTAMP_PARTS = ((1, 4), (5, 2), (7, 2), (9, 2), (11, 2), (13, 2))


def safe_int(text: Column) -> Column:
    """Parse a 32-bit integer with optional sign and surrounding spaces; null if invalid."""
    return F.when(text.rlike(_INTEGER), text.try_cast("int"))


def safe_decimal(text: Column) -> Column:
    """Parse a decimal below 1e20 at scale 18, with optional sign, point, exponent and padding; null if invalid."""
    return F.coalesce(
        F.when(text.rlike(_DECIMAL), text.try_cast(NUMBER)),
        F.when(text.rlike(_UNDERFLOW_OR_ZERO), F.lit(0).cast(NUMBER)),
    )


def safe_timestamp(text: Column) -> Column:
    """Parse a 14-digit yyyyMMddHHmmss string as ``timestamp_ntz``; null if invalid."""
    parts = [
        F.substring(text, start, length).try_cast("int")
        for start, length in _TIMESTAMP_PARTS
    ]
    return F.when(text.rlike(_TIMESTAMP), F.try_make_timestamp_ntz(*parts))


def register_sql_casts(spark: SparkSession) -> None:
    """Register :func:`safe_int` and :func:`safe_decimal` as the SQL functions ``safe_int`` and ``safe_numeric``."""
    decimal_type = NUMBER.simpleString()
    definitions = {
        "safe_int": f"CASE WHEN text RLIKE r'{_INTEGER}' THEN try_cast(text AS int) END",
        "safe_numeric": f"""coalesce(
            CASE WHEN text RLIKE r'{_DECIMAL}' THEN try_cast(text AS {decimal_type}) END,
            CASE WHEN text RLIKE r'{_UNDERFLOW_OR_ZERO}' THEN cast(0 AS {decimal_type}) END)""",
    }
    for name, body in definitions.items():
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(text string) RETURN {body}"
        )
