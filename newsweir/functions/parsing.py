"""Parse the feed's delimited strings into arrays and structs. Malformed values become null; the row is always kept."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from newsweir.functions.casts import safe_decimal, safe_int
from newsweir.sources import schemas

# Patterns for well-formed blocks. (?s) allows embedded line breaks; \z rejects a trailing one.
NAME_BLOCK = r"(?s)^(.*),([0-9]+)\z"
AMOUNT_BLOCK = r"(?s)^([0-9.]+),(.*),([0-9]+)\z"
LOCATION_BLOCK = r"^(?:[^#]*+#){8}[0-9]+\z"

# Matches one non-empty block of a list, capturing everything except a trailing ",offset".
_LIST_VALUE = r"(?=[^;])([^;,]*+[^;]*?)(?:,[0-9]++)?(?:;|\z)"


def blocks(text: Column, separator: str = ";") -> Column:
    """Split ``text`` into non-empty blocks, preserving order; null for null input."""
    return F.array_remove(F.split(text, separator), "")


def has_blocks(text: Column) -> Column:
    """Check whether ``text`` has any non-empty block; null for null input."""
    return text.rlike("[^;]")


def null_if_empty(text: Column) -> Column:
    """Replace empty strings with null."""
    return F.when(text != "", text)


def average_tone(text: Column) -> Column:
    """Parse the average tone, which is the first number in a tone list."""
    return safe_decimal(F.substring_index(text, ",", 1))


def list_values(text: Column) -> Column:
    """Extract the values of a 'value,offset;...' list, keeping duplicates. Offset-only blocks yield empty strings."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(_LIST_VALUE), 1)


def name_list(text: Column) -> Column:
    """Extract the distinct values of a theme, organization or person list. The result may be empty but never null."""
    return F.array_distinct(list_values(text))


def location_fields(block: Column) -> Column:
    """Split a location block into positional fields, padding missing ones with empty strings."""
    n_fields = len(schemas.LOCATION)
    return F.split(F.concat(block, F.lit("#" * (n_fields - 1))), "#", n_fields + 1)


def location(fields: Column) -> Column:
    """Convert the output of :func:`location_fields` to a typed struct. Misaligned fields are not repaired."""
    return F.struct(
        safe_int(fields[0]).alias("location_type"),
        fields[1].alias("name"),
        fields[2].alias("country_code"),
        null_if_empty(fields[3]).alias("adm1_code"),
        null_if_empty(fields[4]).alias("adm2_code"),
        safe_decimal(fields[5]).alias("lat"),
        safe_decimal(fields[6]).alias("long"),
        fields[7].alias("feature_id"),
        safe_int(fields[8]).alias("char_offset"),
    )


def amount(block: Column) -> Column:
    """Parse an amount block into a struct. All fields are null if the block is malformed."""
    mention = F.struct(
        safe_decimal(F.substring_index(block, ",", 1)).alias("amount"),
        F.regexp_extract(block, AMOUNT_BLOCK, 2).alias("object"),
        _parse_trailing_offset(block),
    )
    return F.when(block.rlike(AMOUNT_BLOCK), mention).otherwise(
        _null_struct(schemas.AMOUNT)
    )


def name(block: Column) -> Column:
    """Parse a name block into a struct. All fields are null if the block is malformed."""
    mention = F.struct(
        F.regexp_extract(block, NAME_BLOCK, 1).alias("name"),
        _parse_trailing_offset(block),
    )
    return F.when(block.rlike(NAME_BLOCK), mention).otherwise(
        _null_struct(schemas.NAME)
    )


def location_mentions(text: Column) -> Column:
    """Parse ``text`` into an array of :func:`location` structs; null if there are no blocks."""
    # Use two transforms so that each block is split once rather than once per field.
    return F.when(
        has_blocks(text),
        F.transform(F.transform(blocks(text), location_fields), location),
    )


def amount_mentions(text: Column) -> Column:
    """Parse ``text`` into an array of :func:`amount` structs; null if there are no blocks."""
    return F.when(has_blocks(text), F.transform(blocks(text), amount))


def name_mentions(text: Column) -> Column:
    """Parse ``text`` into an array of :func:`name` structs; null if there are no blocks."""
    return F.when(has_blocks(text), F.transform(blocks(text), name))


def _parse_trailing_offset(block: Column) -> Column:
    return F.substring_index(block, ",", -1).try_cast("int").alias("char_offset")


def _null_struct(schema: StructType) -> Column:
    return F.struct(
        *[F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
    )
