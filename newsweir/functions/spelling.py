"""Normalize free-text names so that spelling variants match."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spanish accented letters and their ASCII equivalents.
_ACCENTED, _PLAIN = "áéíóúüñ", "aeiouun"

# Company legal suffixes, which are often omitted from names.
LEGAL_FORMS = (
    "sa",
    "s a",
    "spa",
    "ltda",
    "limitada",
    "eirl",
    "inc",
    "ltd",
    "llc",
    "plc",
    "corp",
    "gmbh",
)


def normalise_name(name: Column) -> Column:
    """Lowercase ``name``, strip accents, and trim and collapse whitespace."""
    unaccented = F.regexp_replace(
        F.translate(F.lower(name), _ACCENTED, _PLAIN), r"[\u0300-\u036f]", ""
    )
    # Fast path: most names are printable ASCII with single spaces and can skip the replacements.
    is_clean_ascii = ~name.rlike("[^ -~]|  ")
    return F.trim(
        F.when(is_clean_ascii, F.lower(name)).otherwise(
            F.regexp_replace(unaccented, r"\s+", " ")
        )
    )


def canonicalise_name(name: Column, kind: Column) -> Column:
    """Normalize ``name`` and remove periods, commas and, for organizations, the legal suffix."""
    normalized = normalise_name(
        F.replace(F.replace(name, F.lit(","), F.lit(" ")), F.lit("."))
    )
    without_suffix = F.regexp_replace(
        normalized, rf" (?:{'|'.join(LEGAL_FORMS)})\z", ""
    )
    return F.when(kind == "organization", without_suffix).otherwise(normalized)


def remove_substring(
    text: Column, position: Column, length: Column | int = 1
) -> Column:
    """Remove ``length`` code points from ``text``, starting at the 1-based ``position``."""
    return F.overlay(text, F.lit(""), position, length)
