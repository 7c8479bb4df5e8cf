"""Helpers for the array columns of stored articles."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from newsweir.functions.building import typed_literal
from newsweir.functions.logic import is_true

# Maps each entity kind to the column containing its free-text names.
NAME_COLUMNS = {"organization": "organization_names", "person": "person_names"}


def string_array(values: Iterable[str | None]) -> Column:
    """Build an ``array<string>`` literal that keeps its type even when empty."""
    return typed_literal(list(values), "array<string>")


def distinct_values(values: Column | str) -> Column:
    """Return the distinct non-null, non-empty elements of an array."""
    return F.array_except(values, string_array(["", None]))


def contains_any(values: Column | str, targets: Column) -> Column:
    """Check whether the array contains any of ``targets``; never null."""
    return is_true(F.arrays_overlap(values, targets))


def contains_all(values: Column | str, targets: Column) -> Column:
    """Check whether the array contains all of ``targets``; never null."""
    return F.size(F.array_except(targets, F.coalesce(values, string_array([])))) == 0


def map_by_kind(columns: Mapping[str, Column]) -> Column:
    """Build a map from each kind to its column, so that several columns can be exploded in one scan."""
    return F.create_map(
        *[part for kind, column in columns.items() for part in (F.lit(kind), column)]
    )


def select_struct_fields(column: str, *fields: str) -> Column:
    """Select ``fields`` from an array of structs. A lambda over the array would prevent nested schema pruning."""
    return F.arrays_zip(*[F.col(column)[field].alias(field) for field in fields])
