"""Boolean predicates for nullable values."""

from collections.abc import Iterable
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_true(condition: Column) -> Column:
    """Return ``condition``, treating null as false."""
    return F.coalesce(condition, F.lit(False))


def all_hold(conditions: Iterable[Column]) -> Column:
    """Combine ``conditions`` with AND; true if there are none."""
    return reduce(and_, conditions, F.lit(True))


def is_non_empty(text: Column) -> Column:
    """Check whether ``text`` is neither null nor empty."""
    return is_true(text != "")
