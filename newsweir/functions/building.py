"""Helpers for building large expressions cheaply, since each Python column operation makes about a dozen JVM calls."""

import json
from collections.abc import Callable
from functools import lru_cache, wraps
from typing import TypeVar

from pyspark import SparkContext
from pyspark.sql import Column
from pyspark.sql import functions as F

Built = TypeVar("Built")


def built_once(build: Callable[[], Built]) -> Callable[[], Built]:
    """Cache the result of ``build`` for the lifetime of the SparkContext."""
    cached_build = lru_cache(maxsize=1)(lambda context: build())
    return wraps(build)(lambda: cached_build(SparkContext.getOrCreate()))


def typed_literal(value: list | dict, data_type: str) -> Column:
    """Build a typed nested literal, sent to the JVM in one call regardless of size. The optimizer constant-folds it."""
    return F.from_json(F.lit(json.dumps(value)), data_type)
