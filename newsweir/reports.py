"""Discover report and simulation entry points by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from newsweir import plans, streaming

Report = Callable[[SparkSession, str], DataFrame]


def all_reports() -> dict[str, Report]:
    """Return every function callable as ``function(spark, data_dir)``, keyed by name."""
    reports = {}
    for package in (plans, streaming):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            for name, function in inspect.getmembers(
                importlib.import_module(module_info.name), inspect.isfunction
            ):
                if list(inspect.signature(function).parameters)[:2] == [
                    "spark",
                    "data_dir",
                ]:
                    reports[name] = function
    return reports
