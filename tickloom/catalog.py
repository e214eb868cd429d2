"""Registry of named queries: all public functions in the job packages with the signature ``(spark, data_dir)``."""

from __future__ import annotations

import inspect
import pkgutil
from collections.abc import Callable
from functools import cache
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from tickloom import learning, plans, streaming

Query = Callable[[SparkSession, str], DataFrame]


@cache
def named_queries() -> dict[str, Query]:
    """Discover the query functions and return them keyed by name, in module order."""
    queries = {}
    for package in (plans, streaming, learning):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            for name, function in vars(import_module(module_info.name)).items():
                if (
                    inspect.isfunction(function)
                    and function.__module__ == module_info.name
                    and _is_query(function)
                ):
                    queries[name] = function
    return queries


def _is_query(function: Callable) -> bool:
    parameters = list(inspect.signature(function).parameters)
    return not function.__name__.startswith("_") and parameters == ["spark", "data_dir"]
