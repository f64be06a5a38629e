"""Memoization of column expressions, to avoid rebuilding them for every query."""

from __future__ import annotations

from collections.abc import Callable
from functools import lru_cache, wraps
from typing import ParamSpec, TypeVar

from pyspark import SparkContext
from pyspark.sql import SparkSession

_Arguments = ParamSpec("_Arguments")
_Columns = TypeVar("_Columns")


def built_once(build: Callable[_Arguments, _Columns]) -> Callable[_Arguments, _Columns]:
    """Memoize the columns that `build` returns for each set of hashable arguments.

    Every column operator makes several JVM calls, adding up to half a second for the expressions
    shared by all queries. Only expressions are cached, never data, and entries are scoped to
    their SparkContext. Callers must not mutate a returned dictionary.
    """

    @lru_cache(maxsize=64)
    def build_cached(spark_context: SparkContext, *args, **kwargs) -> _Columns:
        return build(*args, **kwargs)

    @wraps(build)
    def wrapper(*args: _Arguments.args, **kwargs: _Arguments.kwargs) -> _Columns:
        return build_cached(SparkSession.active().sparkContext, *args, **kwargs)

    return wrapper
