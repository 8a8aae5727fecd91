"""Cache column expressions that are expensive to build."""

import functools
from collections.abc import Callable

from pyspark.sql.utils import get_active_spark_context


def built_once[**P, T](func: Callable[P, T]) -> Callable[P, T]:
    """Memoise the column expressions that a function returns, per Spark context.

    Every step of building an expression is a call into the JVM, and a parser has thousands of
    steps. Without caching, every run and micro-batch would repeat that overhead.
    """

    @functools.lru_cache(maxsize=1024)
    def build_cached(_context, *args):
        return func(*args)

    @functools.wraps(func)
    def wrapper(*args):
        return build_cached(get_active_spark_context(), *args)

    return wrapper
