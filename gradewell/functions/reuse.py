"""Cache column expressions to avoid rebuilding them in every job and micro-batch."""

from collections.abc import Callable
from functools import cache, wraps

from pyspark import SparkContext
from pyspark.sql.utils import get_active_spark_context


def built_once[**P, R](build: Callable[P, R]) -> Callable[P, R]:
    """Memoize `build`, keyed by its arguments and the active SparkContext.

    Each operator in an expression costs about a dozen JVM calls, which adds up to seconds in a job with
    many tables. Expressions are immutable, so they are safe to share.
    """

    @cache
    def cached_build(_context: SparkContext, *args: P.args, **kwargs: P.kwargs) -> R:
        return build(*args, **kwargs)

    @wraps(build)
    def wrapper(*args: P.args, **kwargs: P.kwargs) -> R:
        return cached_build(get_active_spark_context(), *args, **kwargs)

    return wrapper
