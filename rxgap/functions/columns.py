"""Small helpers for writing column functions."""

import operator
from collections.abc import Callable, Iterable
from functools import lru_cache, reduce, wraps

from pyspark import SparkContext
from pyspark.sql import Column
from pyspark.sql.functions import col

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with AND."""
    return reduce(operator.and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR."""
    return reduce(operator.or_, conditions)


def built_once(func: Callable[..., Column]) -> Callable[..., Column]:
    """Memoize a column function per SparkContext, for calls with only positional string or tuple arguments.

    Expressions are immutable, and building a large one takes hundreds of calls to the JVM.
    """

    @lru_cache(maxsize=256)
    def build_cached(_context: SparkContext, *args: str | tuple[str, ...]) -> Column:
        return func(*args)

    @wraps(func)
    def wrapper(*args: object, **kwargs: object) -> Column:
        if kwargs or not all(isinstance(arg, str | tuple) for arg in args):
            return func(*args, **kwargs)
        return build_cached(SparkContext.getOrCreate(), *args)

    return wrapper
