"""Grouping by normalized text, deduplication by key, and top-k selection."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    count_distinct,
    desc_nulls_last,
    max_by,
    min_by,
    struct,
)

from rxgap.functions.columns import ColumnOrName
from rxgap.functions.text import fold


def group_by_text(
    df: DataFrame,
    text_cols: Sequence[str],
    *aggregations: Column,
    exact: Sequence[str] = (),
) -> DataFrame:
    """Aggregate by ``text_cols``, ignoring case and accents, and by the unmodified ``exact`` columns.

    Each text column takes the minimum spelling in its group, so labels never depend on row order. Spark uses
    a sort-based aggregate for the minimum of a string, so pre-aggregate by spelling when cardinality is low.
    """
    keys = [fold(name).alias(f"_folded_{name}") for name in text_cols]
    labels = [F.min(name).alias(name) for name in text_cols]
    return (
        df.groupBy(*exact, *keys)
        .agg(*labels, *aggregations)
        .drop(*(f"_folded_{name}" for name in text_cols))
    )


def count_distinct_text(text: ColumnOrName) -> Column:
    """Count the distinct non-null strings in a group, ignoring case and accents."""
    return count_distinct(fold(text))


def keep_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the first row by ``order_by``. Nulls sort first."""
    return _deduplicate_by_key(df, keys, order_by, min_by)


def keep_last(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the last row by ``order_by``. Nulls sort first."""
    return _deduplicate_by_key(df, keys, order_by, max_by)


def _deduplicate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    agg_func: Callable[[str, str], Column],
) -> DataFrame:
    """Deduplicate with an aggregate, so that each task shuffles at most one row per key."""
    values = struct(*(name for name in df.columns if name not in keys))
    packed = df.select(
        *keys, values.alias("_values"), struct(*order_by).alias("_order")
    )
    deduplicated = packed.groupBy(*keys).agg(
        agg_func("_values", "_order").alias("_winner")
    )
    return deduplicated.select(*keys, "_winner.*").select(*df.columns)


def top_k(df: DataFrame, n: int, by: str, tie_breakers: Sequence[str]) -> DataFrame:
    """Return the ``n`` rows with the largest ``by``, breaking ties by ascending ``tie_breakers``. Nulls sort last."""
    return df.orderBy(desc_nulls_last(by), *map(asc_nulls_last, tie_breakers)).limit(n)
