"""Window functions over ordered groups that may be too large for a single task.

A hot group is split into slices. The window runs within each slice, and the partial results are combined
using one summary row per slice.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    greatest,
    lag,
    lead,
    lit,
    row_number,
    struct,
    xxhash64,
)

from rxgap.operators.joins import lookup_join
from rxgap.operators.slices import SLICE_COLUMN, find_ranges, with_slice
from rxgap.session import get_shuffle_partitions

# A group of at most this many rows is never worth splitting.
MIN_HOT_ROWS = 5_000

# Slices are hash-partitioned, which balances better with several slices per partition.
_SLICES_PER_PARTITION = 4


@dataclass(frozen=True)
class WindowMeasure:
    """A window function, decomposed so that it can be computed one slice at a time."""

    within: Callable[
        [WindowSpec], Column
    ]  # computes the partial result within one slice
    summary: Column  # the per-slice aggregate that other slices need
    across: Callable[
        [Column, WindowSpec], Column
    ]  # computes the cross-slice value from the summaries
    merge: Callable[
        [Column, Column], Column
    ]  # combines ``within`` and ``across`` into the final result


class SkewAwareWindow:
    """Window functions partitioned by ``keys`` and sorted by ``order_by``, with hot groups split into slices.

    Hot groups are detected in ``df``. ``scan`` is correct for any DataFrame with these columns, and balanced
    for ``df`` and its subsets. ``order_by`` must uniquely identify a row within its group.
    """

    def __init__(self, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]):
        self._keys = list(keys)
        self._order = list(order_by)
        self._hot, self._cuts = {}, []
        total_rows = df.count()
        slice_size = max(
            MIN_HOT_ROWS,
            total_rows
            // (get_shuffle_partitions(df.sparkSession) * _SLICES_PER_PARTITION),
        )
        if total_rows > slice_size:
            # Safe to collect: the number of groups larger than a slice is bounded by the number of slices.
            group_sizes = df.groupBy(xxhash64(*keys)).count()
            self._hot = dict(group_sizes.filter(col("count") > slice_size).collect())
        if self._hot:
            num_slices = math.ceil(sum(self._hot.values()) / slice_size)
            hot_rows = df.filter(self._is_hot()).select(*keys, *order_by)
            self._cuts = [
                key_range.start
                for key_range in find_ranges(hot_rows, hot_rows.columns, num_slices)
            ]

    def scan(self, df: DataFrame, **measures: WindowMeasure) -> DataFrame:
        """Add one column per measure."""
        if not self._hot:
            window = Window.partitionBy(*self._keys).orderBy(*self._order)
            return df.withColumns(
                {
                    name: m.merge(m.within(window), lit(None))
                    for name, m in measures.items()
                }
            )

        # All boundaries fall within hot groups, so other groups are never split.
        sliced = with_slice(df, self._keys + self._order, self._cuts)
        slice_keys = [*self._keys, SLICE_COLUMN]
        summaries = sliced.filter(self._is_hot()).groupBy(*slice_keys)
        summaries = summaries.agg(
            *(m.summary.alias(name) for name, m in measures.items())
        )
        summary_window = Window.partitionBy(*self._keys).orderBy(SLICE_COLUMN)
        cross_slice_cols = {
            f"_across_{name}": m.across(col(name), summary_window)
            for name, m in measures.items()
        }
        summaries = summaries.withColumns(cross_slice_cols).select(
            *slice_keys, *cross_slice_cols
        )

        local_window = Window.partitionBy(*slice_keys).orderBy(*self._order)
        windowed = sliced.withColumns(
            {name: m.within(local_window) for name, m in measures.items()}
        )
        # Safe to broadcast: there is at most one summary per boundary plus one per hot group, at any data size.
        windowed = lookup_join(
            windowed, broadcast(summaries), slice_keys, match_nulls=True
        )
        merged_cols = {
            name: m.merge(col(name), col(f"_across_{name}"))
            for name, m in measures.items()
        }
        return windowed.withColumns(merged_cols).drop(SLICE_COLUMN, *cross_slice_cols)

    def position(self) -> WindowMeasure:
        """Return a measure for the 1-based row number within the group."""
        return WindowMeasure(
            within=lambda window: row_number().over(window).cast("bigint"),
            summary=count("*"),
            across=lambda size, window: F.sum(size).over(_preceding_frame(window)),
            merge=lambda local, offset: local + coalesce(offset, lit(0)),
        )

    def size(self) -> WindowMeasure:
        """Return a measure for the number of rows in the group."""
        return WindowMeasure(
            within=lambda window: count("*").over(_unbounded_frame(window)),
            summary=count("*"),
            across=lambda size, window: F.sum(size).over(_unbounded_frame(window)),
            merge=lambda local, total: coalesce(total, local),
        )

    def previous(self, value: Column) -> WindowMeasure:
        """Return a measure for ``value`` in the previous row (lag); null for the first row of a group."""
        return self._neighbour(value, lag, F.max)

    def following(self, value: Column) -> WindowMeasure:
        """Return a measure for ``value`` in the next row (lead); null for the last row of a group."""
        return self._neighbour(value, lead, F.min)

    def max_before(self, value: Column) -> WindowMeasure:
        """Return a measure for the maximum ``value`` over the preceding rows of the group."""
        return WindowMeasure(
            within=lambda window: F.max(value).over(_preceding_frame(window)),
            summary=F.max(value),
            across=lambda slice_max, window: F.max(slice_max).over(
                _preceding_frame(window)
            ),
            merge=greatest,
        )

    def _is_hot(self) -> Column:
        return xxhash64(*self._keys).isin(*self._hot)

    def _neighbour(
        self,
        value: Column,
        offset_func: Callable[[Column], Column],
        agg_func: Callable[[Column], Column],
    ) -> WindowMeasure:
        # The struct distinguishes a neighbour with a null value from having no neighbour in this slice.
        keyed_value = struct(*self._order, value.alias("_value"))
        return WindowMeasure(
            within=lambda window: offset_func(keyed_value).over(window),
            summary=agg_func(keyed_value),
            across=lambda boundary_row, window: offset_func(boundary_row).over(window),
            merge=lambda local, adjacent: coalesce(local, adjacent)["_value"],
        )


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
