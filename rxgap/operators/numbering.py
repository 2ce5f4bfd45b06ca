"""Consecutive row numbers without the single-task bottleneck of an unpartitioned window.

Rows are numbered within slices of the sort order, then offset by the row count of the preceding slices.
"""

import json
import operator
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    explode,
    from_json,
    get,
    lit,
    monotonically_increasing_id,
    sequence,
    struct,
)

from rxgap.operators.joins import lookup_join
from rxgap.operators.slices import (
    SLICE_COLUMN,
    encode_boundary,
    find_ranges,
    with_slice,
)
from rxgap.session import get_shuffle_partitions

# Once every core has a slice, slices smaller than this only add tasks and output files.
MIN_SLICE_ROWS = 50_000

# Maximum number of subset rows to use as slice boundaries. This affects only performance.
MAX_SUBSET_BOUNDARIES = 10_000

# The low bits of ``monotonically_increasing_id``, which hold the row's offset within its partition.
_PARTITION_OFFSET_MASK = (1 << 33) - 1


def add_row_numbers(
    df: DataFrame, order_by: Sequence[str], output_col: str, after: int = 0
) -> DataFrame:
    """Add ``output_col``, numbering the rows from ``after + 1`` by ``order_by``, nulls first.

    ``order_by`` should uniquely identify a row. ``df`` is evaluated twice, the first time for those columns only.
    """
    boundaries, offsets = _plan_slices(df.select(*order_by), after)
    return _number_rows_by_slice(df, order_by, output_col, boundaries, offsets).drop(
        SLICE_COLUMN
    )


def add_row_numbers_and_join(
    df: DataFrame,
    order_by: Sequence[str],
    output_col: str,
    table: DataFrame,
    table_keys: DataFrame,
) -> DataFrame:
    """Number rows like ``add_row_numbers`` and left-join a ``table`` whose primary key is ``order_by[0]``.

    Both sides use the same slices, so numbering and joining share one shuffle and sort of ``df``. The table's
    row for a hot key is replicated to each slice that the key spans. ``table_keys`` is any cheap source of the
    table's key column, used to balance the slices across both sides.
    """
    join_key = order_by[0]
    boundaries, offsets = _plan_slices(
        df.select(*order_by), 0, table_keys.select(join_key)
    )
    numbered = _number_rows_by_slice(df, order_by, output_col, boundaries, offsets)
    with_first_slice = with_slice(
        table, [join_key], boundaries, passes=operator.gt
    ).withColumnRenamed(SLICE_COLUMN, "_first")
    replicated = with_slice(with_first_slice, [join_key], boundaries).withColumn(
        SLICE_COLUMN, explode(sequence("_first", SLICE_COLUMN))
    )
    joined = numbered.join(
        replicated.drop("_first").repartitionById(len(offsets), SLICE_COLUMN),
        [join_key, SLICE_COLUMN],
        "left",
    )
    return joined.select(
        *numbered.drop(SLICE_COLUMN).columns, *table.drop(join_key).columns
    )


def add_subset_row_numbers(
    subset_df: DataFrame, full_df: DataFrame, order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Give the rows of ``subset_df`` the numbers that ``add_row_numbers`` would assign them in ``full_df``.

    For a small subset, the rows between consecutive subset rows are counted in a single scan. Otherwise, the
    sort columns of all rows are numbered and joined back.
    """
    keys = (
        subset_df.select(struct(*order_by).alias("key"))
        .orderBy("key")
        .limit(MAX_SUBSET_BOUNDARIES + 1)
    )
    boundaries = [
        boundary for (boundary,) in keys.select(encode_boundary(col("key"))).collect()
    ]
    if len(boundaries) > MAX_SUBSET_BOUNDARIES:
        numbered = lookup_join(
            subset_df,
            add_row_numbers(full_df.select(*order_by), order_by, "_number"),
            order_by,
            match_nulls=True,
        )
        return numbered.withColumn(output_col, col("_number")).drop("_number")
    slice_sizes = dict(
        with_slice(full_df, order_by, boundaries)
        .groupBy(SLICE_COLUMN)
        .count()
        .collect()
    )
    row_numbers = list(
        accumulate(
            (slice_sizes.get(index, 0) for index in range(len(boundaries))), initial=1
        )
    )
    return (
        with_slice(subset_df, order_by, boundaries)
        .withColumn(output_col, _lookup_by_slice(row_numbers))
        .drop(SLICE_COLUMN)
    )


def _plan_slices(
    keys: DataFrame, after: int, extra_keys: DataFrame | None = None
) -> tuple[list[str], list[int]]:
    """Return boundaries that split ``keys`` evenly, and each slice's offset: the last row number before it.

    The rows of ``extra_keys`` count towards slice sizes but are not numbered.
    """
    all_keys = keys.withColumn("_numbered", lit(True))
    if extra_keys is not None:
        all_keys = all_keys.unionByName(extra_keys, allowMissingColumns=True)
    spark = keys.sparkSession
    ranges = find_ranges(
        all_keys,
        keys.columns,
        get_shuffle_partitions(spark),
        count("_numbered").alias("numbered"),
    )
    cores = spark.sparkContext.defaultParallelism
    stride = max(
        1,
        len(ranges)
        // max(cores, sum(key_range.size for key_range in ranges) // MIN_SLICE_ROWS),
    )
    offsets = list(
        accumulate((key_range.numbered for key_range in ranges[:-1]), initial=after)
    )
    return [key_range.start for key_range in ranges[stride::stride]], offsets[::stride]


def _number_rows_by_slice(
    df: DataFrame,
    order_by: Sequence[str],
    output_col: str,
    boundaries: Sequence[str],
    offsets: Sequence[int],
) -> DataFrame:
    """Sort each slice in its own partition and number the rows in sorted order.

    A window would buffer the slice a second time and sort by slice ID first. Spark's fast prefix sort uses only the
    first column, so that column must be selective. The slice ID comes second, so a join on both needs no extra sort.
    """
    sliced = with_slice(df, order_by, boundaries).repartitionById(
        len(offsets), SLICE_COLUMN
    )
    ordered = sliced.sortWithinPartitions(order_by[0], SLICE_COLUMN, *order_by[1:])
    local_row_number = (
        monotonically_increasing_id().bitwiseAND(_PARTITION_OFFSET_MASK) + 1
    )
    return ordered.withColumn(output_col, _lookup_by_slice(offsets) + local_row_number)


def _lookup_by_slice(values: Sequence[int]) -> Column:
    """Index ``values`` by the row's slice ID. The list is sent to the JVM in one call regardless of its length."""
    return get(from_json(lit(json.dumps(values)), "array<bigint>"), SLICE_COLUMN)
