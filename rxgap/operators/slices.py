"""Range partitioning into slices of roughly equal size, so that ordered operations can run in parallel.

Spark's range partitioner samples new boundaries for every query. Here they are computed once and reused. A
row's slice then depends only on its own values, and is the same in every branch of a plan and in every task
that is retried after an executor is lost.
"""

import operator
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    from_json,
    get,
    lit,
    shiftleft,
    spark_partition_id,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType

SLICE_COLUMN = "_slice"

# Boundaries are serialized as JSON, which by default would drop the microseconds of a timestamp.
_LOSSLESS_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


def encode_boundary(sort_key: Column) -> Column:
    """Encode a struct of sort columns as JSON, for use as a slice's inclusive lower boundary."""
    return to_json(sort_key, _LOSSLESS_JSON_OPTIONS)


def find_ranges(
    df: DataFrame, order_by: Sequence[str], max_ranges: int, *aggregations: Column
) -> list[Row]:
    """Return up to ``max_ranges`` consecutive ranges with their ``start`` boundary, ``size`` and ``aggregations``."""
    partitioned = df.repartitionByRange(max_ranges, *order_by).withColumn(
        SLICE_COLUMN, spark_partition_id()
    )
    start = encode_boundary(F.min(struct(*order_by))).alias("start")
    return sorted(
        partitioned.groupBy(SLICE_COLUMN)
        .agg(start, count("*").alias("size"), *aggregations)
        .collect()
    )


def with_slice(
    df: DataFrame,
    order_by: Sequence[str],
    boundaries: Sequence[str],
    passes: Callable[[Column, Column], Column] = operator.ge,
) -> DataFrame:
    """Add ``SLICE_COLUMN``: the number of sorted ``boundaries`` for which ``passes(sort_key, boundary)`` is true.

    This walks a binary search tree. Each level is one projection that holds only its own boundaries and yields
    one bit of the slice ID, so the search stays in generated code and each boundary appears once in the plan.
    """
    level_type = ArrayType(df.select(*order_by).schema.toNullable())
    sort_key = struct(*order_by)
    df = df.withColumn(SLICE_COLUMN, lit(0))
    for bit in reversed(range(max(1, len(boundaries).bit_length()))):
        level = boundaries[2**bit - 1 :: 2 ** (bit + 1)]
        boundary = get(
            from_json(lit(f"[{','.join(level)}]"), level_type, _LOSSLESS_JSON_OPTIONS),
            SLICE_COLUMN,
        )
        df = df.withColumn(
            SLICE_COLUMN,
            shiftleft(SLICE_COLUMN, 1)
            + when(passes(sort_key, boundary), 1).otherwise(0),
        )
    return df
