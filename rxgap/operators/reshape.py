"""DataFrame reshaping: unions, unpivoting and schema enforcement."""

from collections.abc import Iterable, Mapping
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    floor,
    inline,
    lit,
    raise_error,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from rxgap.functions.text import list_to_text

# Consecutive records of a file stay together in chunks of this size, which compress well.
_RECORDS_PER_CHUNK = 500


class SchemaMismatchError(ValueError):
    """Raised when a DataFrame's columns or types do not match the declared schema."""


def create_small_df(
    spark: SparkSession, rows: Iterable[tuple], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few local rows, such as job results. Uses Arrow to avoid starting Python workers."""
    struct_type = (
        StructType.fromDDL(schema) if isinstance(schema, str) else schema.toNullable()
    )
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames, matching columns by name."""
    return reduce(DataFrame.unionByName, dfs)


def union_with_label(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union the DataFrames, prepending ``label_col`` with the name of each row's source."""
    return union_all(
        df.select(lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def explode_labelled_rows(
    label_col: str, rows: Mapping[str, Mapping[str, Column]]
) -> Column:
    """Generate one row per entry of ``rows``, with its name in ``label_col`` followed by its columns.

    Use this to unpivot metrics computed in a single pass into one row per metric.
    """
    structs = (
        struct(
            lit(name).alias(label_col),
            *(value.alias(column) for column, value in row.items()),
        )
        for name, row in rows.items()
    )
    return inline(array(*structs))


def serialize_string_arrays(df: DataFrame) -> DataFrame:
    """Serialize every string array column to its text representation."""
    array_cols = [
        field.name
        for field in df.schema
        if isinstance(field.dataType, ArrayType)
        and isinstance(field.dataType.elementType, StringType)
    ]
    return df.withColumns({name: list_to_text(name) for name in array_cols})


def add_missing_columns(df: DataFrame, schema: StructType) -> DataFrame:
    """Add any fields of ``schema`` that are missing from ``df`` as nulls, including nested fields."""
    if _field_signatures(schema) <= _field_signatures(df.schema):
        # Converting rebuilds every array, which is slow and would stop the scan from pruning nested fields.
        return df
    extra_fields = [field for field in df.schema if field.name not in schema.names]
    return df.to(StructType([*extra_fields, *schema.toNullable()]))


def enforce_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Validate ``df`` against ``schema`` and return its columns in schema order.

    Mismatched names or types raise ``SchemaMismatchError`` immediately. A null in a non-nullable column
    fails the job at execution time.
    """
    expected = _field_signatures(schema)
    actual = _field_signatures(df.schema)
    if expected != actual:
        raise SchemaMismatchError(
            f"missing {sorted(expected - actual)}, unexpected {sorted(actual - expected)}"
        )
    return df.select(*map(_enforce_nullability, schema))


def _field_signatures(schema: StructType) -> set[str]:
    return {field.simpleString() for field in schema}


def _enforce_nullability(field: StructField) -> Column | str:
    if field.nullable:
        return field.name
    null_error = raise_error(f"{field.name} must not be null").cast(field.dataType)
    return coalesce(field.name, null_error).alias(field.name)


def repartition_records(df: DataFrame, file_col: str, position_col: str) -> DataFrame:
    """Repartition raw records by file and chunk, so that one huge file is not parsed by a single task."""
    return df.repartition(file_col, floor(col(position_col) / _RECORDS_PER_CHUNK))


def repartition_for_parallelism(df: DataFrame, key: str) -> DataFrame:
    """Repartition if needed to use every core. A file may be a single row group, which only one task can read."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df
        if not df.isStreaming and len(df._jdf.inputFiles()) >= cores
        else df.repartition(cores, key)
    )
