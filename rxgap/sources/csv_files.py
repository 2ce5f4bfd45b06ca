"""Read and write interchange CSV: header rows, doubled quotes, and no trimming or backslash escapes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    concat,
    get,
    initcap,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    replace,
    transform,
    when,
)
from pyspark.sql.types import BooleanType, StringType, StructField, StructType

from rxgap.functions.text import null_tokens
from rxgap.operators.reshape import (
    serialize_string_arrays,
    repartition_for_parallelism,
    repartition_records,
)

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# A field has an optional quoted prefix and extends to the next comma or line ending. Possessive quantifiers
# prevent backtracking, so matching runs in linear time and long values cannot overflow the stack.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+")?+(?:[^,\r\n]++|\r(?!\n))*+'
_DELIMITED_FIELD_PATTERN = rf"({_FIELD_PATTERN}),"
_RECORD_PATTERN = rf"\G(?:\r?\n)*+(?!\z)({_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+)"


def write_csv(df: DataFrame, folder: str) -> None:
    """Write CSV to a new directory: nulls as empty fields, booleans as ``True``/``False``, arrays as list literals."""
    bool_cols = [
        field.name for field in df.schema if isinstance(field.dataType, BooleanType)
    ]
    csv_df = serialize_string_arrays(df).withColumns(
        {name: initcap(col(name).cast("string")) for name in bool_cols}
    )
    csv_df.write.options(**_CSV_OPTIONS, lineSep="\n").csv(folder)


def read_written_csv(
    spark: SparkSession, paths: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Read ``write_csv`` output back as unmodified strings. Fails if a file's header does not match ``columns``."""
    schema = StructType([StructField(name, StringType()) for name in columns])
    options = {
        "multiLine": True,
        "lineSep": "\n",
        "enforceSchema": False,
        "mode": "FAILFAST",
    }
    return spark.read.schema(schema).options(**_CSV_OPTIONS, **options).csv(list(paths))


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read typed rows from a CSV file or a directory of files with the same header. Fails if the path is missing.

    Columns are matched by name; missing columns and null tokens become null. ``file_name`` and ``row_no`` give the
    source order. ``row_no`` increases monotonically within a file but is not 1-based.
    """
    raw_df = spark.read.options(
        **_CSV_OPTIONS, multiLine=True, enforceSchema=False
    ).csv(path)
    typed_cols = (
        _cast_field(
            (
                col(field.name)
                if field.name in raw_df.columns
                else lit(None).cast("string")
            ),
            field,
        )
        for field in schema
    )
    # Files are not splittable in multiLine mode, so a single task numbers each file's rows in order.
    order_cols = col("_metadata.file_path").alias(
        "file_name"
    ), monotonically_increasing_id().alias("row_no")
    return raw_df.select(*order_cols, *typed_cols)


def parse_csv_files(files_df: DataFrame, schema: StructType) -> DataFrame:
    """Parse the CSV files in the ``content`` string column, each with its own header, into typed rows.

    Columns are matched by name; missing columns and null tokens become null. Extra columns and empty lines are
    ignored. Each row keeps its file's other columns and gets a ``row_no`` that is 1-based within the file.
    """
    metadata_cols = [name for name in files_df.columns if name != "content"]
    header = transform(
        _split_fields(regexp_extract("content", _RECORD_PATTERN, 1)), _unquote
    )
    field_indices = array(
        *(array_position("header", name).cast("int") - 1 for name in schema.names)
    )
    line = posexplode(regexp_extract_all("content", lit(_RECORD_PATTERN), 1)).alias(
        "row_no", "line"
    )
    lines_df = (
        repartition_for_parallelism(files_df, "file_name")
        .withColumn("header", header)
        .withColumn("slots", field_indices)
        .select(*metadata_cols, "slots", line)
        .filter(col("row_no") > 0)
    )
    rows_df = repartition_records(lines_df, "file_name", "row_no").select(
        *metadata_cols,
        col("row_no").cast("bigint"),
        "slots",
        _split_fields(col("line")).alias("fields"),
    )
    raw_cols = {
        name: _unquote(get("fields", col("slots")[index]))
        for index, name in enumerate(schema.names)
    }
    return rows_df.withColumns(raw_cols).select(
        *metadata_cols, "row_no", *(_cast_field(col(f.name), f) for f in schema)
    )


def _split_fields(line: Column) -> Column:
    return regexp_extract_all(concat(line, lit(",")), lit(_DELIMITED_FIELD_PATTERN), 1)


def _unquote(field: Column) -> Column:
    unquoted = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.like('"%"'), unquoted).otherwise(field)


def _cast_field(raw_col: Column, field: StructField) -> Column:
    if isinstance(field.dataType, BooleanType):
        return (
            when(raw_col == "True", True)
            .when(raw_col == "False", False)
            .alias(field.name)
        )
    return null_tokens(raw_col).try_cast(field.dataType).alias(field.name)
