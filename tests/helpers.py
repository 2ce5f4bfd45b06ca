"""Helpers for building small test inputs and comparing results."""

import io
import json
import zipfile
from collections import Counter
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rxgap.schemas import INPUT_TABLES


def make_arrow_table(records: list[dict], schema: StructType) -> pa.Table:
    """Build an Arrow table from records, filling missing fields with null."""
    return pa.Table.from_pylist(records, to_arrow_schema(schema.toNullable()))


def make_df(spark, table_name: str, *records: dict) -> DataFrame:
    """Build a DataFrame from records using the named input table's schema."""
    return spark.createDataFrame(
        make_arrow_table(list(records), INPUT_TABLES[table_name])
    )


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write all input tables to ``folder`` as Parquet. Omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for name, schema in INPUT_TABLES.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def read_table_records(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query against the input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in INPUT_TABLES:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(query).to_arrow_table()


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows in order, rounding floats to ten significant digits and converting timestamps to UTC."""
    return list(
        zip(
            *(
                map(_normalize_value, column.to_pylist())
                for column in _to_arrow_table(result).columns
            )
        )
    )


def _to_arrow_table(result: DataFrame | pa.Table) -> pa.Table:
    return result.toArrow() if isinstance(result, DataFrame) else result


def _normalize_value(value):
    if isinstance(value, float):
        return float(f"{value:.10g}") if abs(value) > 1e-12 else 0.0
    return value.astimezone(UTC) if isinstance(value, datetime) else value


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table | list[tuple]
) -> None:
    """Assert that rows match in any order, counting duplicates. If both are tables, also compare schemas."""
    actual = _to_arrow_table(actual)
    if not isinstance(expected, list):
        expected = _to_arrow_table(expected)
        assert _column_types(actual) == _column_types(
            expected
        ), f"{_column_types(actual)} are not {_column_types(expected)}"
        expected = collect_rows(expected)
    actual_counts = Counter(collect_rows(actual))
    expected_counts = Counter(expected)
    assert (
        actual_counts == expected_counts
    ), f"unexpected {list(actual_counts - expected_counts)[:3]}, missing {list(expected_counts - actual_counts)[:3]}"


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition("[")[0]) for field in table.schema]


def make_zip(members: dict[str, str | bytes]) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, content in members.items():
            archive.writestr(name, content)
    return buffer.getvalue()


def make_export_archive(records: list) -> bytes:
    return make_zip(
        {"export.json": json.dumps({"meta": {}, "results": records}, indent=1)}
    )


def get_final_plan(df: DataFrame) -> str:
    """Execute a DataFrame and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )
