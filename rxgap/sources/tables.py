"""Readers for input tables stored as ``<name>.parquet`` in a single directory."""

from pyspark.sql import DataFrame, SparkSession

from rxgap.schemas import BASE_TABLES, INPUT_TABLES


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of an input table, which may be a single file or a directory."""
    return f"{str(data_dir).rstrip('/')}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(INPUT_TABLES[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def read_tables(
    spark: SparkSession, data_dir: str, *table_names: str
) -> list[DataFrame]:
    """Read multiple input tables and return them in the given order."""
    return [read_table(spark, data_dir, name) for name in table_names]


def read_base_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the products, packages, shortages and contacts tables, keyed by table name."""
    return {name: read_table(spark, data_dir, name) for name in BASE_TABLES}
