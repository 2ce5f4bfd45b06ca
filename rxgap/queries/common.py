"""Shared query utilities: the default as-of date, input readers and output warehouse setup."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from rxgap.plans.publish import register_external_tables, publish_enriched
from rxgap.sources.scratch import new_folder
from rxgap.sources.tables import read_table, read_tables
from rxgap.sources.warehouse import Warehouse
from rxgap.transforms.enrich import (
    join_catalog,
    join_catalog_preaggregated,
    select_notice_details,
)

# Default as-of date for age calculations. Fixed so that results are reproducible.
AS_OF = date(2026, 2, 8)

ENRICHMENT_INPUTS = ("shortages", "packages", "products")


def notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the loaded notices and parse their dates."""
    return select_notice_details(read_table(spark, data_dir, "shortages"))


def notices_with_packages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the loaded notices to packages, preserving their stored IDs."""
    return join_catalog(*read_tables(spark, data_dir, "shortages", "packages"))


def notices_with_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the loaded notices to packages and products, preserving their stored IDs."""
    return join_catalog(*read_tables(spark, data_dir, *ENRICHMENT_INPUTS))


def notice_counts_with_packages(
    spark: SparkSession, data_dir: str, *columns: str, products: DataFrame | None = None
) -> DataFrame:
    """Count the loaded notices by package and ``columns``, then join to packages and, if given, ``products``."""
    shortages, packages = read_tables(spark, data_dir, "shortages", "packages")
    return join_catalog_preaggregated(shortages, columns, packages, products)


def read_raw_records(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Read the raw product and shortage records from the new export."""
    return read_tables(spark, data_dir, "product_records", "shortage_records")


def get_output_warehouse(spark: SparkSession, output_dir: str | None) -> Warehouse:
    """Return the warehouse at ``output_dir``, defaulting to a new one in the shared scratch directory."""
    return Warehouse(spark, output_dir or new_folder(spark, "warehouse"))


def build_enriched_warehouse(
    spark: SparkSession, data_dir: str, output_dir: str | None, *tables: str
) -> Warehouse:
    """Register the notices, catalog and any extra ``tables`` in a warehouse; publish the enriched table and views."""
    warehouse = get_output_warehouse(spark, output_dir)
    register_external_tables(warehouse, data_dir, [*ENRICHMENT_INPUTS, *tables])
    publish_enriched(warehouse)
    return warehouse
