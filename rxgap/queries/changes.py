"""Incremental loads of a new export or pull into copies of the loaded tables. Input tables are never modified."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from rxgap.plans import incremental
from rxgap.plans.publish import copy_tables
from rxgap.queries.common import AS_OF, build_enriched_warehouse, get_output_warehouse
from rxgap.sources.tables import read_table, read_tables
from rxgap.sources.warehouse import Warehouse
from rxgap.streaming.replay import split_by_arrival_time
from rxgap.transforms import history


def append_shortages(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Append the export's new notices to the shortage table, continuing its ID sequence, and return them."""
    warehouse = _seed_warehouse(spark, data_dir, output_dir, "shortages")
    return incremental.append_shortages(
        warehouse, read_table(spark, data_dir, "shortage_records")
    )


def upsert_products(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Upsert the new export into the product table, retaining delisted products for older notices."""
    warehouse = _seed_warehouse(spark, data_dir, output_dir, "products")
    return incremental.upsert_products(
        warehouse, read_table(spark, data_dir, "product_records")
    )


def upsert_shortages(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Upsert the new export into the shortage table. Older revisions never overwrite newer ones."""
    warehouse = _seed_warehouse(spark, data_dir, output_dir, "shortages")
    return incremental.upsert_shortages(
        warehouse, read_table(spark, data_dir, "shortage_records")
    )


def sync_packages(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Sync the package table with the new export and return a log of added, removed and changed packages."""
    warehouse = _seed_warehouse(spark, data_dir, output_dir, "packages")
    return incremental.sync_packages(
        warehouse, *read_tables(spark, data_dir, "product_records", "shortages")
    )


def reenrich_changed_notices(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Re-enrich only the notices affected by catalog changes and return them."""
    warehouse = build_enriched_warehouse(spark, data_dir, output_dir)
    return incremental.reenrich_changed_notices(
        warehouse, read_table(spark, data_dir, "product_records")
    )


def status_history(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None, pulls: int = 2
) -> DataFrame:
    """Build each notice's status history (SCD Type 2) by merging updates in ``pulls`` batches, in arrival order."""
    warehouse = get_output_warehouse(spark, output_dir)
    for batch_df in split_by_arrival_time(
        read_table(spark, data_dir, "shortage_updates"), "pulled_at", pulls
    ):
        incremental.merge_status_history(warehouse, batch_df)
    return warehouse.read(incremental.STATUS_HISTORY)


def month_end_status(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Count notices by status at each of the last twelve month ends, using only updates known at the time."""
    return history.count_month_end_statuses(
        read_table(spark, data_dir, "shortage_updates"), as_of
    )


def _seed_warehouse(
    spark: SparkSession, data_dir: str, output_dir: str | None, table_name: str
) -> Warehouse:
    """Return the output warehouse, seeding it with a copy of the input table if that table is missing."""
    warehouse = get_output_warehouse(spark, output_dir)
    if table_name not in warehouse.snapshot().tables:
        copy_tables(warehouse, {table_name: read_table(spark, data_dir, table_name)})
    return warehouse
