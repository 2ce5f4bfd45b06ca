"""Persistent views in the Spark catalog that let any session query a warehouse without knowing its path."""

from pyspark.sql import DataFrame, SparkSession

from rxgap.analytics.stored_views import STORED_VIEWS
from rxgap.functions.text import fold_sql
from rxgap.operators.reshape import union_with_label
from rxgap.plans.publish import ENRICHED, TABLES
from rxgap.sources.warehouse import Snapshot, Warehouse

# Control total expression for each view, so consumers can validate more than its row count.
_CONTROL_TOTALS = {
    "current_package_shortages": "count(product_ndc)",
    "multi_package_shortages": "sum(affected_packages)",
    "manufacturer_risk_analysis": "sum(affected_packages)",
    "current_manufacturer_risk": "sum(current_affected_packages)",
}


def publish_to_catalog(warehouse: Warehouse, namespace: str) -> None:
    """Register the base tables, the enriched table and its four views as persistent views in ``namespace``.

    The views are pinned to the current release until republished. Each table is exposed as a view over its folder
    because a view is replaced atomically and open sessions see the change immediately, whereas they would cache a
    catalog table's file listing. Also creates the ``fold`` SQL function, which the views use to ignore case and accents.
    """
    spark = warehouse.spark
    snapshot = _compact_tables(warehouse)
    database = _quote_identifier(namespace)
    if ENRICHED not in snapshot.tables:
        raise LookupError("the warehouse has no enriched table to share")
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {database} LOCATION :folder",
        {"folder": warehouse.root.path("_catalog")},
    )
    spark.sql(
        f"CREATE OR REPLACE FUNCTION {database}.fold(value STRING) RETURNS STRING RETURN {fold_sql('value')}"
    )
    for name in snapshot.tables.keys() & TABLES:
        (folder,), columns = (
            snapshot.tables[name].folders,
            snapshot.tables[name].schema.names,
        )
        select_sql = f"SELECT {', '.join(map(_quote_identifier, columns))} FROM parquet.{_quote_identifier(folder)}"
        spark.sql(f"CREATE OR REPLACE VIEW {database}.{name} AS {select_sql}")
    for name, definition in STORED_VIEWS.items():
        query = definition.format(
            enriched=f"{database}.{ENRICHED}", fold=f"{database}.fold"
        )
        spark.sql(f"CREATE OR REPLACE VIEW {database}.{name} AS {query}")


def compute_view_totals(spark: SparkSession, namespace: str) -> DataFrame:
    """Query each published view through the catalog and return its ``row_count`` and control ``total``."""
    statements = {
        name: f"SELECT count(*) AS row_count, coalesce({total_expr}, 0) AS total FROM {_quote_identifier(namespace)}.{name}"
        for name, total_expr in _CONTROL_TOTALS.items()
    }
    return union_with_label(
        {name: spark.sql(statement) for name, statement in statements.items()},
        "view_name",
    )


def _compact_tables(warehouse: Warehouse) -> Snapshot:
    """Compact tables that merges have fragmented across multiple folders, and return the latest snapshot."""
    snapshot = warehouse.snapshot()
    fragmented_tables = [
        name
        for name, table in snapshot.tables.items()
        if name in TABLES and len(table.folders) != 1
    ]
    if not fragmented_tables:
        return snapshot
    with warehouse.release() as release:
        for name in fragmented_tables:
            release.compact(name)
    return release


def _quote_identifier(name: str) -> str:
    return f"`{name.replace('`', '``')}`"
