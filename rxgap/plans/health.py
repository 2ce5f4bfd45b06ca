"""Completeness, freshness and schema checks for published warehouse tables and views."""

from datetime import date
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from rxgap.analytics.quality import FAIL, PASS, latest_update
from rxgap.operators.profile import column_audit
from rxgap.operators.reshape import create_small_df, union_with_label
from rxgap.plans.publish import ENRICHED, OBJECTS, TABLES, read_table_or_view
from rxgap.schemas import BASE_TABLES
from rxgap.session import run_actions_concurrently
from rxgap.sources.warehouse import Snapshot

# These tables must not be empty after a successful refresh.
NON_EMPTY_TABLES = ("products", "packages", "shortages", ENRICHED)

_HEALTH_SCHEMA = "object_name string, status string, row_count bigint, result string, most_recent_update date"


def health_checks(snapshot: Snapshot) -> DataFrame:
    """Report the existence and row count of each required table and view, and the enriched table's freshness."""
    results = run_actions_concurrently(
        snapshot.spark,
        {name: partial(_check_object_health, snapshot, name) for name in OBJECTS},
    )
    return create_small_df(
        snapshot.spark,
        [(name, *result) for name, result in results.items()],
        _HEALTH_SCHEMA,
    )


def schema_snapshot(snapshot: Snapshot) -> DataFrame:
    """Report the position, type, declared nullability and null count of each column in the five stored tables."""

    def describe_table(table: str) -> DataFrame:
        required_cols = [
            field.name for field in BASE_TABLES.get(table, ()) if not field.nullable
        ]
        is_nullable = ~col("column_name").isin(required_cols)
        return column_audit(snapshot.read(table)).select(
            "column_name",
            "position",
            "data_type",
            is_nullable.alias("is_nullable"),
            "null_count",
        )

    return union_with_label(
        {table: describe_table(table) for table in TABLES}, "table_name"
    )


def _check_object_health(
    snapshot: Snapshot, name: str
) -> tuple[str, int | None, str, date | None]:
    try:
        df = read_table_or_view(snapshot, name)
    except (LookupError, AnalysisException):
        return "missing", None, FAIL, None
    row_count = df.count()
    return (
        "available" if name in snapshot.views else "exists",
        row_count,
        FAIL if row_count == 0 and name in NON_EMPTY_TABLES else PASS,
        latest_update(df).first().most_recent_update if name == ENRICHED else None,
    )
