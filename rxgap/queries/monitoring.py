"""Data quality and health checks for the loaded tables."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from rxgap.analytics import quality
from rxgap.operators.profile import row_counts
from rxgap.plans import health, staging
from rxgap.plans.monitoring import run_monitoring, standard_checks
from rxgap.queries.common import (
    AS_OF,
    build_enriched_warehouse,
    notices,
    notices_with_packages,
)
from rxgap.sources.tables import read_base_tables, read_table
from rxgap.transforms.enrich import with_enriched_ids


def monitoring_report(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = AS_OF,
    output_dir: str | None = None,
) -> DataFrame:
    """Run all checks on the published tables and write a single report. Failed checks have the result ``FAIL``."""
    warehouse = build_enriched_warehouse(spark, data_dir, output_dir, "contacts")
    return run_monitoring(warehouse, standard_checks(as_of)).results


def health_checks(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Publish the tables and views, then check their existence, row counts and freshness."""
    return health.health_checks(
        build_enriched_warehouse(spark, data_dir, output_dir, "contacts").snapshot()
    )


def schema_snapshot(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Return the columns, data types and null counts of the five stored tables."""
    return health.schema_snapshot(
        build_enriched_warehouse(spark, data_dir, output_dir, "contacts").snapshot()
    )


def data_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return metrics for join coverage, missing fields, duplicate IDs and malformed dates."""
    shortages = read_table(spark, data_dir, "shortages")
    return quality.data_quality_checks(
        notices_with_packages(spark, data_dir), shortages
    )


def join_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single-row summary of how many notices match a product."""
    return quality.join_coverage(notices_with_packages(spark, data_dir))


def missing_field_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count notices with a missing package NDC, company or status."""
    return quality.missing_field_counts(notices(spark, data_dir))


def invalid_date_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count posting and update dates that match neither accepted format."""
    return quality.invalid_date_counts(notices(spark, data_dir))


def duplicate_key_count(
    spark: SparkSession, data_dir: str, *, key: str = "shortage_id"
) -> DataFrame:
    """Count the ``key`` values that occur more than once in the shortages table."""
    return quality.duplicate_key_count(read_table(spark, data_dir, "shortages"), key)


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count of each base table."""
    return row_counts(read_base_tables(spark, data_dir))


def non_empty_check(
    spark: SparkSession, data_dir: str, *, table: str = "shortages"
) -> DataFrame:
    """Check that a loaded table is not empty."""
    return quality.non_empty_check(
        read_table(spark, data_dir, table), f"{table}_status"
    )


def latest_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest update date across all notices."""
    return quality.latest_update(notices(spark, data_dir))


def recover_dates(
    spark: SparkSession,
    data_dir: str,
    *,
    other_formats: Sequence[str] = ("yyyy-MM-dd",),
) -> DataFrame:
    """Return the notice dates that fail strict parsing, along with their leniently parsed values."""
    return quality.recover_dates(
        read_table(spark, data_dir, "shortages"), other_formats
    )


def recover_notice_dates(
    spark: SparkSession,
    data_dir: str,
    *,
    formats: Sequence[str] = quality.NOTICE_DATE_FORMATS,
) -> DataFrame:
    """Return each raw notice's dates and duration, parsing leniently to handle mixed date formats."""
    return quality.recover_notice_dates(
        read_table(spark, data_dir, "shortage_records"), formats
    )


def status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count notices by status."""
    return quality.status_summary(notices(spark, data_dir))


def unmatched_sample(spark: SparkSession, data_dir: str, *, n: int = 15) -> DataFrame:
    """Return the ``n`` unmatched notices with the highest enriched IDs, for debugging gaps in the catalog."""
    sample = quality.unmatched_sample(notices_with_packages(spark, data_dir), n)
    return with_enriched_ids(sample, read_table(spark, data_dir, "shortages"))


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of each base table key and length constraint per staged run."""
    return staging.constraint_violations(read_table(spark, data_dir, "staged_files"))


def staged_run_drift(
    spark: SparkSession, data_dir: str, *, max_lost_percent: float = 10
) -> DataFrame:
    """Report NDCs added and removed between consecutive staged runs, alerting when too many are removed."""
    return staging.run_drift(
        read_table(spark, data_dir, "staged_files"), max_lost_percent
    )


def duplicate_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify notices that share a package and posting date as exact duplicates or conflicts."""
    return quality.duplicate_notices(read_table(spark, data_dir, "shortages"))
