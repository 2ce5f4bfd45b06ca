"""Exploratory analysis of the new export before cleaning."""

from pyspark.sql import DataFrame, SparkSession

from rxgap.analytics import exploration
from rxgap.operators import profile
from rxgap.plans import reports
from rxgap.queries.common import get_output_warehouse, read_raw_records
from rxgap.sources.tables import read_table


def exploration_tables(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write the flattened export to CSV and return the notices left-joined to their package listings."""
    return reports.export_exploration(
        get_output_warehouse(spark, output_dir), *read_raw_records(spark, data_dir)
    )


def null_fractions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of null values in each raw product column."""
    return profile.null_fractions(
        exploration.flatten_products(read_table(spark, data_dir, "product_records"))
    )


def packages_per_product(
    spark: SparkSession, data_dir: str, *, n: int = 5
) -> DataFrame:
    """Return the top ``n`` raw products by number of packaging entries."""
    return exploration.packages_per_product(
        read_table(spark, data_dir, "product_records"), n
    )


def unmatched_shortages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all raw notices whose package NDC has no match in the raw catalog."""
    return exploration.unmatched_shortages(*read_raw_records(spark, data_dir))


def match_flag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the exploration table rows with and without a matching product."""
    return exploration.match_flag_counts(*read_raw_records(spark, data_dir))


def shortage_frequencies(
    spark: SparkSession, data_dir: str, *, n: int = 10
) -> DataFrame:
    """Build frequency tables for match flag, status, category, dosage form and company."""
    return exploration.shortage_frequencies(*read_raw_records(spark, data_dir), n=n)


def manufacturer_status_matrix(
    spark: SparkSession, data_dir: str, *, n: int = 10
) -> DataFrame:
    """Cross-tabulate statuses for the top ``n`` companies by row count in the exploration table."""
    return exploration.manufacturer_status_matrix(*read_raw_records(spark, data_dir), n)


def duration_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for the days between initial posting and last update."""
    return exploration.duration_summary(*read_raw_records(spark, data_dir))


def package_shortage_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct combinations of drug, company, status and package, with an ``is_current`` flag."""
    return exploration.package_shortage_view(*read_raw_records(spark, data_dir))


def multi_package_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw products with notices for multiple packages, regardless of the reporting company."""
    return exploration.multi_package_products(*read_raw_records(spark, data_dir))


def manufacturer_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count affected packages and products per unnormalized company name, overall and for current shortages."""
    return exploration.manufacturer_exposure(*read_raw_records(spark, data_dir))
