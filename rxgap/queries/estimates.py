"""Approximate aggregates and predictions over the loaded tables. Each model is evaluated on a holdout period."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from rxgap.analytics import sketches
from rxgap.models import forecast, segments, themes
from rxgap.plans import reports, training
from rxgap.queries.common import (
    AS_OF,
    notices,
    notices_with_packages,
    notices_with_products,
    get_output_warehouse,
)
from rxgap.sources.tables import read_table, read_tables

# Train/test split date: models are trained on earlier data and evaluated on the following year.
CUTOFF = AS_OF.replace(year=AS_OF.year - 1)

# Start of the last complete half-year before the as-of date.
FORECAST_START = date(2025, 7, 1)


def approx_manufacturer_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct counts of affected packages and products per company."""
    return sketches.approx_manufacturer_risk(notices_with_packages(spark, data_dir))


def approx_age_quantiles(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Estimate the median and tail quantiles of current shortage age per dosage form."""
    return sketches.approx_age_quantiles(notices_with_products(spark, data_dir), as_of)


def approx_packages_by_period(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Estimate distinct packages with new notices per month, per year and overall from stored monthly sketches."""
    return reports.summarize_periods(
        get_output_warehouse(spark, output_dir), notices(spark, data_dir)
    )


def frequent_shortage_drugs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent drugs in the notices (heavy hitters), with memory use independent of cardinality."""
    return sketches.frequent_shortage_drugs(read_table(spark, data_dir, "shortages"))


def predict_product_shortage(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: date = CUTOFF,
    output_dir: str | None = None
) -> DataFrame:
    """Return each product's predicted risk of a notice within a year of the cutoff, with the actual outcome."""
    catalog_dfs = read_tables(spark, data_dir, "packages", "products")
    warehouse = get_output_warehouse(spark, output_dir)
    return training.train_product_risk(
        warehouse, notices(spark, data_dir), *catalog_dfs, cutoff
    )


def predict_shortage_duration(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: date = CUTOFF,
    output_dir: str | None = None
) -> DataFrame:
    """Return the predicted and actual duration of each shortage resolved since the cutoff."""
    warehouse = get_output_warehouse(spark, output_dir)
    return training.train_duration(
        warehouse, notices_with_products(spark, data_dir), cutoff
    )


def predict_therapeutic_category(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: date = CUTOFF,
    output_dir: str | None = None
) -> DataFrame:
    """Predict a category from the drug name for each notice that is unlabeled or not dated before the cutoff."""
    return training.train_category(
        get_output_warehouse(spark, output_dir), notices(spark, data_dir), cutoff
    )


def cluster_manufacturers(
    spark: SparkSession, data_dir: str, *, count: int = 5
) -> DataFrame:
    """Cluster companies into ``count`` segments by shortage profile."""
    return segments.segment_companies(
        segments.build_company_profiles(notices_with_products(spark, data_dir)), count
    )


def forecast_new_shortages(
    spark: SparkSession, data_dir: str, *, first_month: date = FORECAST_START
) -> DataFrame:
    """Return a six-month forecast of new notices per therapeutic category, with the actual counts."""
    return forecast.forecast_new_shortages(notices(spark, data_dir), first_month)


def shortage_reason_themes(
    spark: SparkSession, data_dir: str, *, max_themes: int = 25
) -> DataFrame:
    """Extract recurring themes from the free-text shortage reasons, with notice and company counts per theme."""
    return themes.extract_reason_themes(
        read_table(spark, data_dir, "shortage_records"), max_themes
    )
