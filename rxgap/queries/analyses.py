"""Queries for the four views and the ten standard analyses over the loaded tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from rxgap.analytics import analyses, views
from rxgap.plans import publish, reports
from rxgap.queries.common import (
    AS_OF,
    build_enriched_warehouse,
    notices_with_packages,
    notices_with_products,
    notice_counts_with_packages,
)
from rxgap.sources.tables import read_table

# Example query on the published views: companies with most of their affected packages still in shortage.
LINGERING_SHORTAGES = """
SELECT company_name, affected_packages, current_shortage_packages
FROM manufacturer_risk_analysis
WHERE affected_packages >= :min_packages AND 100 * current_shortage_packages >= :min_percent * affected_packages
"""


def current_package_shortages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct current shortages at package level."""
    return views.current_package_shortages(notices_with_packages(spark, data_dir))


def multi_package_shortages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products for which a single company reports shortages in multiple packages."""
    notice_counts = notice_counts_with_packages(
        spark, data_dir, "company_name", "shortage_generic_name"
    )
    return views.multi_package_shortages(notice_counts)


def manufacturer_risk_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each company's affected packages and products in any status, and its packages currently in shortage."""
    return views.manufacturer_risk_analysis(
        notice_counts_with_packages(spark, data_dir, "company_name", "status")
    )


def current_manufacturer_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each company's packages and products currently in shortage."""
    return views.current_manufacturer_risk(
        notice_counts_with_packages(spark, data_dir, "company_name", "status")
    )


def top_manufacturers(spark: SparkSession, data_dir: str, *, n: int = 10) -> DataFrame:
    """Return the top ``n`` companies by number of packages currently in shortage."""
    return analyses.top_manufacturers(
        notice_counts_with_packages(spark, data_dir, "company_name", "status"), n
    )


def brand_vs_generic(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Compare the count and age of current shortages for branded and generic drugs."""
    return analyses.brand_vs_generic(notices_with_products(spark, data_dir), as_of)


def top_multi_package(spark: SparkSession, data_dir: str, *, n: int = 15) -> DataFrame:
    """Return the top ``n`` products by number of affected packages."""
    notice_counts = notice_counts_with_packages(
        spark, data_dir, "company_name", "shortage_generic_name"
    )
    return analyses.top_multi_package(notice_counts, n)


def product_type_duration(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Summarize the duration of current shortages by product type."""
    return analyses.product_type_duration(notices_with_products(spark, data_dir), as_of)


def package_type_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count current shortages by package type."""
    return analyses.package_type_distribution(notices_with_packages(spark, data_dir))


def route_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count current shortages by route of administration."""
    return analyses.route_distribution(notices_with_products(spark, data_dir))


def match_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the match rate of notices against the product catalog."""
    return analyses.match_rate(
        notice_counts_with_packages(spark, data_dir), weight="notices"
    )


def marketing_category_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count current shortages, companies and products by marketing category."""
    return analyses.marketing_category_impact(notices_with_products(spark, data_dir))


def longest_current_shortages(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF, n: int = 50
) -> DataFrame:
    """Return the ``n`` longest-running current shortages with their product details."""
    return analyses.longest_current_shortages(
        notices_with_products(spark, data_dir), as_of, n
    )


def portfolio_risk(spark: SparkSession, data_dir: str, *, n: int = 20) -> DataFrame:
    """Compare companies' products currently in shortage with the full portfolio of those products' labelers."""
    products = read_table(spark, data_dir, "products")
    notice_counts = notice_counts_with_packages(
        spark, data_dir, "company_name", "status", products=products
    )
    return analyses.portfolio_risk(notice_counts, products, n=n)


def analysis_report(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = AS_OF,
    output_dir: str | None = None
) -> DataFrame:
    """Write all ten analyses from a single enriched snapshot and return their row counts and control totals."""
    return reports.analysis_report(
        build_enriched_warehouse(spark, data_dir, output_dir), as_of
    )


def lingering_shortages(
    spark: SparkSession,
    data_dir: str,
    *,
    min_packages: int = 3,
    min_percent: int = 75,
    output_dir: str | None = None
) -> DataFrame:
    """Find companies with most of their affected packages still in shortage, via parameterized SQL on a published view."""
    snapshot = build_enriched_warehouse(spark, data_dir, output_dir).snapshot()
    return publish.run_query(
        snapshot,
        LINGERING_SHORTAGES,
        {"min_packages": min_packages, "min_percent": min_percent},
    )
