"""Supply, company and time-series analytics over the loaded tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from rxgap.analytics import companies, matching, supply, timelines
from rxgap.queries.common import (
    AS_OF,
    ENRICHMENT_INPUTS,
    notices,
    notices_with_packages,
    notices_with_products,
)
from rxgap.sources.tables import read_table, read_tables


def drug_supply_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the affected share of listed supply and the unaffected supplier count for each drug in shortage."""
    return supply.drug_supply_exposure(
        *read_tables(spark, data_dir, *ENRICHMENT_INPUTS)
    )


def substitute_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unaffected equivalent products from other labelers for each product in shortage."""
    return supply.substitute_products(*read_tables(spark, data_dir, *ENRICHMENT_INPUTS))


def package_size_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report shortage frequency by package size, parsed from the nested package descriptions."""
    return supply.package_size_exposure(
        *read_tables(spark, data_dir, "shortages", "packages")
    )


def kit_shortage_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find kits and outer packages that contain a package currently in shortage, at any nesting depth."""
    return supply.kit_shortage_exposure(
        *read_tables(spark, data_dir, "shortages", "packages")
    )


def category_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current shortage count and top reporting company for each individual therapeutic category."""
    return supply.category_exposure(read_table(spark, data_dir, "shortages"))


def current_shortage_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the contacts for each package currently in shortage."""
    return supply.current_shortage_contacts(
        *read_tables(spark, data_dir, "contacts", "shortages")
    )


def recover_unmatched_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve notice NDCs to a package or product when their formatting differs from the catalog."""
    return matching.recover_unmatched_codes(
        *read_tables(spark, data_dir, *ENRICHMENT_INPUTS)
    )


def similar_company_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match company names missing from the catalog to labelers within an edit distance of two."""
    return matching.similar_company_names(
        *read_tables(spark, data_dir, "shortages", "products")
    )


def manufacturer_scorecard(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Summarize each company's shortage exposure, shortage age and most affected package type."""
    return companies.manufacturer_scorecard(
        notices_with_products(spark, data_dir), as_of
    )


def company_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster companies and labelers into corporate groups, linking them when one reports another's products."""
    return companies.company_groups(notices_with_products(spark, data_dir))


def portfolio_size_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure whether companies with larger portfolios have a higher share of products currently in shortage."""
    products = read_table(spark, data_dir, "products")
    return companies.portfolio_size_effect(
        notices_with_products(spark, data_dir), products
    )


def monthly_shortage_trend(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Count opened, closed and ongoing shortages by month."""
    return timelines.monthly_shortage_trend(notices(spark, data_dir), as_of)


def shortage_episodes(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Merge each product's overlapping notices into continuous episodes to identify recurring shortages."""
    return timelines.shortage_episodes(notices_with_packages(spark, data_dir), as_of)


def brand_survival_curves(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Compute survival curves for branded and generic shortages, treating ongoing shortages as right-censored."""
    return timelines.brand_survival_curves(
        notices_with_products(spark, data_dir), as_of
    )
