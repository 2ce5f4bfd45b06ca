"""The four standard views over the enriched table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
)

from rxgap.functions.classify import is_current
from rxgap.operators.grouping import group_by_text
from rxgap.transforms.enrich import is_matched


def current_package_shortages(enriched: DataFrame) -> DataFrame:
    """Return distinct current shortages at package level, including unmatched notices."""
    current_notices = enriched.filter(is_current()).select(
        col("shortage_generic_name").alias("generic_name"),
        "company_name",
        "status",
        "product_ndc",
        "package_ndc",
        "package_description",
        "therapeutic_category",
        "initial_posting_date",
        "update_date",
    )
    # The package code determines the description, so that long string needs no case or accent folding.
    exact_keys = ["package_ndc", "product_ndc", "package_description"]
    text_keys = [name for name in current_notices.columns if name not in exact_keys]
    return group_by_text(current_notices, text_keys, exact=exact_keys).select(
        *current_notices.columns
    )


def multi_package_shortages(enriched: DataFrame) -> DataFrame:
    """Return products for which one company reports more than one package, in any status.

    ``manufacturer`` is the reporting company here, not the product's labeler.
    """
    matched_notices = enriched.filter(is_matched()).select(
        "product_ndc",
        "package_ndc",
        col("shortage_generic_name").alias("generic_name"),
        col("company_name").alias("manufacturer"),
    )
    return group_by_text(
        matched_notices,
        ["generic_name", "manufacturer"],
        count_distinct("package_ndc").alias("affected_packages"),
        exact=["product_ndc"],
    ).filter(col("affected_packages") > 1)


def manufacturer_risk_analysis(enriched: DataFrame) -> DataFrame:
    """Count each company's affected packages and products in any status, and its packages currently in shortage."""
    return group_by_text(
        _aggregate_reported_packages(enriched, bool_or(is_current()).alias("current")),
        ["company_name"],
        count("package_ndc").alias("affected_packages"),
        count_distinct("product_ndc").alias("affected_products"),
        count_if(col("current") & isnotnull("package_ndc")).alias(
            "current_shortage_packages"
        ),
    )


def current_manufacturer_risk(enriched: DataFrame) -> DataFrame:
    """Count each company's packages and products currently in shortage. Unmatched notices count only as packages."""
    return group_by_text(
        _aggregate_reported_packages(enriched.filter(is_current())),
        ["company_name"],
        count("package_ndc").alias("current_affected_packages"),
        count_distinct("product_ndc").alias("current_affected_products"),
    )


def _aggregate_reported_packages(enriched: DataFrame, *measures: Column) -> DataFrame:
    """Pre-aggregate by company and package. Multiple distinct counts would expand every notice once per count."""
    notices_with_company = enriched.filter(isnotnull("company_name"))
    return group_by_text(
        notices_with_company,
        ["company_name"],
        *measures,
        exact=["package_ndc", "product_ndc"]
    )


VIEWS = {
    "current_package_shortages": current_package_shortages,
    "multi_package_shortages": multi_package_shortages,
    "manufacturer_risk_analysis": manufacturer_risk_analysis,
    "current_manufacturer_risk": current_manufacturer_risk,
}
