"""The ten standard analyses of the enriched table. Ages are measured at ``as_of``, which defaults to today."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    desc,
    isnotnull,
    lit,
    when,
    zeroifnull,
)

from rxgap.analytics.views import current_manufacturer_risk, multi_package_shortages
from rxgap.functions.classify import (
    PACKAGE_TYPES,
    ROUTES,
    KeywordClassifier,
    classify_brand,
    is_current,
)
from rxgap.functions.dates import age_in_days
from rxgap.functions.ratios import rounded_mean, rounded_ratio, safe_percent
from rxgap.functions.text import fold
from rxgap.operators.grouping import count_distinct_text, group_by_text, top_k
from rxgap.operators.joins import lookup_join
from rxgap.operators.reshape import explode_labelled_rows
from rxgap.transforms.enrich import ENRICHED_ORDER, is_matched

# Minimum number of products for a company's shortage rate to be meaningful.
MIN_PORTFOLIO = 5


def days_active(as_of: date | None) -> Column:
    """Return the age of an enriched notice in days, or null if its posting date is missing or invalid."""
    return age_in_days("initial_posting_date_dt", as_of)


def filter_dated_current_notices(enriched: DataFrame, as_of: date | None) -> DataFrame:
    """Filter to current notices with a posting date and add ``days_active``."""
    current = enriched.filter(is_current()).withColumn(
        "days_active", days_active(as_of)
    )
    return current.filter(isnotnull("days_active"))


def top_manufacturers(enriched: DataFrame, n: int = 10) -> DataFrame:
    """Return the ``n`` companies with the most packages currently in shortage."""
    return top_k(
        current_manufacturer_risk(enriched),
        n,
        "current_affected_packages",
        ["company_name"],
    )


def brand_vs_generic(enriched: DataFrame, as_of: date | None = None) -> DataFrame:
    """Compute the count and mean age of current shortages for branded and generic drugs."""
    return (
        filter_dated_current_notices(enriched, as_of)
        .groupBy(classify_brand().alias("drug_type"))
        .agg(
            F.count("*").alias("shortage_count"),
            count_distinct_text("company_name").alias("manufacturers_affected"),
            rounded_mean("days_active", 0).alias("avg_days_in_shortage"),
        )
        .orderBy(desc("shortage_count"), "drug_type")
    )


def top_multi_package(enriched: DataFrame, n: int = 15) -> DataFrame:
    """Return the ``n`` products with the most packages affected by shortages."""
    tie_breakers = ["product_ndc", "generic_name", "manufacturer"]
    ranked = top_k(
        multi_package_shortages(enriched), n, "affected_packages", tie_breakers
    )
    return ranked.select(
        "generic_name", "manufacturer", "affected_packages", "product_ndc"
    )


def product_type_duration(enriched: DataFrame, as_of: date | None = None) -> DataFrame:
    """Summarize current shortage durations by product type (prescription, over-the-counter, etc.)."""
    company_stats = (
        filter_dated_current_notices(enriched, as_of)
        .filter(isnotnull("product_type"))
        .groupBy("product_type", "company_name")
        .agg(
            F.count("*").alias("notices"),
            F.sum("days_active").alias("days"),
            F.max("days_active").alias("longest"),
        )
    )
    return group_by_text(
        company_stats,
        ["product_type"],
        F.sum("notices").alias("current_shortages"),
        count_distinct_text("company_name").alias("manufacturers"),
        rounded_ratio(F.sum("days"), F.sum("notices"), 0).alias("avg_days_active"),
        F.max("longest").alias("longest_active_days"),
    ).orderBy(desc("current_shortages"), "product_type")


def package_type_distribution(
    enriched: DataFrame, classifier: KeywordClassifier = PACKAGE_TYPES
) -> DataFrame:
    """Count current shortages and distinct companies by package type."""
    return (
        enriched.filter(is_current() & isnotnull("package_description"))
        .groupBy(classifier.classify("package_description").alias("package_type"))
        .agg(
            F.count("*").alias("shortage_count"),
            count_distinct_text("company_name").alias("manufacturers"),
        )
        .orderBy(desc("shortage_count"), "package_type")
    )


def route_distribution(
    enriched: DataFrame, classifier: KeywordClassifier = ROUTES
) -> DataFrame:
    """Count current shortages and distinct products by route. A notice with several routes counts once."""
    return (
        enriched.filter(is_current() & isnotnull("route"))
        .groupBy(classifier.classify("route").alias("administration_route"))
        .agg(
            F.count("*").alias("shortage_count"),
            count_distinct("product_ndc").alias("products_affected"),
        )
        .orderBy(desc("shortage_count"), "administration_route")
    )


def match_rate(enriched: DataFrame, weight: str | None = None) -> DataFrame:
    """Count all notices and those with and without a product match, optionally weighted by the ``weight`` column."""

    def count_notices(condition: Column) -> Column:
        return zeroifnull(F.sum(when(condition, col(weight) if weight else 1)))

    total = count_notices(lit(True))
    # The keys are the report's three row labels.
    counts = {
        "Total Shortage Records": total,
        "Matched with NDC Data": count_notices(is_matched()),
        "Unmatched (No NDC Found)": count_notices(~is_matched()),
    }
    rows = {
        metric: {"count": count, "percentage": safe_percent(count, total)}
        for metric, count in counts.items()
    }
    return enriched.agg(explode_labelled_rows("metric", rows))


def marketing_category_impact(enriched: DataFrame) -> DataFrame:
    """Count current shortages, companies and products by marketing category."""
    notice_counts = (
        enriched.filter(is_current() & isnotnull("marketing_category"))
        .groupBy("marketing_category", "company_name", "product_ndc")
        .count()
    )
    return group_by_text(
        notice_counts,
        ["marketing_category"],
        F.sum("count").alias("shortage_count"),
        count_distinct_text("company_name").alias("manufacturers"),
        count_distinct("product_ndc").alias("products"),
    ).orderBy(desc("shortage_count"), "marketing_category")


def longest_current_shortages(
    enriched: DataFrame, as_of: date | None = None, n: int = 50
) -> DataFrame:
    """Return the ``n`` longest-running matched shortages. ``manufacturer`` is the reporting company."""
    matched = filter_dated_current_notices(enriched, as_of).filter(is_matched())
    return top_k(matched, n, "days_active", ENRICHED_ORDER).select(
        col("company_name").alias("manufacturer"),
        col("shortage_generic_name").alias("generic_name"),
        "brand_name",
        col("manufacturer").alias("ndc_labeler"),
        col("shortage_dosage_form").alias("dosage_form"),
        col("route").alias("administration_route"),
        "package_description",
        "product_type",
        col("initial_posting_date").alias("posted_date"),
        "days_active",
    )


def company_portfolios(
    enriched: DataFrame, products: DataFrame, min_portfolio: int = MIN_PORTFOLIO
) -> DataFrame:
    """Count each company's products currently in shortage and all products listed by those products' labelers.

    Each product has one labeler, so both counts are additive across a company's labelers. This avoids joining
    each notice to all of its labeler's products.
    """
    labeler_sizes = products.groupBy(fold("labeler_name").alias("labeler")).agg(
        F.count("*").alias("listed")
    )
    current_notices = enriched.filter(is_current() & isnotnull("company_name"))
    per_labeler = group_by_text(
        current_notices.withColumn("labeler", fold("manufacturer")),
        ["company_name"],
        count_distinct("product_ndc").alias("short"),
        exact=["labeler"],
    )
    return group_by_text(
        lookup_join(per_labeler, labeler_sizes, "labeler"),
        ["company_name"],
        F.sum("short").alias("products_with_shortages"),
        coalesce(F.sum("listed"), lit(0)).alias("total_ndc_portfolio"),
    ).filter(col("total_ndc_portfolio") >= min_portfolio)


def portfolio_risk(
    enriched: DataFrame,
    products: DataFrame,
    min_portfolio: int = MIN_PORTFOLIO,
    n: int = 20,
) -> DataFrame:
    """Return the ``n`` companies with the most products in shortage and the share of each portfolio affected."""
    portfolios = company_portfolios(enriched, products, min_portfolio).withColumn(
        "shortage_rate_percent",
        safe_percent("products_with_shortages", "total_ndc_portfolio"),
    )
    return top_k(portfolios, n, "products_with_shortages", ["company_name"])


def standard_analyses(
    enriched: DataFrame, products: DataFrame, as_of: date | None = None
) -> dict[str, DataFrame]:
    """Return all ten analyses, keyed by name."""
    return {
        "top_manufacturers": top_manufacturers(enriched),
        "brand_vs_generic": brand_vs_generic(enriched, as_of),
        "top_multi_package": top_multi_package(enriched),
        "product_type_duration": product_type_duration(enriched, as_of),
        "package_type_distribution": package_type_distribution(enriched),
        "route_distribution": route_distribution(enriched),
        "match_rate": match_rate(enriched),
        "marketing_category_impact": marketing_category_impact(enriched),
        "longest_current_shortages": longest_current_shortages(enriched, as_of),
        "portfolio_risk": portfolio_risk(enriched, products),
    }
