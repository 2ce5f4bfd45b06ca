"""Panel queries for the filterable dashboard and the overview dashboard."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_distinct,
    count_if,
    desc,
    explode,
    isnotnull,
    isnull,
    lit,
    when,
)

from rxgap.analytics.analyses import days_active, route_distribution
from rxgap.functions.classify import (
    BRANDED,
    DASHBOARD_PACKAGE_TYPES,
    GENERIC,
    classify_brand,
    is_branded,
    is_current,
)
from rxgap.functions.ratios import rounded_mean, safe_percent
from rxgap.functions.text import fold, same_text
from rxgap.operators.grouping import count_distinct_text, group_by_text, top_k
from rxgap.operators.joins import lookup_join
from rxgap.operators.ordered_groups import SkewAwareWindow
from rxgap.operators.profile import value_counts
from rxgap.operators.reshape import explode_labelled_rows
from rxgap.sources.scratch import materialize
from rxgap.transforms.enrich import ENRICHED_ORDER, is_matched

# Sentinel value that disables a filter.
ALL = "All"

FILTER_COLUMNS = (
    "company_name",
    "route",
    "shortage_dosage_form",
    "therapeutic_category",
)
DRILL_COLUMNS = ("company_name", "ndc_generic_name", "package_ndc")
FACETS = tuple(dict.fromkeys(FILTER_COLUMNS + DRILL_COLUMNS))

# Allowed row limits for the two detail tables.
DRILL_DOWN_ROWS = range(50, 1001)
DETAIL_ROWS = range(10, 101)


@dataclass(frozen=True)
class Filters:
    """Dashboard filter selections. ``route`` and ``category`` are full serialized lists, like ``['ORAL']``."""

    only_current: bool = True
    company: str = ALL
    route: str = ALL
    dosage_form: str = ALL
    category: str = ALL


def apply_filters(enriched: DataFrame, filters: Filters) -> DataFrame:
    """Return the notices that match all active filters, ignoring case and accents."""
    filtered = enriched.filter(is_current()) if filters.only_current else enriched
    selected_values = (
        filters.company,
        filters.route,
        filters.dosage_form,
        filters.category,
    )
    for column, value in zip(FILTER_COLUMNS, selected_values, strict=True):
        if value != ALL:
            filtered = filtered.filter(same_text(column, value))
    return filtered


def facet_values(enriched: DataFrame, facets: Sequence[str] = FACETS) -> DataFrame:
    """List the options for each filter and drill-down, with their notice counts and alphabetical positions."""
    exact_code = when(col("field") == "package_ndc", col("value"))
    raw_counts = (
        value_counts(enriched, facets)
        .withColumn("code", exact_code)
        .withColumnRenamed("field", "facet")
    )
    values = group_by_text(
        raw_counts,
        ["value"],
        F.sum("row_count").alias("notices"),
        exact=["facet", "code"],
    )
    values = materialize(
        values.select("facet", "value", "notices", fold("value").alias("sort_key"))
    )
    facet_window = SkewAwareWindow(values, ["facet"], ["sort_key", "value"])
    return facet_window.scan(values, position=facet_window.position()).drop("sort_key")


def kpi_summary(enriched: DataFrame) -> DataFrame:
    """Compute the dashboard KPIs across all statuses."""
    return enriched.agg(
        F.count("*").alias("total"),
        count_if(is_current()).alias("current"),
        count_distinct_text("company_name").alias("manufacturers"),
        count_distinct("package_ndc").alias("packages"),
        count_distinct("product_ndc").alias("products"),
    )


def shortage_overview(enriched: DataFrame) -> DataFrame:
    """Return the KPIs with the column names used by the overview dashboard."""
    return kpi_summary(enriched).select(
        col("total").alias("total_shortages"),
        col("manufacturers").alias("affected_manufacturers"),
        col("products").alias("affected_products"),
        col("current").alias("current_shortages"),
    )


def filtered_brand_duration(
    enriched: DataFrame, filters: Filters, as_of: date | None = None
) -> DataFrame:
    """Compute the count and mean age of the filtered notices by drug type, excluding undated notices."""
    return (
        apply_filters(enriched, filters)
        .withColumn("days_active", days_active(as_of))
        .groupBy(classify_brand(branded_label="Branded").alias("drug_type"))
        .agg(
            F.count("days_active").alias("shortage_count"),
            rounded_mean("days_active", 1).alias("avg_days_active"),
        )
        .filter(col("shortage_count") > 0)
    )


def filtered_package_types(enriched: DataFrame, filters: Filters) -> DataFrame:
    """Count the filtered notices by dashboard package type."""
    return (
        apply_filters(enriched, filters)
        .filter(isnotnull("package_description"))
        .groupBy(
            DASHBOARD_PACKAGE_TYPES.classify("package_description").alias(
                "package_type"
            )
        )
        .agg(F.count("*").alias("shortage_count"))
        .orderBy(desc("shortage_count"), "package_type")
    )


def drill_down(enriched: DataFrame, by: str, value: str, n: int = 200) -> DataFrame:
    """Return the ``n`` most recently updated notices for one company, drug or package, regardless of status."""
    if by not in DRILL_COLUMNS:
        raise ValueError(f"cannot drill down by {by!r}; choose one of {DRILL_COLUMNS}")
    _validate_row_limit(n, DRILL_DOWN_ROWS)
    condition = col(by) == value if by == "package_ndc" else same_text(by, value)
    return top_k(enriched.filter(condition), n, "update_date_dt", ENRICHED_ORDER)


def brand_share(enriched: DataFrame) -> DataFrame:
    """Compute the branded and generic shares of current shortages. Both rows are returned even if a count is zero."""
    counts = {BRANDED: count_if(is_branded()), GENERIC: count_if(~is_branded())}
    rows = {
        drug_type: {
            "shortage_count": count,
            "percentage": coalesce(safe_percent(count, F.count("*"), 1), lit(0.0)),
        }
        for drug_type, count in counts.items()
    }
    return enriched.filter(is_current()).agg(explode_labelled_rows("drug_type", rows))


def route_counts(enriched: DataFrame, n: int = 10) -> DataFrame:
    """Return the ``n`` routes with the most current shortages."""
    routes = route_distribution(enriched).drop("products_affected")
    return top_k(routes, n, "shortage_count", ["administration_route"])


def product_type_counts(enriched: DataFrame) -> DataFrame:
    """Count current shortages and distinct companies by product type, including undated notices."""
    current = enriched.filter(is_current() & isnotnull("product_type"))
    return group_by_text(
        current.groupBy("product_type", "company_name").count(),
        ["product_type"],
        F.sum("count").alias("shortage_count"),
        count_distinct_text("company_name").alias("manufacturers"),
    ).orderBy(desc("shortage_count"), "product_type")


def detailed_shortages(
    enriched: DataFrame, as_of: date | None = None, n: int = 50
) -> DataFrame:
    """Return the ``n`` oldest current matched shortages, with undated notices sorted last."""
    _validate_row_limit(n, DETAIL_ROWS)
    current = enriched.filter(is_current() & is_matched()).withColumn(
        "days_active", days_active(as_of)
    )
    return top_k(current, n, "days_active", ENRICHED_ORDER).select(
        col("company_name").alias("manufacturer"),
        col("shortage_generic_name").alias("drug_name"),
        "brand_name",
        col("shortage_dosage_form").alias("dosage_form"),
        "package_description",
        "product_type",
        "days_active",
    )


def filter_totals(enriched: DataFrame) -> DataFrame:
    """Compute counts for every company, route and category combination that matches a notice. Null means All."""
    keys = {
        name: f"{name}_key"
        for name in ("company_name", "route", "therapeutic_category")
    }
    base_counts = materialize(
        enriched.groupBy(*keys, "package_ndc")
        .agg(
            F.count("*").alias("shortage_count"),
            count_if(is_current()).alias("current_count"),
        )
        .withColumns({key: fold(name) for name, key in keys.items()})
    )
    company, route, category = keys.values()
    sums = [F.sum(name).alias(name) for name in ("shortage_count", "current_count")]
    # Each package has one route, so per-route distinct package counts can be summed for the All level.
    per_route = _expand_with_all_level(
        _expand_with_all_level(base_counts, company), category
    ).groupBy(*keys.values())
    per_route = per_route.agg(*sums, count_distinct("package_ndc").alias("packages"))
    totals = (
        _expand_with_all_level(per_route, route)
        .groupBy(*keys.values())
        .agg(*sums, F.sum("packages").alias("packages"))
    )
    for name, key in keys.items():
        labels = base_counts.groupBy(key).agg(F.min(name).alias(name))
        totals = lookup_join(totals, labels, key)
    return totals.select(*keys, "shortage_count", "current_count", "packages")


def unpivot_panel(panel: DataFrame) -> DataFrame:
    """Unpivot a panel to long format, with one (``label``, ``measure``, ``value``) row per numeric value.

    The label is the panel's only string column, or ``all`` if it has none.
    """
    label = next(
        (col(name) for name, dtype in panel.dtypes if dtype == "string"), lit("all")
    )
    measures = (
        col(name).cast("double") for name, dtype in panel.dtypes if dtype != "string"
    )
    return panel.select(label.alias("label"), *measures).unpivot(
        "label", None, "measure", "value"
    )


def _expand_with_all_level(df: DataFrame, key: str) -> DataFrame:
    """Emit each row once with its own ``key``, if non-null, and once with a null ``key`` for the All level."""
    levels = when(isnull(key), array(key)).otherwise(array(key, lit(None)))
    return df.withColumn(key, explode(levels))


def _validate_row_limit(n: int, allowed: range) -> None:
    if n not in allowed:
        raise ValueError(
            f"the row limit must be from {allowed[0]} to {allowed[-1]}, not {n}"
        )
