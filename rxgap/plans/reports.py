"""Jobs that write analyses and dashboard panels. Each job computes its results from a single enriched snapshot."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, zeroifnull

from rxgap.analytics import analyses, dashboard, exploration, sketches
from rxgap.analytics.dashboard import Filters, unpivot_panel
from rxgap.operators.reshape import union_with_label
from rxgap.plans.publish import ENRICHED
from rxgap.sources.scratch import materialize
from rxgap.sources.warehouse import Release, Warehouse

# Maps each analysis to the column summed for its control total.
CONTROL_COLUMNS = {
    "top_manufacturers": "current_affected_packages",
    "brand_vs_generic": "shortage_count",
    "top_multi_package": "affected_packages",
    "product_type_duration": "current_shortages",
    "package_type_distribution": "shortage_count",
    "route_distribution": "shortage_count",
    "match_rate": "count",
    "marketing_category_impact": "shortage_count",
    "longest_current_shortages": "days_active",
    "portfolio_risk": "total_ndc_portfolio",
}

DETAIL_DOWNLOAD = "detailed_shortages_csv"


def analysis_report(warehouse: Warehouse, as_of: date | None = None) -> DataFrame:
    """Write the ten standard analyses as tables and return the row count and control total of each."""
    with warehouse.release() as release:
        return store_analyses(release, as_of)


def store_analyses(release: Release, as_of: date | None) -> DataFrame:
    """Write the standard analyses to an open release and return their row counts and control totals."""
    results = analyses.standard_analyses(
        release.read(ENRICHED), release.read("products"), as_of
    )
    summaries = {
        name: df.agg(
            count("*").alias("row_count"),
            zeroifnull(F.sum(CONTROL_COLUMNS[name])).alias("total"),
        )
        for name, df in release.replace_all(results).items()
    }
    return union_with_label(summaries, "analysis")


def filter_dashboard(
    warehouse: Warehouse, filters: Filters, as_of: date | None = None
) -> DataFrame:
    """Write the filterable dashboard's panels and filter options, and return the panels in long format.

    The filters apply to the brand and package panels only.
    """
    with warehouse.release() as release:
        enriched = release.read(ENRICHED)
        panels = {
            "kpi": dashboard.kpi_summary(enriched).drop("products"),
            "manufacturers": analyses.top_manufacturers(enriched, 25),
            "brand": dashboard.filtered_brand_duration(enriched, filters, as_of),
            "packages": dashboard.filtered_package_types(enriched, filters),
        }
        stored_panels, _ = release.together(
            partial(_write_panels, release, "filter_dashboard", panels),
            lambda: release.replace("filter_choices", dashboard.facet_values(enriched)),
        )
    return stored_panels


def overview_dashboard(
    warehouse: Warehouse, as_of: date | None = None, detail_rows: int = 50
) -> DataFrame:
    """Write the overview dashboard's panels and CSV download, and return the panels in long format."""
    with warehouse.release() as release:
        enriched = release.read(ENRICHED)
        panels = {
            "overview": dashboard.shortage_overview(enriched),
            "manufacturers": analyses.top_manufacturers(enriched, 15),
            "brand": dashboard.brand_share(enriched),
            "routes": dashboard.route_counts(enriched),
            "product_types": dashboard.product_type_counts(enriched),
        }
        details = dashboard.detailed_shortages(enriched, as_of, detail_rows)
        stored_panels, _ = release.together(
            partial(_write_panels, release, "overview_dashboard", panels),
            partial(release.replace, DETAIL_DOWNLOAD, details, format="csv"),
        )
    return stored_panels


def export_details(
    warehouse: Warehouse, enriched: DataFrame, as_of: date | None = None, n: int = 50
) -> DataFrame:
    """Export the dashboard's detail table as CSV, oldest first, and return its rows."""
    details = materialize(dashboard.detailed_shortages(enriched, as_of, n))
    with warehouse.release() as release:
        release.replace(DETAIL_DOWNLOAD, details, format="csv")
    return details


def export_exploration(
    warehouse: Warehouse, product_records: DataFrame, shortage_records: DataFrame
) -> DataFrame:
    """Write the flattened raw export as five CSV tables and return the exploration table."""
    exploration_df = materialize(
        exploration.exploration_table(product_records, shortage_records)
    )
    flattened_tables = {
        "exploration_products": exploration.flatten_products(product_records),
        "exploration_packaging": exploration.flatten_packaging(product_records),
        "exploration_notices": exploration.flatten_notices(shortage_records),
        "exploration_contacts": exploration.extract_contacts(shortage_records),
        "exploration_table": exploration_df,
    }
    with warehouse.release() as release:
        release.replace_all(flattened_tables, format="csv")
    return exploration_df


def summarize_periods(warehouse: Warehouse, notices: DataFrame) -> DataFrame:
    """Write monthly sketches and use them to estimate distinct package counts by month, by year and overall."""
    with warehouse.release() as release:
        monthly_sketches = release.replace(
            "monthly_package_sketches", sketches.monthly_package_sketches(notices)
        )
    return sketches.approx_packages_by_period(monthly_sketches)


def _write_panels(
    release: Release, table: str, panels: dict[str, DataFrame]
) -> DataFrame:
    return release.replace(
        table,
        union_with_label(
            {name: unpivot_panel(panel) for name, panel in panels.items()}, "panel"
        ),
    )
