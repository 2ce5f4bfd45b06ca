"""Tests for the outputs and error handling of the report, dashboard and monitoring jobs."""

import csv
from pathlib import Path

import pytest
from pyspark.sql.functions import col, raise_error

from rxgap.analytics import dashboard
from rxgap.analytics.dashboard import Filters
from rxgap.plans import health, publish, reports
from rxgap.plans.monitoring import (
    MONITORING_RESULTS,
    MAX_REPORT_ROWS,
    Check,
    run_monitoring,
    standard_checks,
)
from rxgap.queries import (
    analyses_sql,
    dashboards_sql,
    exploration,
    exploration_sql,
    monitoring_sql,
)
from rxgap.queries.common import AS_OF, build_enriched_warehouse
from tests.helpers import assert_same_rows, make_df, collect_rows, run_sql


@pytest.fixture(scope="module")
def published(spark, awkward_dir, tmp_path_factory):
    return build_enriched_warehouse(
        spark, awkward_dir, str(tmp_path_factory.mktemp("published")), "contacts"
    )


def to_local_path(location: str) -> Path:
    return Path(location.removeprefix("file:"))


def read_csv_rows(warehouse, table_name: str) -> list[list[str]]:
    """Return a CSV table's header and data rows, read without Spark as an external consumer would."""
    rows = []
    for path in sorted(
        to_local_path(warehouse.snapshot().tables[table_name].folders[0]).glob("*.csv")
    ):
        with path.open(newline="") as csv_file:
            rows += list(csv.reader(csv_file))[1 if rows else 0 :]
    return rows


def to_csv_rows(table) -> list[list[str]]:
    return [
        table.column_names,
        *(
            ["" if value is None else str(value) for value in row]
            for row in collect_rows(table)
        ),
    ]


def test_stored_analyses_match_standalone_queries(published, awkward_dir):
    reports.analysis_report(published, AS_OF)
    for name in reports.CONTROL_COLUMNS:
        assert_same_rows(
            published.read(name),
            run_sql(awkward_dir, getattr(analyses_sql, name.upper())),
        )


def test_filters_affect_only_last_two_panels(published, awkward_dir):
    panels_df = reports.filter_dashboard(published, Filters(company="Nobody"), AS_OF)
    unfiltered_panels_sql = f"FROM ({dashboards_sql.FILTER_DASHBOARD}) WHERE panel IN ('kpi', 'manufacturers')"
    assert_same_rows(panels_df, run_sql(awkward_dir, unfiltered_panels_sql))
    choices_df = published.read("filter_choices").drop("notices")
    assert_same_rows(choices_df, run_sql(awkward_dir, dashboards_sql.FACET_VALUES))


def test_disabled_filters_return_all_rows(published):
    enriched_df = published.read(publish.ENRICHED)
    assert_same_rows(
        dashboard.apply_filters(enriched_df, Filters(only_current=False)), enriched_df
    )
    padded_df = dashboard.apply_filters(
        enriched_df, Filters(only_current=False, dosage_form=" PADDED ")
    )
    assert_same_rows(
        padded_df, enriched_df.filter(col("shortage_dosage_form") == " padded ")
    )


def test_drill_down_on_stored_table_matches_reference_sql(published, awkward_dir):
    actual_df = dashboard.drill_down(
        published.read(publish.ENRICHED), "company_name", "zörvalith pharma, inc."
    )
    expected_sql = f"SELECT * EXCLUDE (drill_by) FROM ({dashboards_sql.DRILL_DOWN}) WHERE drill_by = 'company_name'"
    assert_same_rows(actual_df, run_sql(awkward_dir, expected_sql))


def test_dashboard_rejects_invalid_arguments(published):
    enriched_df = published.read(publish.ENRICHED)
    with pytest.raises(ValueError, match="cannot drill down"):
        dashboard.drill_down(enriched_df, "status", "Current")
    with pytest.raises(ValueError, match="from 50 to 1000"):
        dashboard.drill_down(enriched_df, "package_ndc", "1", n=1001)
    with pytest.raises(ValueError, match="from 10 to 100"):
        dashboard.detailed_shortages(enriched_df, n=9)


def test_detail_download_lists_oldest_shortages_first(published, awkward_dir):
    expected = to_csv_rows(run_sql(awkward_dir, dashboards_sql.DETAILED_SHORTAGES))
    reports.overview_dashboard(published, AS_OF)
    assert read_csv_rows(published, reports.DETAIL_DOWNLOAD) == expected
    reports.export_details(published, published.read(publish.ENRICHED), AS_OF, n=10)
    assert read_csv_rows(published, reports.DETAIL_DOWNLOAD) == expected[:11]


def test_exploration_saves_five_csv_tables(spark, awkward_dir, warehouse):
    exploration.exploration_tables(
        spark, awkward_dir, output_dir=warehouse.root.location
    )
    saved_tables = warehouse.snapshot().tables
    column_counts = {
        name.removeprefix("exploration_"): len(read_csv_rows(warehouse, name)[0])
        for name in saved_tables
    }
    assert column_counts == {
        "products": 15,
        "packaging": 5,
        "notices": 15,
        "contacts": 2,
        "table": 19,
    }
    expected = to_csv_rows(run_sql(awkward_dir, exploration_sql.EXPLORATION_TABLES))
    assert sorted(read_csv_rows(warehouse, "exploration_table")) == sorted(expected)


def test_check_errors_are_recorded_without_affecting_other_checks(
    published, awkward_dir
):
    failing_checks = [
        Check(
            "extra", "lost_table", lambda release: release.read("lost"), lambda df: df
        ),
        Check(
            "extra",
            "failing_task",
            lambda release: release.read("contacts").select(
                raise_error("no").cast("int")
            ),
            lambda df: df,
        ),
    ]
    report = run_monitoring(published, [*standard_checks(AS_OF), *failing_checks])

    expected_errors = [
        ("extra", check.name, "error", None, "FAIL") for check in failing_checks
    ]
    assert_same_rows(
        report.results,
        collect_rows(run_sql(awkward_dir, monitoring_sql.MONITORING_REPORT))
        + expected_errors,
    )
    assert not report.passed

    markdown = to_local_path(report.page).read_text()
    assert (
        markdown.index("## Summary") < markdown.index("## Schema")
        and "LookupError" in markdown
    )
    assert (
        max(section.count("\n|") for section in markdown.split("###"))
        == MAX_REPORT_ROWS + 2
    )

    assert run_monitoring(published, standard_checks(AS_OF)[:1]).passed
    assert published.read(MONITORING_RESULTS).select("run_at").distinct().count() == 2


def test_missing_and_empty_objects_are_reported(spark, warehouse, tmp_path):
    publish.copy_tables(
        warehouse,
        {
            "products": make_df(spark, "products"),
            "contacts": make_df(spark, "contacts"),
        },
    )
    with warehouse.release() as release:
        release.replace("packages", make_df(spark, "packages", {"package_ndc": "1"}))
        release.tables["packages"].folders[0] = str(tmp_path / "lost")

    actual = {
        row[0]: row[1:4]
        for row in collect_rows(health.health_checks(warehouse.snapshot()))
    }
    expected_existing = {
        "products": ("exists", 0, "FAIL"),
        "contacts": ("exists", 0, "PASS"),
    }
    assert (
        actual
        == dict.fromkeys(publish.OBJECTS, ("missing", None, "FAIL")) | expected_existing
    )
