"""Post-refresh monitoring checks, written to a results table and a Markdown report."""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import UTC, date, datetime
from functools import partial
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from rxgap.analytics import analyses, quality
from rxgap.analytics.quality import FAIL, PASS
from rxgap.operators.reshape import create_small_df, union_all
from rxgap.plans.health import health_checks, schema_snapshot
from rxgap.plans.publish import ENRICHED
from rxgap.plans.reports import store_analyses
from rxgap.plans.run_log import describe_error
from rxgap.session import run_actions_concurrently
from rxgap.sources.files import Folder
from rxgap.sources.warehouse import Release, Warehouse

logger = logging.getLogger(__name__)

MONITORING_RESULTS = "monitoring_results"
_REPORT_FILE_NAME = "monitoring.md"

# Row limit per check in the Markdown report. The stored tables are not truncated.
MAX_REPORT_ROWS = 25


@dataclass(frozen=True)
class Check:
    """A monitoring check: ``run`` returns a DataFrame, which ``figures`` reduces to metric and value columns.

    ``figures`` may also include a ``result`` column. Without one, the check passes unless it raises.
    """

    section: str
    name: str
    run: Callable[[Release], DataFrame]
    figures: Callable[[DataFrame], DataFrame]


class MonitoringReport(NamedTuple):
    """The result rows, overall pass/fail status and Markdown report path of a monitoring run."""

    results: DataFrame
    passed: bool
    page: str


def standard_checks(as_of: date | None = None) -> list[Check]:
    """Return the standard checks in report order, starting with the summary."""

    def on_enriched(
        analysis: Callable[..., DataFrame], *args: object
    ) -> Callable[[Release], DataFrame]:
        return lambda release: analysis(release.read(ENRICHED), *args)

    def select_columns(*names: str) -> Callable[[DataFrame], DataFrame]:
        return lambda df: df.select(*names)

    return [
        Check(
            "summary",
            "top_manufacturers",
            on_enriched(analyses.top_manufacturers, 15),
            select_columns("company_name", "current_affected_packages"),
        ),
        Check(
            "summary",
            "package_type_distribution",
            on_enriched(analyses.package_type_distribution),
            select_columns("package_type", "shortage_count"),
        ),
        Check(
            "schema",
            "schema_snapshot",
            schema_snapshot,
            lambda df: df.groupBy("table_name").count(),
        ),
        Check(
            "health",
            "health_checks",
            health_checks,
            select_columns("object_name", "row_count", "result"),
        ),
        Check(
            "quality",
            "data_quality_checks",
            on_enriched(quality.data_quality_checks),
            select_columns("metric", "value"),
        ),
        Check(
            "quality",
            "status_summary",
            on_enriched(quality.status_summary),
            select_columns("status", "row_count"),
        ),
        Check(
            "quality",
            "unmatched_sample",
            on_enriched(quality.unmatched_sample),
            lambda df: df.agg(lit("rows"), count("*")),
        ),
        Check(
            "analysis",
            "analysis_report",
            partial(store_analyses, as_of=as_of),
            select_columns("analysis", "row_count"),
        ),
    ]


def run_monitoring(warehouse: Warehouse, checks: Sequence[Check]) -> MonitoringReport:
    """Run the checks concurrently. A check that raises is recorded as failed without stopping the others.

    The results are appended to ``monitoring_results`` with the run's UTC timestamp.
    """
    run_at = datetime.now(UTC)
    with warehouse.release() as release:
        outcomes = run_actions_concurrently(
            warehouse.spark,
            {check.name: partial(_run_check, check, release) for check in checks},
        )
        results = union_all(outcome.results for outcome in outcomes.values())
        stored_results = release.append(
            MONITORING_RESULTS,
            results.withColumn("run_at", lit(run_at)).hint("rebalance"),
        )
        passed = stored_results.filter(col("result") == FAIL).isEmpty()
        folder = Folder(warehouse.spark, release.new_folder("reports"))
        status_line = (
            f"Run at {run_at:%Y-%m-%d %H:%M:%S} UTC: {PASS if passed else FAIL}"
        )
        folder.write_text(
            _REPORT_FILE_NAME,
            _page(
                status_line,
                checks,
                {name: outcome.text for name, outcome in outcomes.items()},
            ),
        )
        release.attachments["reports"] = folder.location
    if not passed:
        logger.warning("some checks failed; see %s", folder.path(_REPORT_FILE_NAME))
    return MonitoringReport(
        stored_results.drop("run_at"), passed, folder.path(_REPORT_FILE_NAME)
    )


class _CheckResult(NamedTuple):
    results: DataFrame
    text: str


def _run_check(check: Check, release: Release) -> _CheckResult:
    """Run a check and write its output, forcing evaluation so that any error surfaces within this call."""
    try:
        check_df = release.replace(f"check_{check.name}", check.run(release))
        metrics, markdown = check.figures(check_df), _render_markdown_table(check_df)
    except Exception as error:
        metrics = create_small_df(
            release.spark,
            [("error", None, FAIL)],
            "metric string, value double, result string",
        )
        markdown = f"{FAIL}: {describe_error(error)}"
    metric_column, value_column = metrics.columns[:2]
    results = metrics.select(
        lit(check.section).alias("section"),
        lit(check.name).alias("check_name"),
        metrics[metric_column].alias("metric"),
        metrics[value_column].cast("double").alias("value"),
        col("result") if "result" in metrics.columns else lit(PASS).alias("result"),
    )
    return _CheckResult(results, markdown)


def _page(
    status_line: str, checks: Sequence[Check], markdown_by_check: Mapping[str, str]
) -> str:
    blocks = ["# Monitoring report", status_line]
    for section, section_checks in groupby(checks, key=lambda check: check.section):
        blocks.append(f"## {section.capitalize()}")
        blocks += [
            f"### {check.name}\n\n{markdown_by_check[check.name]}"
            for check in section_checks
        ]
    return "\n\n".join(blocks) + "\n"


def _render_markdown_table(df: DataFrame) -> str:
    def format_row(cells: Sequence[object]) -> str:
        escaped_cells = (
            "" if cell is None else " ".join(str(cell).split()).replace("|", "\\|")
            for cell in cells
        )
        return f"| {' | '.join(escaped_cells)} |"

    rows = df.take(MAX_REPORT_ROWS + 1)
    lines = [
        format_row(df.columns),
        format_row(["---"] * len(df.columns)),
        *map(format_row, rows[:MAX_REPORT_ROWS]),
    ]
    if len(rows) > MAX_REPORT_ROWS:
        lines.append(f"\nThe first {MAX_REPORT_ROWS} rows are shown.")
    return "\n".join(lines)
