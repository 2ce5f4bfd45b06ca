"""The nine objects that a refresh publishes: four base tables, the enriched table and its four views."""

from collections.abc import Iterable, Mapping
from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import collate, count, count_if

from rxgap.analytics.views import VIEWS
from rxgap.plans.run_log import RunLog
from rxgap.schemas import BASE_TABLES
from rxgap.session import run_actions_concurrently
from rxgap.sources.tables import table_path
from rxgap.sources.warehouse import Release, Snapshot, Warehouse
from rxgap.transforms.enrich import enrich_shortages, is_matched

ENRICHED = "enriched"
TABLES = (*BASE_TABLES, ENRICHED)
OBJECTS = (*TABLES, *VIEWS)


class RowCountMismatchError(RuntimeError):
    """Raised when a table's row count differs from the number of rows written to it."""


def read_table_or_view(snapshot: Snapshot, name: str) -> DataFrame:
    """Read a published table or view, raising ``LookupError`` if it does not exist."""
    return (
        VIEWS[name](snapshot.read(ENRICHED))
        if name in snapshot.views
        else snapshot.read(name)
    )


def count_objects(snapshot: Snapshot, names: Iterable[str] = OBJECTS) -> dict[str, int]:
    """Read each table or view and return its row count."""

    def count_rows(name: str) -> int:
        return read_table_or_view(snapshot, name).count()

    return run_actions_concurrently(
        snapshot.spark, {name: partial(count_rows, name) for name in names}
    )


def verify_row_counts(snapshot: Snapshot, names: Iterable[str]) -> dict[str, int]:
    """Return the row counts of newly replaced tables, raising if any differs from the number of rows written."""
    counts = count_objects(snapshot, names)
    for name, actual_count in counts.items():
        if actual_count != snapshot.tables[name].rows_written:
            raise RowCountMismatchError(
                f"{name} holds {actual_count} rows, not {snapshot.tables[name].rows_written}"
            )
    return counts


def register_views(
    snapshot: Snapshot, names: Iterable[str] | None = None, collation: str | None = None
) -> None:
    """Register a snapshot's tables and views, or only those in ``names``, as temporary views.

    String comparisons are exact unless a ``collation`` is given: ``UTF8_LCASE`` is case-insensitive,
    including in ``LIKE``, and ``UNICODE_CI_AI`` is case- and accent-insensitive.
    """
    for name in [*snapshot.tables, *snapshot.views] if names is None else names:
        df = read_table_or_view(snapshot, name)
        if collation:
            string_columns = [
                column for column, dtype in df.dtypes if dtype == "string"
            ]
            df = df.withColumns(
                {column: collate(column, collation) for column in string_columns}
            )
        df.createOrReplaceTempView(name)


def run_query(
    snapshot: Snapshot,
    sql: str,
    parameters: Mapping[str, object] | None = None,
    collation: str | None = None,
) -> DataFrame:
    """Run SQL against a snapshot. ``:name`` markers are bound to ``parameters``, never interpolated."""
    register_views(snapshot, collation=collation)
    return snapshot.spark.sql(sql, args=dict(parameters or {}))


def write_enriched(release: Release) -> dict[str, int]:
    """Rebuild the enriched table and its views from a release's base tables, and return the match counts."""
    enriched = enrich_shortages(
        *map(release.read, ("shortages", "packages", "products"))
    )
    observation = Observation()
    metrics = {
        "total": count("*"),
        "matched": count_if(is_matched()),
        "unmatched": count_if(~is_matched()),
    }
    release.replace(
        ENRICHED,
        enriched.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        ),
    )
    release.views = list(VIEWS)
    return observation.get


def publish_enriched(warehouse: Warehouse) -> Snapshot:
    """Replace the enriched table and its four views, and register them with the session."""
    with RunLog(warehouse, "enrich").step(
        "transform"
    ) as details, warehouse.release() as release:
        details.update(write_enriched(release))
    register_views(release, [ENRICHED, *VIEWS])
    return release


def register_external_tables(
    warehouse: Warehouse, data_dir: str, names: Iterable[str] = BASE_TABLES
) -> None:
    """Publish externally loaded base tables in place, without copying their files."""
    with warehouse.release() as release:
        register_actions = {
            name: partial(release.adopt, name, table_path(data_dir, name))
            for name in names
        }
        run_actions_concurrently(warehouse.spark, register_actions)


def copy_tables(warehouse: Warehouse, tables: Mapping[str, DataFrame]) -> None:
    """Publish copies of base tables using their declared schemas."""
    with warehouse.release() as release:
        release.replace_all(tables, BASE_TABLES)
