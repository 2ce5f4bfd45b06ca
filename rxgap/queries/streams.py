"""Queries that backfill each streaming job from historical data and return its final output table.

The history is replayed in several batches, and the job is stopped and resumed between them.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from rxgap.queries.common import AS_OF, get_output_warehouse
from rxgap.sources.tables import read_table, read_tables
from rxgap.sources.warehouse import Snapshot
from rxgap.streaming import intake, metrics, notices
from rxgap.streaming.job import StreamJob
from rxgap.streaming.replay import replay


def stream_export_ingest(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Ingest shortage archives as they arrive, appending each archive's cleaned notices exactly once."""
    warehouse = get_output_warehouse(spark, output_dir)
    replay(
        intake.ingest_exports(),
        read_table(spark, data_dir, "export_files"),
        "fetched_at",
        warehouse,
    )
    return warehouse.read(intake.INGESTED_NOTICES)


def stream_enrich_updates(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate incoming updates and enrich them with package and product details."""
    job = intake.enrich_updates(*read_tables(spark, data_dir, "packages", "products"))
    return _replay_updates(spark, data_dir, output_dir, job).read(
        intake.ENRICHED_UPDATES
    )


def stream_latest_notices(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Maintain a table with the latest revision of each notice."""
    return _replay_updates(spark, data_dir, output_dir, notices.latest_notices()).read(
        notices.LATEST_NOTICES
    )


def stream_manufacturer_risk(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Maintain per-company counts of packages and products in shortage, decrementing them as shortages end."""
    job = metrics.manufacturer_risk(read_table(spark, data_dir, "packages"))
    return _replay_updates(spark, data_dir, output_dir, job).read(
        metrics.LIVE_MANUFACTURER_RISK
    )


def stream_daily_quality(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Track daily join coverage, missing fields and late arrivals for incoming updates."""
    job = metrics.daily_quality(read_table(spark, data_dir, "packages"))
    return _replay_updates(spark, data_dir, output_dir, job).read(metrics.DAILY_QUALITY)


def stream_status_changes(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Emit an alert when an incoming update changes a notice's status, ignoring stale revisions."""
    return _replay_updates(spark, data_dir, output_dir, notices.status_changes()).read(
        notices.STATUS_ALERTS
    )


def stream_overdue_notices(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = AS_OF,
    output_dir: str | None = None
) -> DataFrame:
    """Flag current shortages that went 30 days without any update."""
    return notices.get_overdue_notices(
        _replay_updates(spark, data_dir, output_dir, notices.silence_flags()), as_of
    )


def _replay_updates(
    spark: SparkSession, data_dir: str, output_dir: str | None, job: StreamJob
) -> Snapshot:
    warehouse = get_output_warehouse(spark, output_dir)
    replay(job, read_table(spark, data_dir, "shortage_updates"), "pulled_at", warehouse)
    return warehouse.snapshot()
