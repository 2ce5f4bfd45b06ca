"""Append-only streaming ingestion jobs."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from rxgap.functions.dates import parse_date
from rxgap.schemas import NOTICE, SHORTAGE_DATASET
from rxgap.sources import archives
from rxgap.sources.scratch import materialize
from rxgap.sources.warehouse import Release
from rxgap.streaming.job import StreamJob, join_package_details
from rxgap.transforms.enrich import build_catalog_details
from rxgap.transforms.normalize import clean_notices

INGESTED_NOTICES = "ingested_notices"
REJECTED_ARCHIVES = "rejected_archives"
ENRICHED_UPDATES = "enriched_updates"


def first_deliveries(updates: DataFrame) -> DataFrame:
    """Deduplicate by ``update_id``. Every ID stays in the state store, since a watermark would drop late updates."""
    return updates.dropDuplicates(["update_id"])


def ingest_exports() -> StreamJob:
    """Build a job that appends cleaned notices from incoming shortage archives and quarantines unreadable archives."""

    def prepare(export_files: DataFrame) -> DataFrame:
        return archives.read_archives(
            export_files.filter(col("dataset") == SHORTAGE_DATASET)
        )

    def apply(batch: DataFrame, release: Release) -> None:
        entries = materialize(batch)
        notices = clean_notices(
            archives.with_record_no(archives.shortage_records(entries))
        )
        release.together(
            partial(
                release.append,
                INGESTED_NOTICES,
                notices.select("record_no.*", *NOTICE.names),
            ),
            partial(
                release.append,
                REJECTED_ARCHIVES,
                archives.get_unreadable_archives(entries),
            ),
        )

    return StreamJob("ingest_exports", prepare, apply)


def enrich_updates(packages: DataFrame, products: DataFrame) -> StreamJob:
    """Build a job that appends deduplicated updates, enriched with package and product details as of job creation."""
    detail_columns = [
        "product_ndc",
        "package_description",
        "manufacturer",
        "brand_name",
        "product_type",
    ]
    catalog = materialize(
        build_catalog_details(packages, products).select("package_ndc", *detail_columns)
    )

    def apply(updates: DataFrame, release: Release) -> None:
        parsed = updates.withColumn("update_date_dt", parse_date("update_date"))
        projected = parsed.select(
            "update_id",
            "published_at",
            "package_ndc",
            "company_name",
            "status",
            "update_date_dt",
        )
        release.append(
            ENRICHED_UPDATES,
            join_package_details(materialize(projected), catalog, "update_id"),
        )

    return StreamJob("enrich_updates", first_deliveries, apply)
