"""Ingestion of downloaded archives. Corrupt archives are reported without blocking the others."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from rxgap.schemas import PRODUCT_DATASET, SHORTAGE_DATASET
from rxgap.sources import archives
from rxgap.sources.files import Folder
from rxgap.sources.scratch import materialize
from rxgap.sources.unzip import UnreadableArchive
from rxgap.sources.warehouse import Release, Snapshot, Warehouse

logger = logging.getLogger(__name__)

UNREADABLE_ARCHIVES = "unreadable_archives"
ARCHIVE_REPORT = "archive_report"

# Maps each dataset to its target table and the function that selects its records from the archive entries.
RECORD_TABLES: dict[str, tuple[str, Callable[[DataFrame], DataFrame]]] = {
    PRODUCT_DATASET: ("product_records", archives.product_records),
    SHORTAGE_DATASET: ("shortage_records", archives.shortage_records),
}


def unpack_exports(warehouse: Warehouse, export_files: DataFrame) -> DataFrame:
    """Extract each readable document unchanged to ``documents_folder`` and return a report of all archives."""
    with warehouse.release() as release:
        folder = Folder(warehouse.spark, release.new_folder("documents"))
        for dataset in RECORD_TABLES:
            folder.make_folder(dataset)
        report = release.replace(
            ARCHIVE_REPORT, archives.extract_documents(export_files, folder.location)
        )
        release.attachments["documents"] = folder.location
    _warn_unreadable_archives(report.filter(~col("readable")).count(), ARCHIVE_REPORT)
    return report


def documents_folder(snapshot: Snapshot, dataset: str) -> str:
    """Return the path to a dataset's documents from the latest ``unpack_exports`` run."""
    return f"{snapshot.attachments['documents']}/{dataset}"


def store_records(
    warehouse: Warehouse, export_files: DataFrame, dataset: str
) -> DataFrame:
    """Write and return one dataset's typed records, with their source file and position."""
    table_name, select_records = RECORD_TABLES[dataset]
    with warehouse.release() as release:
        entries = ingest_archive_entries(
            release, export_files.filter(col("dataset") == dataset)
        )
        return release.replace(table_name, select_records(entries))


def ingest_archive_entries(release: Release, export_files: DataFrame) -> DataFrame:
    """Materialize the parsed archive entries for downstream steps and record unreadable archives in the release."""
    entries = materialize(archives.read_archives(export_files), partition_by="dataset")
    release.replace(UNREADABLE_ARCHIVES, archives.get_unreadable_archives(entries))
    _warn_unreadable_archives(
        release.tables[UNREADABLE_ARCHIVES].rows_written, UNREADABLE_ARCHIVES
    )
    return entries


def require_both_datasets(release: Release, export_files: DataFrame) -> None:
    """Raise unless products and shortages each have a readable archive. Call after ``ingest_archive_entries``."""
    total, unreadable = (
        dict(
            files.filter(col("dataset").isin(*RECORD_TABLES))
            .groupBy("dataset")
            .count()
            .collect()
        )
        for files in (export_files, release.read(UNREADABLE_ARCHIVES))
    )
    if missing_datasets := [
        dataset
        for dataset in RECORD_TABLES
        if total.get(dataset) == unreadable.get(dataset)
    ]:
        raise UnreadableArchive(
            f"no readable archive of the dataset {' or '.join(missing_datasets)}"
        )


def _warn_unreadable_archives(count: int, table_name: str) -> None:
    if count:
        logger.warning(
            "%d archives are unreadable; the table %s says which and why",
            count,
            table_name,
        )
