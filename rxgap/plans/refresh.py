"""Full refresh: rebuild the four base tables, the enriched table and its views from an export.

All tables are staged and validated, then published atomically, so readers see the previous
snapshot until the new one is complete. The first failed step aborts the run and raises.
"""

import zlib
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import isnull, lit, struct, to_json, xxhash64

from rxgap.analytics.constraints import KeyViolation, require_valid_keys
from rxgap.analytics.views import VIEWS
from rxgap.plans.ingest import (
    UNREADABLE_ARCHIVES,
    ingest_archive_entries,
    require_both_datasets,
)
from rxgap.plans.publish import (
    ENRICHED,
    TABLES,
    RowCountMismatchError,
    register_views,
    verify_row_counts,
    write_enriched,
)
from rxgap.plans.run_log import RunLog
from rxgap.schemas import BASE_TABLES
from rxgap.session import run_actions_concurrently
from rxgap.sources import archives
from rxgap.sources.scratch import scratch_scope
from rxgap.sources.unzip import UnreadableArchive
from rxgap.sources.warehouse import Release, Snapshot, Warehouse
from rxgap.transforms import normalize

StepListener = Callable[[str], None]

# These types are hashed directly. Others are serialized to JSON first, because the hash skips nested nulls.
_PRIMITIVE_TYPES = ("string", "binary", "boolean", "int", "bigint")


def refresh_from_archives(
    warehouse: Warehouse,
    export_files: DataFrame,
    run_id: str | None = None,
    after_step: StepListener | None = None,
    strict: bool = False,
    allow_missing_dataset: bool = False,
) -> Snapshot:
    """Run a full refresh from ZIP archives, treated as a single export ordered by file name.

    Unreadable archives are recorded and skipped. With ``strict``, any unreadable archive fails the run. A dataset
    with no readable archive would empty its tables, so it fails the run unless ``allow_missing_dataset`` is set.
    """
    archives_df = export_files.select("file_name", "dataset", "content")
    with _refresh_context(warehouse, run_id, [archives_df], after_step) as (
        release,
        log,
    ):
        with log.step("unpack") as details:
            entries = ingest_archive_entries(release, export_files)
            details["unreadable"] = release.tables[UNREADABLE_ARCHIVES].rows_written
            if strict and details["unreadable"]:
                first_unreadable = release.read(UNREADABLE_ARCHIVES).first()
                raise UnreadableArchive(
                    f"{first_unreadable.file_name}: {first_unreadable.problem}"
                )
            if not allow_missing_dataset:
                require_both_datasets(release, export_files)
        product_records = archives.with_record_no(archives.product_records(entries))
        shortage_records = archives.with_record_no(archives.shortage_records(entries))
        _rebuild_tables(release, log, product_records, shortage_records)
    return release


def refresh(
    warehouse: Warehouse,
    product_records: DataFrame,
    shortage_records: DataFrame,
    run_id: str | None = None,
    after_step: StepListener | None = None,
) -> Snapshot:
    """Rebuild all nine tables and views from the records of one export.

    Retrying a failed run with the same ``run_id`` and the same input reuses the base tables that were
    already written. ``after_step`` is called with the name of each completed step.
    """
    with _refresh_context(
        warehouse, run_id, [product_records, shortage_records], after_step
    ) as (release, log):
        _rebuild_tables(release, log, product_records, shortage_records)
    return release


@contextmanager
def _refresh_context(
    warehouse: Warehouse,
    run_id: str | None,
    inputs: Sequence[DataFrame],
    after_step: StepListener | None,
) -> Iterator[tuple[Release, RunLog]]:
    log = RunLog(warehouse, "refresh", after_step)
    hash_actions = dict(enumerate(partial(_fingerprint, df) for df in inputs))
    resume_key = run_id and "-".join(
        [run_id, *run_actions_concurrently(warehouse.spark, hash_actions).values()]
    )
    with log.step("refresh"), scratch_scope(warehouse.spark), warehouse.release(
        resume_key
    ) as release:
        try:
            yield release, log
        except (KeyViolation, RowCountMismatchError):
            release.discard_drafts()
            raise
    register_views(release, [ENRICHED, *VIEWS])


def _fingerprint(rows: DataFrame) -> str:
    """Return a sum of row hashes that is sensitive to every value but independent of row order."""
    schema_hash = lit(zlib.crc32(rows.schema.simpleString().encode()))
    rows = rows.toDF(*(f"_{index}" for index in range(len(rows.columns))))
    primitive_cols = [name for name, dtype in rows.dtypes if dtype in _PRIMITIVE_TYPES]
    row_hash = xxhash64(
        *primitive_cols,
        *map(isnull, primitive_cols),
        to_json(struct(schema_hash, *rows.drop(*primitive_cols).columns)),
    )
    hash_sum = rows.agg(F.sum(row_hash.cast("decimal(38,0)"))).first()[0]
    return f"{int(hash_sum or 0) % 2**64:016x}"


def _rebuild_tables(
    release: Release,
    log: RunLog,
    product_records: DataFrame,
    shortage_records: DataFrame,
) -> None:
    def load_tables(
        step_name: str, builders: Mapping[str, Callable[[], DataFrame]]
    ) -> None:
        with log.step(step_name) as details:
            pending = {
                name: build()
                for name, build in builders.items()
                if not release.resume(name)
            }
            release.replace_all(pending, BASE_TABLES)
            details.update(
                {name: "written" if name in pending else "resumed" for name in builders}
            )

    contacts = normalize.extract_contacts(shortage_records)
    load_tables(
        "load catalog",
        {
            "products": lambda: normalize.normalize_products(product_records),
            "packages": lambda: normalize.explode_packaging(product_records),
        },
    )
    load_tables(
        "load notices",
        {"shortages": lambda: normalize.normalize_shortages(shortage_records)},
    )
    load_tables(
        "load contacts",
        {
            "contacts": lambda: normalize.resolve_contacts(
                contacts, release.read("shortages")
            )
        },
    )
    with log.step("check keys"):
        require_valid_keys({name: release.read(name) for name in BASE_TABLES})
    with log.step("transform") as details:
        details.update(write_enriched(release))
    with log.step("verify") as details:
        details.update(verify_row_counts(release, TABLES))
