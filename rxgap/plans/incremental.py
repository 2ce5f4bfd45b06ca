"""Idempotent jobs that incrementally update published tables from a new export or batch of updates."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull, isnull

from rxgap.operators.joins import salted_lookup_join
from rxgap.plans.publish import ENRICHED
from rxgap.schemas import BASE_TABLES, NOTICE_KEY
from rxgap.sources.scratch import materialize
from rxgap.sources.warehouse import Release, Warehouse
from rxgap.transforms import history, merge, normalize
from rxgap.transforms.enrich import build_catalog_details

STATUS_HISTORY = "status_history"
STATUS_REVISIONS = "status_revisions"


def append_shortages(warehouse: Warehouse, shortage_records: DataFrame) -> DataFrame:
    """Append the export's new notices to ``shortages`` and return the appended rows."""
    with warehouse.release() as release:
        new_notices = merge.get_new_notices(
            release.read("shortages"), normalize.clean_notices(shortage_records)
        )
        return release.append("shortages", new_notices)


def upsert_products(warehouse: Warehouse, product_records: DataFrame) -> DataFrame:
    """Upsert the export into ``products`` and return the merged table with each row's ``action``."""
    with warehouse.release() as release:
        merged = merge.merge_products(
            release.read("products"), normalize.normalize_products(product_records)
        )
        return _store_merge(release, "products", merged)


def upsert_shortages(warehouse: Warehouse, shortage_records: DataFrame) -> DataFrame:
    """Upsert the export into ``shortages`` and return the merged table with each row's ``action``."""
    with warehouse.release() as release:
        merged = merge.merge_shortages(
            release.read("shortages"), normalize.clean_notices(shortage_records)
        )
        return _store_merge(release, "shortages", merged)


def sync_packages(
    warehouse: Warehouse, product_records: DataFrame, shortages: DataFrame
) -> DataFrame:
    """Insert, update and delete ``packages`` rows to match the export, then write and return the change log."""
    with warehouse.release() as release:
        source_packages = normalize.explode_packaging(product_records)
        changes = materialize(
            merge.package_changes(release.read("packages"), source_packages)
        )
        upserts = changes.filter(isnotnull("new")).select("package_ndc", "new.*")
        release.upsert(
            "packages", upserts, ["package_ndc"], remove=changes.filter(isnull("new"))
        )
        return release.replace(
            "package_changes", merge.build_package_change_log(changes, shortages)
        )


def reenrich_changed_notices(
    warehouse: Warehouse, product_records: DataFrame
) -> DataFrame:
    """Replace the product catalog, rewrite only the affected enriched rows, and return the affected notices."""
    with warehouse.release() as release:
        old_details = build_catalog_details(
            release.read("packages"), release.read("products")
        )
        catalog = {
            "packages": normalize.explode_packaging(product_records),
            "products": normalize.normalize_products(product_records),
        }
        new_details = build_catalog_details(**release.replace_all(catalog, BASE_TABLES))
        changes = materialize(merge.diff_catalog(old_details, new_details))
        release.upsert(
            ENRICHED, merge.reenrich(release.read(ENRICHED), changes), ["shortage_id"]
        )
        return merge.get_affected_notices(release.read("shortages"), changes)


def merge_status_history(warehouse: Warehouse, updates: DataFrame) -> DataFrame:
    """Merge a batch of updates into the status history table and return the full history.

    A late-arriving update can split any period, so the history of each notice in the batch is rebuilt
    from its stored revisions. All other notices are unchanged.
    """
    incoming = history.get_status_revisions(updates)
    with warehouse.release() as release:
        existing = release.ensure(STATUS_REVISIONS, incoming.schema.toNullable())
        revisions = release.append(
            STATUS_REVISIONS, incoming.join(existing, "update_id", "left_anti")
        )
        if STATUS_HISTORY in release.tables:
            affected_keys = revisions.select(*NOTICE_KEY).distinct()
            prior_revisions = salted_lookup_join(
                existing, affected_keys, NOTICE_KEY, "left_semi", row_id="update_id"
            )
            revisions = revisions.unionByName(materialize(prior_revisions))
        release.upsert(
            STATUS_HISTORY, history.build_status_history(revisions), NOTICE_KEY
        )
        return release.read(STATUS_HISTORY)


def _store_merge(release: Release, table_name: str, merged: DataFrame) -> DataFrame:
    """Write the merge result and point the target table at the same files, excluding the ``action`` column."""
    merge_result = release.replace(f"{table_name}_merge", merged)
    release.project(table_name, f"{table_name}_merge", BASE_TABLES[table_name])
    return merge_result
