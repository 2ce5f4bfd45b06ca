"""Test that incremental jobs are idempotent and produce the same tables as a full rebuild."""

from rxgap.plans import incremental
from rxgap.plans.publish import ENRICHED
from rxgap.queries import changes, changes_sql, loading, loading_sql
from rxgap.queries.common_sql import WITH_CLEAN_EXPORT
from rxgap.sources.tables import read_table
from tests.helpers import assert_same_rows, run_sql


def collect_merge_actions(merged_df) -> set[str]:
    return {row.action for row in merged_df.select("action").distinct().collect()}


def test_append_preserves_existing_rows_and_is_idempotent(
    spark, awkward_dir, warehouse
):
    appended_df = changes.append_shortages(
        spark, awkward_dir, output_dir=warehouse.root.location
    )
    assert not appended_df.isEmpty()
    assert changes.append_shortages(
        spark, awkward_dir, output_dir=warehouse.root.location
    ).isEmpty()
    assert_same_rows(
        warehouse.read("shortages"),
        read_table(spark, awkward_dir, "shortages").union(appended_df),
    )


def test_upsert_products_is_idempotent(spark, awkward_dir, warehouse):
    first_run_df, second_run_df = (
        changes.upsert_products(spark, awkward_dir, output_dir=warehouse.root.location)
        for _ in range(2)
    )
    assert collect_merge_actions(first_run_df) == {
        "inserted",
        "updated",
        "unchanged",
        "delisted",
    }
    assert collect_merge_actions(second_run_df) == {"unchanged", "delisted"}
    assert_same_rows(warehouse.read("products"), first_run_df.drop("action"))


def test_upsert_shortages_is_idempotent(spark, awkward_dir, warehouse):
    first_run_df, second_run_df = (
        changes.upsert_shortages(spark, awkward_dir, output_dir=warehouse.root.location)
        for _ in range(2)
    )
    assert collect_merge_actions(first_run_df) == {"inserted", "updated", "kept"}
    assert collect_merge_actions(second_run_df) == {"kept"}
    assert_same_rows(warehouse.read("shortages"), first_run_df.drop("action"))


def test_synced_packages_match_export(spark, awkward_dir, warehouse):
    change_log_df = changes.sync_packages(
        spark, awkward_dir, output_dir=warehouse.root.location
    )
    assert_same_rows(warehouse.read("package_changes"), change_log_df)
    assert_same_rows(
        warehouse.read("packages"), loading.explode_packaging(spark, awkward_dir)
    )
    assert changes.sync_packages(
        spark, awkward_dir, output_dir=warehouse.root.location
    ).isEmpty()


def test_reenrichment_matches_full_rebuild_on_new_catalog(
    spark, awkward_dir, warehouse
):
    changes.reenrich_changed_notices(
        spark, awkward_dir, output_dir=warehouse.root.location
    )
    rebuild_sql = f"""{WITH_CLEAN_EXPORT}, products AS (FROM new_products), packages AS (FROM new_packages)
    FROM ({loading_sql.ENRICH_SHORTAGES})"""
    assert_same_rows(warehouse.read(ENRICHED), run_sql(awkward_dir, rebuild_sql))
    assert incremental.reenrich_changed_notices(
        warehouse, read_table(spark, awkward_dir, "product_records")
    ).isEmpty()


def test_status_history_handles_overlapping_out_of_order_batches(
    spark, awkward_dir, warehouse
):
    updates_df = read_table(spark, awkward_dir, "shortage_updates")
    for batch_filter in (
        "update_id % 3 = 0",
        "update_id % 2 = 0",
        "update_id % 6 = 0",
        "update_id % 3 > 0",
    ):
        history_df = incremental.merge_status_history(
            warehouse, updates_df.filter(batch_filter)
        )
    assert_same_rows(history_df, run_sql(awkward_dir, changes_sql.STATUS_HISTORY))
