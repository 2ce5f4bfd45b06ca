"""Tests that the full refresh is atomic, restartable and logged."""

from dataclasses import replace

import pytest
from pyspark.sql.functions import lit
from rxgap.operators.reshape import create_small_df
from rxgap.plans import publish
from rxgap.plans.refresh import _fingerprint, refresh, refresh_from_archives
from rxgap.queries import monitoring_sql
from rxgap.queries.common import read_raw_records
from rxgap.queries.common_sql import WITH_CLEAN_EXPORT
from rxgap.queries.loading_sql import RESOLVE_CONTACTS
from rxgap.sources.tables import read_table
from rxgap.sources.unzip import UnreadableArchive
from rxgap.transforms import normalize
from tests.helpers import make_df, collect_rows

OBJECT_ROW_COUNTS_SQL = (
    f"SELECT object_name, row_count FROM ({monitoring_sql.HEALTH_CHECKS})"
)
REFRESHED_OBJECT_ROW_COUNTS_SQL = f"""{WITH_CLEAN_EXPORT}, products AS (FROM new_products), packages AS (FROM new_packages),
    shortages AS (FROM new_shortages), contacts AS ({RESOLVE_CONTACTS})
{OBJECT_ROW_COUNTS_SQL}
"""


def test_restart_with_changed_input_rebuilds_catalog(spark, tiny_dir, warehouse):
    def interrupt(step: str) -> None:
        raise InterruptedError(step)

    products_df, notices_df = read_raw_records(spark, tiny_dir)
    with pytest.raises(InterruptedError, match="load catalog"):
        refresh(
            warehouse, products_df, notices_df, run_id="today", after_step=interrupt
        )
    refresh(
        warehouse,
        products_df.withColumn("brand_name", lit("Renamed")),
        notices_df,
        run_id="today",
    )
    assert collect_rows(warehouse.read("products").select("brand_name").distinct()) == [
        ("Renamed",)
    ]


def test_fingerprint_is_sensitive_to_value_position(spark):
    string_pairs = [("a", None), (None, "a"), ("a", ""), ("", "a"), (None, None)]
    arrays = [[], [None], ["a", None], [None, "a"]]
    records = [(*pair, None) for pair in string_pairs] + [
        (None, None, items) for items in arrays
    ]
    input_dfs = [
        create_small_df(
            spark, [record], "brand string, name string, route array<string>"
        )
        for record in records
    ]
    input_dfs.append(input_dfs[0].toDF("name", "brand", "route"))
    assert len(set(map(_fingerprint, input_dfs))) == len(input_dfs)


def test_strict_refresh_rejects_incomplete_export(spark, awkward_dir, warehouse):
    with pytest.raises(UnreadableArchive, match=r"\.json\.zip: "):
        refresh_from_archives(
            warehouse, read_table(spark, awkward_dir, "export_files"), strict=True
        )
    assert not warehouse.snapshot().tables


def test_row_count_verification_fails_on_missing_rows(spark, warehouse):
    with warehouse.release() as release:
        release.replace("products", spark.range(5))
        assert publish.verify_row_counts(release, ["products"]) == {"products": 5}
        release.tables["products"] = replace(release.tables["products"], rows_written=6)
        with pytest.raises(publish.RowCountMismatchError):
            publish.verify_row_counts(release, ["products"])


def test_query_parameters_prevent_sql_injection(spark, warehouse):
    # Synthetic SQL injection payload.
    payload = "x' OR '1'='1"
    products_df = make_df(
        spark, "products", {"product_ndc": payload}, {"product_ndc": "y"}
    )
    publish.copy_tables(warehouse, {"products": products_df})
    statement = "SELECT product_ndc FROM products WHERE product_ndc = :code"
    assert collect_rows(
        publish.run_query(warehouse.snapshot(), statement, {"code": payload})
    ) == [(payload,)]


@pytest.mark.parametrize(
    ("collation", "condition", "found"),
    [
        (None, "LIKE '%vial%'", 0),
        ("UTF8_LCASE", "LIKE '%vial%'", 1),
        ("UNICODE_CI_AI", "= '1 víal'", 1),
    ],
)
def test_collation_controls_case_and_accent_sensitivity(
    spark, warehouse, collation, condition, found
):
    packages_df = make_df(
        spark, "packages", {"package_ndc": "1", "description": "1 VIAL"}
    )
    publish.copy_tables(warehouse, {"packages": packages_df})
    statement = f"SELECT * FROM packages WHERE description {condition}"
    assert (
        publish.run_query(warehouse.snapshot(), statement, collation=collation).count()
        == found
    )
