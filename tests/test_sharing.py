"""Tests for querying a warehouse through the catalog from other Spark sessions."""

import pytest

from rxgap.analytics.views import VIEWS
from rxgap.plans import publish, sharing
from rxgap.queries import analyses_sql
from rxgap.queries.common import build_enriched_warehouse
from tests.helpers import assert_same_rows, collect_rows, run_sql


def test_existing_session_resolves_views_and_sees_new_release(
    spark, awkward_dir, empty_dir, tmp_path
):
    reader_session = spark.newSession()
    namespace = "shared_names"
    sharing.publish_to_catalog(
        build_enriched_warehouse(spark, awkward_dir, str(tmp_path)), namespace
    )
    for name in VIEWS:
        assert_same_rows(
            reader_session.table(f"{namespace}.{name}"),
            run_sql(awkward_dir, getattr(analyses_sql, name.upper())),
        )
        assert (
            f"`{namespace}`.enriched"
            in reader_session.sql(f"SHOW CREATE TABLE {namespace}.{name}").collect()[0][
                0
            ]
        )

    sharing.publish_to_catalog(
        build_enriched_warehouse(spark, empty_dir, str(tmp_path)), namespace
    )
    assert reader_session.table(f"{namespace}.{publish.ENRICHED}").count() == 0
    assert collect_rows(sharing.compute_view_totals(reader_session, namespace)) == [
        (name, 0, 0) for name in VIEWS
    ]


def test_publish_to_catalog_requires_enriched_table(warehouse):
    with pytest.raises(LookupError, match="no enriched table"):
        sharing.publish_to_catalog(warehouse, "nothing")
