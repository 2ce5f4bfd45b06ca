"""Tests for publishing warehouse tables and managing scratch storage for intermediate results."""

import random
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import lit

from rxgap.operators.reshape import SchemaMismatchError, create_small_df
from rxgap.schemas import CONTACTS
from rxgap.sources import scratch
from rxgap.sources import warehouse as warehouse_module
from tests.helpers import assert_same_rows, make_df, collect_rows


def test_release_is_published_atomically(spark, warehouse):
    with warehouse.release() as release:
        release.replace_all({"a": spark.range(1), "b": spark.range(1)})
    initial_snapshot = warehouse.snapshot()

    with pytest.raises(ZeroDivisionError), warehouse.release() as release:
        assert release.replace("a", spark.range(2)).count() == 2
        assert warehouse.read("a").count() == 1
        raise ZeroDivisionError
    assert warehouse.snapshot().tables == initial_snapshot.tables

    with warehouse.release() as release:
        release.replace("a", spark.range(3))
    assert [
        warehouse.read("a").count(),
        warehouse.read("b").count(),
        initial_snapshot.read("a").count(),
    ] == [3, 1, 1]


def test_snapshot_returns_latest_release(warehouse):
    for release_number in range(1, 20):
        with warehouse.release():
            pass
        assert warehouse.snapshot().number == release_number


def test_concurrent_write_conflict_rejects_later_commit(spark, warehouse):
    with pytest.raises(FileExistsError), warehouse.release() as stale_release:
        stale_release.replace("a", spark.range(1))
        with warehouse.release() as concurrent_release:
            concurrent_release.replace("a", spark.range(2))
    assert warehouse.read("a").count() == 2


def test_unused_folders_excludes_retained_and_in_progress_releases(spark, warehouse):
    folders = []
    for table_names in (["a", "b"], ["a"], ["a"]):
        with warehouse.release("run") as release:
            release.replace_all(dict.fromkeys(table_names, spark.range(1)))
        folders += release.tables["a"].folders
    with warehouse.release() as release:
        release.replace("a", spark.range(1))
        assert warehouse.unused_folders(keep=2) == folders[:1]
        assert warehouse.unused_folders(keep=1) == folders[:2]


def test_unknown_table_raises_lookup_error(warehouse):
    with pytest.raises(LookupError, match="absent"):
        warehouse.read("absent")


def test_append_matches_columns_by_name_and_enforces_schema(spark, warehouse):
    contact_df = make_df(
        spark, "contacts", {"contact_id": 1, "shortage_id": 2, "contact_info": "desk"}
    )
    with warehouse.release() as release:
        release.ensure("contacts", CONTACTS)
        release.append(
            "contacts", contact_df.select("contact_info", "shortage_id", "contact_id")
        )
        mismatched_dfs = [
            contact_df.drop("contact_info"),
            contact_df.withColumn("surplus", lit(1)),
            contact_df.withColumn("contact_id", lit("1")),
        ]
        for mismatched_df in mismatched_dfs:
            with pytest.raises(SchemaMismatchError):
                release.append("contacts", mismatched_df)
        with pytest.raises(Exception, match="shortage_id must not be null"):
            release.append("contacts", make_df(spark, "contacts", {"contact_id": 3}))
    assert collect_rows(warehouse.read("contacts")) == [(1, 2, "desk")]


@pytest.mark.parametrize("ballast", [0, 20_000])
def test_upserts_match_dict_semantics_without_rewriting_large_table(
    spark, warehouse, monkeypatch, ballast
):
    monkeypatch.setattr(warehouse_module, "FOLDERS_PER_MERGE", 3)
    rng = random.Random(5)
    keys = [*"abcdefg", None]
    schema = "key string, step int"
    expected = {key: [(key, 99)] for key in [*keys, *map(str, range(ballast))]}
    with warehouse.release() as release:
        release.replace(
            "table",
            create_small_df(spark, [row for (row,) in expected.values()], schema),
        )
    (base_folder,) = release.tables["table"].folders
    for step in range(8):
        upserted_keys, deleted_keys = rng.sample(keys, 3), rng.sample(keys, 2)
        expected |= dict.fromkeys(deleted_keys, []) | {
            key: [(key, step), (key, -step)] for key in upserted_keys
        }
        with warehouse.release() as release:
            changes_df = create_small_df(
                spark, [row for key in upserted_keys for row in expected[key]], schema
            )
            release.upsert(
                "table",
                changes_df,
                ["key"],
                remove=create_small_df(spark, zip(deleted_keys), "key string"),
            )
        assert_same_rows(
            warehouse.read("table"),
            [row for group in expected.values() for row in group],
        )
        assert len(release.tables["table"].folders) <= 4
    assert (base_folder in release.tables["table"].folders) == bool(ballast)
    filtered_df = release.read(
        "table", create_small_df(spark, zip(keys[4:]), "key string")
    )
    assert_same_rows(filtered_df, [row for key in keys[4:] for row in expected[key]])


def test_append_after_upsert_keeps_both_rows(spark, warehouse):
    def make_single_row_df(value):
        return create_small_df(spark, [("a", value)], "key string, value int")

    with warehouse.release() as release:
        release.append("table", make_single_row_df(1))
        release.append("table", make_single_row_df(2))
        release.upsert("table", make_single_row_df(3), ["key"])
        release.append("table", make_single_row_df(4))
    assert_same_rows(warehouse.read("table"), [("a", 3), ("a", 4)])


def test_scratch_scope_uses_shared_folder_and_cleans_up_only_its_own_tables(spark):
    unscoped_df = scratch.materialize(spark.range(3))
    with scratch.scratch_scope(spark):
        scoped_path = Path(
            urlparse(scratch.materialize(spark.range(3)).inputFiles()[0]).path
        )
        assert (
            scoped_path.is_relative_to(urlparse(scratch.get_shared_folder(spark)).path)
            and scoped_path.exists()
        )
    assert not scoped_path.exists() and unscoped_df.count() == 3


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_does_not_fall_back_to_local_folder(master):
    mock_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=scratch.SHARED_FOLDER_SETTING):
        scratch.get_shared_folder(mock_spark)
