"""Tests that physical plans are optimized for large, skewed data."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    get,
    lit,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from rxgap.analytics.exploration import (
    manufacturer_exposure,
    multi_package_products,
    package_shortage_view,
)
from rxgap.operators.joins import lookup_join, salted_lookup_join
from rxgap.operators.ordered_groups import SkewAwareWindow
from rxgap.queries import analyses, exploration
from rxgap.queries.common import ENRICHMENT_INPUTS
from rxgap.session import session_settings
from rxgap.sources import archives
from rxgap.sources.tables import read_table, read_tables
from rxgap.transforms.enrich import enrich_shortages
from tests.helpers import assert_same_rows, get_final_plan, collect_rows

# Simulate large data: disable broadcast joins and lower the skewed partition threshold to a few kilobytes.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
}


@pytest.fixture
def at_scale(spark):
    with session_settings(spark, LARGE_DATA_SETTINGS):
        yield spark


@pytest.fixture
def hot_rows(at_scale):
    key = when(col("id") % 3 == 0, "hot").otherwise(F.hex(col("id") % 5000))
    return at_scale.range(30_000, numPartitions=8).select(
        key.alias("key"), xxhash64("id").alias("value")
    )


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_skew_join_applies_between_aggregations_on_join_key(hot_rows):
    counts_df = hot_rows.groupBy("key").count()
    totals_df = (
        lookup_join(hot_rows, counts_df, "key")
        .groupBy("key")
        .agg(F.max("value"), F.sum("count"))
    )
    assert "skew=true" in get_final_plan(totals_df)


def test_salting_distributes_highly_compressible_skewed_rows(hot_rows):
    lookup_df = hot_rows.select("key").distinct()
    joined_df = salted_lookup_join(
        hot_rows, lookup_df, "key", "inner", row_id="value"
    ).select(spark_partition_id().alias("task"))
    partition_ids = joined_df.toPandas().task
    assert (
        len(partition_ids) == 30_000
        and partition_ids.value_counts().max() < 30_000 / 10
    )


def test_salting_scales_with_partition_count_and_key_frequency(at_scale):
    skewed_df = at_scale.range(200_000).withColumn(
        "key", when(col("id") % 125 == 0, -1).otherwise(col("id"))
    )
    with session_settings(at_scale, {"spark.sql.shuffle.partitions": "2000"}):
        joined_df = salted_lookup_join(
            skewed_df, at_scale.range(-1, 0).toDF("key"), "key", "inner", row_id="id"
        )
    # The hot key has 0.8% of the rows, or 16 partitions' worth, so expect about 16 * 4 salt buckets.
    assert (
        55
        <= int(re.search(r"values: \[(\d+)\]", get_physical_plan(joined_df))[1])
        <= 75
    )
    assert (
        joined_df.select(spark_partition_id().alias("task"))
        .toPandas()
        .task.value_counts()
        .max()
        < 1600 / 5
    )


def test_rare_key_with_high_join_fanout_is_distributed(at_scale):
    package_ndc = (
        when(col("id") < 200, "N/A").otherwise(F.hex("id")).alias("package_ndc")
    )
    filler_columns = dict.fromkeys(
        ["record_no", "product_ndc", "generic_name", "company_name", "status"],
        F.hex("id"),
    )
    records_df = at_scale.range(20_000).withColumns(
        {
            **filler_columns,
            "package_ndc": package_ndc,
            "packaging": array(struct(package_ndc)),
        }
    )
    partition_ids = (
        package_shortage_view(records_df, records_df)
        .select(spark_partition_id().alias("task"))
        .toPandas()
        .task
    )
    assert (
        len(partition_ids) == 200 * 200 + 19_800
        and partition_ids.value_counts().max() < 200 * 200 / 5
    )


@pytest.mark.parametrize(
    "query",
    [analyses.match_rate, analyses.top_manufacturers, analyses.top_multi_package],
)
def test_notices_are_aggregated_before_join_shuffle(at_scale, tiny_dir, query):
    first_stage = (
        get_physical_plan(query(at_scale, tiny_dir))
        .partition("FileScan")[0]
        .rpartition("Exchange")[2]
    )
    assert "HashAggregate" in first_stage


def test_broadcast_join_respects_size_threshold(spark, tiny_dir):
    assert "SortMergeJoin" not in get_physical_plan(
        analyses.brand_vs_generic(spark, tiny_dir)
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "100b"}):
        assert (
            get_physical_plan(analyses.brand_vs_generic(spark, tiny_dir)).count(
                "SortMergeJoin"
            )
            == 2
        )


def test_skewed_window_group_is_distributed_across_partitions(hot_rows):
    window = SkewAwareWindow(hot_rows, ["key"], ["value"])
    windowed_df = window.scan(hot_rows, position=window.position()).withColumn(
        "task", spark_partition_id()
    )
    assert windowed_df.toPandas().task.value_counts().max() < 30_000 / 10


@pytest.mark.parametrize("hot_codes", [["N/A"], ["N/A", "none", "?"]])
def test_hot_keys_on_both_sides_do_not_cause_join_explosion(spark, hot_codes):
    num_rows = 100_000
    id_string = col("id").cast("string")
    packaging = array(
        *(
            struct(code.alias("package_ndc"))
            for code in (*map(lit, hot_codes), id_string)
        )
    )
    products_df = spark.range(num_rows).select(
        id_string.alias("product_ndc"), packaging.alias("packaging")
    )
    notices_df = spark.range(num_rows).withColumns(
        {
            "record_no": col("id"),
            "company_name": id_string,
            "generic_name": id_string,
            "status": lit("Resolved"),
        }
    )
    unique_code_df = notices_df.where("id = 7").withColumns(
        {"package_ndc": id_string, "status": lit("Current")}
    )
    hot_code = get(lit(hot_codes), (col("id") % len(hot_codes)).cast("int"))
    notices_df = notices_df.withColumn("package_ndc", hot_code).unionByName(
        unique_code_df
    )

    assert collect_rows(multi_package_products(products_df, notices_df)) == [
        ("7", "7", 2, "7")
    ]
    exposures_df = (
        manufacturer_exposure(products_df, notices_df).drop("company_name").distinct()
    )
    assert_same_rows(exposures_df, [(1, num_rows, 0, 0), (2, num_rows, 1, 1)])


def test_enrichment_shuffles_and_sorts_notices_once(spark, awkward_dir):
    inputs = read_tables(spark, awkward_dir, *ENRICHMENT_INPUTS)
    broadcast_result = enrich_shortages(*inputs).toArrow()
    with session_settings(spark, LARGE_DATA_SETTINGS):
        enriched_df = enrich_shortages(*inputs)
        plan_above_notices_scan = get_physical_plan(enriched_df).partition("FileScan")[
            0
        ]
        assert (
            plan_above_notices_scan.count("Exchange")
            == plan_above_notices_scan.count("- Sort ")
            == 1
        )
        assert_same_rows(enriched_df, broadcast_result)


def test_unused_columns_are_pruned(spark, tiny_dir):
    read_schemas = re.findall(
        r"ReadSchema: struct<(.*)>",
        get_physical_plan(analyses.top_manufacturers(spark, tiny_dir)),
    )
    columns = [schema.replace(":string", "") for schema in read_schemas]
    assert columns == ["package_ndc,company_name,status", "package_ndc,product_ndc"]


def test_status_filter_is_pushed_down(spark, tiny_dir):
    assert re.search(
        r"PushedFilters: \[.*Not\(In\(status",
        get_physical_plan(analyses.top_manufacturers(spark, tiny_dir)),
    )


def test_unused_nested_fields_are_pruned(spark, tiny_dir):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        read_schemas = re.findall(
            r"ReadSchema: (.*)",
            get_physical_plan(exploration.unmatched_shortages(spark, tiny_dir)),
        )
    assert (
        "struct<product_ndc:string,packaging:array<struct<package_ndc:string>>>"
        in read_schemas
    )


def test_archive_records_are_read_in_one_pass_without_shuffle(spark, tiny_dir):
    plan = get_physical_plan(
        archives.read_archives(read_table(spark, tiny_dir, "export_files"))
    )
    assert (
        plan.count("MapInArrow") == 1
        and "Exchange" not in plan.partition("MapInArrow")[0]
    )
