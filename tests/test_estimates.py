"""Test that sketches stay within their error bounds and name suggestions match a brute-force comparison."""

from bisect import bisect_left, bisect_right
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from rxgap.analytics import sketches
from rxgap.queries import estimates, supply
from rxgap.queries.common_sql import WITH_NOTICES, fold
from tests import brute_force
from tests.helpers import assert_same_rows, read_table_records, collect_rows, run_sql


def test_company_estimates_are_close_to_exact_counts(spark, data_dir):
    exact_sql = f"""{WITH_NOTICES}
    SELECT min(company_name), count(*), count(DISTINCT package_ndc), count(DISTINCT product_ndc)
    FROM notices WHERE company NOTNULL GROUP BY company ORDER BY 1"""
    estimated = sorted(
        collect_rows(estimates.approx_manufacturer_risk(spark, data_dir))
    )
    for actual, expected in zip(
        estimated, collect_rows(run_sql(data_dir, exact_sql)), strict=True
    ):
        assert actual[:2] == expected[:2] and actual[2:] == pytest.approx(
            expected[2:], rel=0.1
        )


def test_high_cardinality_estimates_are_accurate_and_ignore_duplicates(spark):
    notices_df = spark.range(100_000).select(
        lit("Acme").alias("company_name"),
        F.hex("id").alias("package_ndc"),
        F.hex(col("id") % 20_000).alias("product_ndc"),
    )
    (baseline,) = collect_rows(
        sketches.approx_manufacturer_risk(notices_df.coalesce(1))
    )
    (with_duplicates,) = collect_rows(
        sketches.approx_manufacturer_risk(notices_df.union(notices_df).repartition(5))
    )
    assert (
        baseline[2:]
        == with_duplicates[2:]
        == pytest.approx((100_000, 20_000), rel=0.06)
    )


def test_age_quantiles_are_within_rank_error(spark, data_dir):
    exact_sql = f"""{WITH_NOTICES}
    SELECT min(ndc_dosage_form), list(age ORDER BY age) FROM notices
    WHERE ongoing AND age NOTNULL AND ndc_dosage_form NOTNULL GROUP BY {fold("ndc_dosage_form")} ORDER BY 1"""
    estimated = sorted(collect_rows(estimates.approx_age_quantiles(spark, data_dir)))
    for (form, notice_count, *quantiles), (expected_form, ages) in zip(
        estimated, collect_rows(run_sql(data_dir, exact_sql)), strict=True
    ):
        assert (form, notice_count) == (
            expected_form,
            len(ages),
        ) and quantiles == sorted(quantiles)
        for probability, age in zip((0.5, 0.9, 0.99), quantiles):
            tolerance = 0.01 * notice_count + 1
            assert age in ages
            assert (
                bisect_left(ages, age) + 1 - tolerance
                <= probability * notice_count
                <= bisect_right(ages, age) + tolerance
            )


def test_period_estimates_count_distinct_packages_per_period(spark, data_dir):
    exact_sql = f"""{WITH_NOTICES}
    SELECT level, period, count(*), count(DISTINCT package_ndc) FROM (
        SELECT package_ndc, unnest(['month', 'year', 'all']) AS level,
            initial_posting_date_dt AS posted,
            unnest([strftime(posted, '%Y-%m'), strftime(posted, '%Y'), 'all']) AS period
        FROM notices WHERE package_ndc NOTNULL AND age NOTNULL
    ) GROUP BY ALL ORDER BY ALL"""
    estimated = sorted(
        collect_rows(estimates.approx_packages_by_period(spark, data_dir))
    )
    for actual, expected in zip(
        estimated, collect_rows(run_sql(data_dir, exact_sql)), strict=True
    ):
        assert actual[:3] == expected[:3] and actual[3] == pytest.approx(
            expected[3], rel=0.05
        )


def test_frequent_drug_counts_are_exact_at_low_cardinality(
    spark, awkward_dir, empty_dir
):
    exact_sql = """
    SELECT lower(generic_name) AS drug, count(*) AS approx_notices, CAST(sum(count(*)) OVER () AS BIGINT) AS total
    FROM shortages WHERE generic_name NOTNULL GROUP BY 1"""
    for data_dir in (awkward_dir, empty_dir):
        assert_same_rows(
            estimates.frequent_shortage_drugs(spark, data_dir),
            run_sql(data_dir, exact_sql),
        )


def test_finds_frequent_drugs_when_cardinality_exceeds_sketch_capacity(spark):
    bucket = col("id") % 10_000
    repeated_name = (
        when(bucket < 3000, "HOT")
        .when(bucket < 3050, "Just enough")
        .when(bucket < 3089, "too few")
    )
    name = repeated_name.otherwise(F.hex("id"))
    actual = collect_rows(
        sketches.frequent_shortage_drugs(
            spark.range(400_000).select(name.alias("generic_name"))
        )
    )
    assert {drug: count for drug, count, _ in actual} == pytest.approx(
        {"hot": 120_000, "just enough": 2000}, abs=400
    )
    assert {total for *_, total in actual} == {400_000}


def test_suggested_labelers_are_all_pairs_within_edit_distance_two(spark, data_dir):
    def count_normalized_names(table: str, column: str) -> Counter:
        normalized = (
            brute_force.fold_case_and_accents(record[column] or "")
            for record in read_table_records(data_dir, table)
        )
        return Counter(name for name in normalized if len(name) >= 8)

    company_counts = count_normalized_names("shortages", "company_name")
    labeler_counts = count_normalized_names("products", "labeler_name")
    pairs = brute_force.near_pairs(
        company_counts.keys() - labeler_counts.keys(), labeler_counts
    )
    assert_same_rows(
        supply.similar_company_names(spark, data_dir),
        [(*pair, company_counts[pair[0]]) for pair in pairs],
    )
