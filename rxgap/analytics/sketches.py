"""Approximate aggregates using fixed-size sketches, for histories too large to count exactly on every refresh."""

import math
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    lower,
    percentile_approx,
    spark_partition_id,
    theta_sketch_agg,
    theta_sketch_estimate,
    trunc,
    when,
    xxhash64,
)

from rxgap.analytics.analyses import filter_dated_current_notices
from rxgap.operators.grouping import group_by_text

# Theta sketches of 2^12 entries: exact up to that many values, with 1.6% standard error beyond.
THETA_LOG_ENTRIES = 12

# HyperLogLog sketches of 2^14 registers: at most 16 KB, with 0.8% standard error.
HLL_LOG_REGISTERS = 14

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000

# This many counters keep the frequency error below 0.1% of the total row count.
MAX_TRACKED_DRUGS = 3000

# Number of intermediate groups used to combine per-task frequency sketches before the final merge.
_MERGE_GROUPS = 256


def approx_manufacturer_risk(enriched: DataFrame) -> DataFrame:
    """Count notices and estimate distinct packages and products per company in a single shuffle."""

    def estimate_distinct(col_name: str) -> Column:
        return theta_sketch_estimate(
            theta_sketch_agg(_hash_for_sketch(col_name), THETA_LOG_ENTRIES)
        )

    return group_by_text(
        enriched.filter(isnotnull("company_name")),
        ["company_name"],
        count("*").alias("notices"),
        estimate_distinct("package_ndc").alias("approx_packages"),
        estimate_distinct("product_ndc").alias("approx_products"),
    )


def approx_age_quantiles(enriched: DataFrame, as_of: date | None = None) -> DataFrame:
    """Estimate the p50, p90 and p99 age of current shortages per product dosage form."""
    ages = filter_dated_current_notices(enriched, as_of).withColumnRenamed(
        "ndc_dosage_form", "dosage_form"
    )
    percentiles = (50, 90, 99)
    quantiles = percentile_approx(
        "days_active",
        [percentile / 100 for percentile in percentiles],
        QUANTILE_ACCURACY,
    )
    return group_by_text(
        ages.filter(isnotnull("dosage_form")),
        ["dosage_form"],
        count("*").alias("notices"),
        *(
            quantiles[index].alias(f"p{percentile}_days")
            for index, percentile in enumerate(percentiles)
        ),
    )


def monthly_package_sketches(enriched: DataFrame) -> DataFrame:
    """Return the notice count and a HyperLogLog sketch of package codes for each posting month."""
    return (
        enriched.select(
            trunc("initial_posting_date_dt", "month").alias("month"), "package_ndc"
        )
        .dropna()
        .groupBy("month")
        .agg(
            count("*").alias("notices"),
            hll_sketch_agg(_hash_for_sketch("package_ndc"), HLL_LOG_REGISTERS).alias(
                "sketch"
            ),
        )
    )


def approx_packages_by_period(monthly_sketches: DataFrame) -> DataFrame:
    """Roll up monthly sketches into notice counts and estimated distinct packages per month, per year and overall."""
    month = col("month").cast("string")
    periods = {
        "month": month.substr(1, 7),
        "year": month.substr(1, 4),
        "all": lit("all"),
    }
    return (
        monthly_sketches.withColumns(periods)
        .unpivot(["notices", "sketch"], list(periods), "level", "period")
        .groupBy("level", "period")
        .agg(
            F.sum("notices").alias("notices"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_packages"),
        )
    )


def frequent_shortage_drugs(
    shortages: DataFrame, min_share: float = 0.005
) -> DataFrame:
    """Find drugs that account for at least ``min_share`` of notices, using a fixed-size top-k sketch.

    The sketch never undercounts, so there are no false negatives, but drugs just below the threshold may be included.
    """
    max_items_tracked = lit(MAX_TRACKED_DRUGS)
    partial_sketches = (
        shortages.filter(isnotnull("generic_name"))
        .select(
            lower("generic_name").alias("drug"),
            (spark_partition_id() % _MERGE_GROUPS).alias("group"),
        )
        .groupBy("group")
        .agg(
            call_function(
                "approx_top_k_accumulate", col("drug"), max_items_tracked
            ).alias("sketch"),
            count("*").alias("notices"),
        )
    )
    # Group by a constant so that empty input, which has no sketches to combine, returns no rows.
    merged_sketch = partial_sketches.groupBy(lit(True)).agg(
        call_function("approx_top_k_combine", col("sketch"), max_items_tracked).alias(
            "sketch"
        ),
        F.sum("notices").alias("total"),
    )
    k = lit(min(MAX_TRACKED_DRUGS, 2 * math.ceil(1 / min_share)))
    top_drugs = inline(call_function("approx_top_k_estimate", col("sketch"), k))
    drug_counts = merged_sketch.select(
        top_drugs.alias("drug", "approx_notices"), "total"
    )
    return drug_counts.filter(col("approx_notices") / col("total") >= min_share)


def _hash_for_sketch(col_name: str) -> Column:
    """Hash non-null values so that sketches do not skip empty strings."""
    return when(isnotnull(col_name), xxhash64(col_name))
