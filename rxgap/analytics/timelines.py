"""Time series analyses of shortages. A resolved notice ends on its update date; a current one is ongoing.

Each analysis first aggregates notices by day or month, so window sizes are bounded by the date range
rather than the row count.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    desc,
    explode,
    isnotnull,
    lead,
    lit,
    months_between,
    product,
    sequence,
    trunc,
    when,
)

from rxgap.functions.classify import classify_brand, is_current, is_resolved
from rxgap.functions.dates import reporting_day
from rxgap.transforms.enrich import is_matched


def monthly_shortage_trend(enriched: DataFrame, as_of: date | None = None) -> DataFrame:
    """Count shortages opened, closed and still open at month end for every month up to the reporting date."""
    report_date = reporting_day(as_of)
    posted_date = col("initial_posting_date_dt")
    update_date = col("update_date_dt")
    closed_date = when(
        is_resolved() & update_date.between(posted_date, report_date), update_date
    )
    active_months = (
        enriched.filter(posted_date <= report_date)
        .select(
            trunc(posted_date, "month").alias("opened"),
            trunc(closed_date, "month").alias("closed"),
        )
        .unpivot([], ["opened", "closed"], "event", "active")
        .filter(isnotnull("active"))
        .groupBy("active")
        .agg(
            *(
                count_if(col("event") == event).alias(event)
                for event in ("opened", "closed")
            )
        )
    )
    # Fill the gap after each active month with zero-count rows.
    gap_end = add_months(lead("active").over(Window.orderBy("active")), -1)
    months = (
        active_months.withColumn(
            "until", coalesce(gap_end, trunc(report_date, "month"))
        )
        .withColumn(
            "later",
            explode(sequence(lit(0), months_between("until", "active").cast("int"))),
        )
        .select(
            add_months("active", "later").alias("month"),
            *(
                when(col("later") == 0, col(event)).otherwise(0).alias(event)
                for event in ("opened", "closed")
            ),
        )
    )
    month_window = Window.orderBy("month")
    return months.withColumns(
        {
            "open_at_end": F.sum(col("opened") - col("closed")).over(month_window),
            "opened_12_months": F.sum("opened").over(month_window.rowsBetween(-11, 0)),
        }
    )


def shortage_episodes(enriched: DataFrame, as_of: date | None = None) -> DataFrame:
    """Merge each product's overlapping or adjacent shortage intervals into episodes, with the gaps between them."""
    intervals = (
        _get_shortage_intervals(enriched.filter(is_matched()), as_of)
        .groupBy("product_ndc", "start")
        .agg(F.max("end").alias("end"), count("*").alias("notices"))
    )
    product_window = Window.partitionBy("product_ndc").orderBy("start")
    max_previous_end = F.max("end").over(
        product_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap_days = datediff("start", "covered_until") - 1
    return (
        intervals.withColumn("covered_until", max_previous_end)
        .withColumn("gap", when(gap_days > 0, gap_days))
        .withColumn("episode", (1 + count("gap").over(product_window)).cast("int"))
        .groupBy("product_ndc", "episode")
        .agg(
            F.min("start").alias("start_date"),
            F.max("end").alias("end_date"),
            F.sum("notices").alias("notices"),
            F.max("gap").alias("gap_days"),
        )
    )


def brand_survival_curves(enriched: DataFrame, as_of: date | None = None) -> DataFrame:
    """Compute Kaplan-Meier curves of branded and generic shortage durations, right-censoring ongoing shortages."""
    durations = (
        _get_shortage_intervals(enriched, as_of)
        .groupBy(
            classify_brand().alias("drug_type"), datediff("end", "start").alias("days")
        )
        .agg(count("*").alias("notices"), count_if(is_resolved()).alias("resolved"))
    )
    drug_type_window = Window.partitionBy("drug_type")
    survival_probability = product(1 - col("resolved") / col("at_risk")).over(
        drug_type_window.orderBy("days")
    )
    return (
        durations.withColumn(
            "at_risk", F.sum("notices").over(drug_type_window.orderBy(desc("days")))
        )
        .filter(col("resolved") > 0)
        .select(
            "drug_type",
            "days",
            "at_risk",
            "resolved",
            survival_probability.alias("still_short"),
        )
    )


def _get_shortage_intervals(enriched: DataFrame, as_of: date | None) -> DataFrame:
    """Return current and resolved notices with start and end dates, dropping incomplete or reversed intervals."""
    end_date = when(is_current(), reporting_day(as_of)).when(
        is_resolved(), col("update_date_dt")
    )
    intervals = enriched.withColumns(
        {"start": col("initial_posting_date_dt"), "end": end_date}
    )
    return intervals.filter(col("start") <= col("end"))
