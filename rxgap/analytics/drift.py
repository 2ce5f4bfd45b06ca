"""Drift detection between consecutive snapshots, used to distinguish broken exports from real changes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    lag,
    lit,
    when,
)


def compute_code_drift(
    df: DataFrame, runs: DataFrame, kinds: Sequence[str], max_lost_percent: float
) -> DataFrame:
    """Count rows, distinct codes, and codes added or lost since the previous run, per run and kind.

    ``df`` has columns ``staged_on``, ``kind`` and ``code``; ``runs`` has one row per ``staged_on``. Null codes
    contribute only to the row count, and a kind with no rows loses all its codes. ``alert`` is true when more than
    ``max_lost_percent`` of the previous run's codes are missing. The first run has no baseline and never alerts.

    Rows are pre-aggregated by code before the shuffle, so each window partition has at most one row per run.
    """
    run_date = col("staged_on")
    counts_by_last_seen = (
        df.groupBy("kind", "code", run_date)
        .count()
        .withColumn(
            "last_seen_on",
            lag(run_date).over(Window.partitionBy("kind", "code").orderBy(run_date)),
        )
        .groupBy(run_date, "kind", "last_seen_on")
        .agg(F.sum("count").alias("rows"), count("code").alias("codes"))
    )
    run_window = Window.partitionBy("kind").orderBy(run_date)
    totals = (
        runs.select(run_date, explode(lit(list(kinds))).alias("kind"))
        .withColumn("previous_on", lag(run_date).over(run_window))
        .join(counts_by_last_seen, ["staged_on", "kind"], "left")
        .fillna(0, ["rows", "codes"])
        .groupBy(run_date, "kind", "previous_on")
        .agg(
            F.sum("rows").alias("row_count"),
            F.sum("codes").alias("codes"),
            F.sum(
                when(col("last_seen_on") == col("previous_on"), col("codes")).otherwise(
                    0
                )
            ).alias("kept"),
        )
        .withColumn("previous_codes", lag("codes").over(run_window))
    )
    lost_count = col("previous_codes") - col("kept")
    return totals.select(
        "staged_on",
        "kind",
        "row_count",
        "codes",
        "previous_on",
        when(isnotnull("previous_on"), col("codes") - col("kept")).alias("added_codes"),
        lost_count.alias("lost_codes"),
        coalesce(
            100 * lost_count > max_lost_percent * col("previous_codes"), lit(False)
        ).alias("alert"),
    )
