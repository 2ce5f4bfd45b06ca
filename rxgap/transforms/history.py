"""Reconstruct notice history, which a full reload would lose, from the revision feed.

A notice's revisions are ordered by ``published_at``, then ``update_id``, regardless of arrival time.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    explode,
    greatest,
    isnotnull,
    lead,
    least,
    lit,
    months_between,
    sequence,
    struct,
    trunc,
    when,
)

from rxgap.functions.classify import STATUSES, has_status
from rxgap.functions.columns import all_of
from rxgap.functions.dates import reporting_day, utc_day
from rxgap.functions.text import fold
from rxgap.operators.ordered_groups import SkewAwareWindow
from rxgap.schemas import NOTICE_KEY

REVISION_ORDER = ("published_at", "update_id")


def has_key_and_timestamp() -> Column:
    """Return whether an update's notice key columns and ``published_at`` are all non-null."""
    return all_of(isnotnull(name) for name in (*NOTICE_KEY, "published_at"))


def get_status_revisions(updates: DataFrame) -> DataFrame:
    """Return deduplicated valid updates with only the columns needed for the status history."""
    return (
        updates.filter(has_key_and_timestamp())
        .select(*NOTICE_KEY, *REVISION_ORDER, "status")
        .distinct()
    )


def build_status_history(revisions: DataFrame) -> DataFrame:
    """Build an SCD Type 2 status history from ``get_status_revisions``. Each notice's last period is open-ended."""
    window = SkewAwareWindow(revisions, NOTICE_KEY, REVISION_ORDER)
    numbered = window.scan(
        revisions,
        position=window.position(),
        total=window.size(),
        before=window.previous(col("status")),
    )
    period_starts = numbered.filter(
        (col("position") == 1) | ~fold("before").eqNullSafe(fold("status"))
    )
    periods = window.scan(
        period_starts,
        version=window.position(),
        next=window.following(struct("published_at", "position")),
    )
    return periods.select(
        *NOTICE_KEY,
        col("version").cast("int"),
        "status",
        col("published_at").alias("valid_from"),
        col("next.published_at").alias("valid_to"),
        (coalesce("next.position", col("total") + 1) - col("position")).alias(
            "update_count"
        ),
    )


def count_month_end_statuses(
    updates: DataFrame, as_of: date | None = None, months: int = 12
) -> DataFrame:
    """Count notices and packages per status as known at the end of each of the last ``months`` full months.

    Updates are first reduced to the latest per notice and month, which removes duplicates and limits
    each notice's window partition to ``months`` rows.
    """
    reporting_month = trunc(reporting_day(as_of), "month")
    observed_month = trunc(utc_day(greatest("published_at", "pulled_at")), "month")
    months_ago = least(
        months_between(reporting_month, observed_month).cast("int"), lit(months)
    )
    monthly_revisions = (
        updates.filter(has_key_and_timestamp())
        .groupBy(*NOTICE_KEY, months_ago.alias("months_ago"))
        .agg(F.max(struct(*REVISION_ORDER, "status")).alias("revision"))
        .filter(col("months_ago") > 0)
    )
    window = Window.partitionBy(*NOTICE_KEY).orderBy(desc("months_ago"))
    states = monthly_revisions.withColumns(
        {
            "state": F.max("revision").over(window)["status"],
            "replaced": lead("months_ago", default=0).over(window),
        }
    )
    status_cases = (when(has_status("state", status), status) for status in STATUSES)
    return (
        states.withColumn("status", coalesce(*status_cases, lit("Other")))
        .withColumn("ago", explode(sequence(col("replaced") + 1, "months_ago")))
        .groupBy(add_months(reporting_month, -col("ago")).alias("month"), "status")
        .agg(
            count("*").alias("notices"), count_distinct("package_ndc").alias("packages")
        )
    )
