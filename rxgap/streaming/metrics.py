"""Streaming jobs that maintain aggregates incrementally by applying per-batch deltas."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    struct,
    when,
)

from rxgap.analytics.quality import REQUIRED_FIELDS
from rxgap.functions.classify import is_current
from rxgap.functions.columns import any_of
from rxgap.functions.dates import add_hours, utc_day
from rxgap.functions.ratios import safe_percent
from rxgap.functions.text import fold, is_blank
from rxgap.operators.grouping import group_by_text
from rxgap.schemas import NOTICE_KEY
from rxgap.sources.scratch import materialize
from rxgap.sources.warehouse import Release
from rxgap.streaming.intake import first_deliveries
from rxgap.streaming.job import StreamJob, get_distinct_keys, join_package_details
from rxgap.transforms.enrich import is_matched
from rxgap.transforms.history import REVISION_ORDER, has_key_and_timestamp

DAILY_QUALITY = "daily_quality"
LIVE_MANUFACTURER_RISK = "live_manufacturer_risk"
OPEN_NOTICES = "open_notices"
RISK_BY_SPELLING = "risk_by_spelling"

# An update is late if it arrives more than this many hours after publication.
LATE_HOURS = 24

_RISK_COUNTS = ("current_affected_packages", "current_affected_products")


def daily_quality(packages: DataFrame) -> StreamJob:
    """Build a job that tracks match rate, missing fields and late arrivals per UTC publication date."""

    def apply(updates: DataFrame, release: Release) -> None:
        package_counts = materialize(
            updates.filter(isnotnull("published_at"))
            .groupBy(utc_day("published_at").alias("day"), "package_ndc")
            .agg(
                count("*").alias("updates"),
                count_if(any_of(map(is_blank, REQUIRED_FIELDS))).alias(
                    "missing_fields"
                ),
                count_if(
                    col("pulled_at") > add_hours("published_at", LATE_HOURS)
                ).alias("late"),
            )
        )
        counts = join_package_details(package_counts, packages, "day").withColumn(
            "matched", when(is_matched(), col("updates")).otherwise(0)
        )
        if DAILY_QUALITY in release.tables:
            counts = counts.unionByName(
                release.read(DAILY_QUALITY), allowMissingColumns=True
            )
        sum_exprs = (
            F.sum(name).alias(name)
            for name in ("updates", "matched", "missing_fields", "late")
        )
        daily_metrics = (
            counts.groupBy("day")
            .agg(*sum_exprs)
            .withColumn("join_success_pct", safe_percent("matched", "updates"))
        )
        release.replace(DAILY_QUALITY, daily_metrics)

    return StreamJob("daily_quality", first_deliveries, apply)


def manufacturer_risk(packages: DataFrame) -> StreamJob:
    """Build a job that counts each company's packages and products in shortage, decrementing as shortages end.

    Distinct counts are additive across products but not across notices. Each batch therefore counts only
    the affected products, before and after its changes, and applies the delta. ``packages`` must not change
    for the lifetime of the job.
    """

    def prepare(updates: DataFrame) -> DataFrame:
        latest = F.max(struct(*REVISION_ORDER, "company_name", "status"))
        return (
            updates.filter(has_key_and_timestamp())
            .groupBy(*NOTICE_KEY)
            .agg(latest.alias("latest"))
        )

    def apply(changed_notices: DataFrame, release: Release) -> None:
        states = materialize(
            join_package_details(
                materialize(changed_notices), packages, "initial_posting_date"
            ).select(
                *NOTICE_KEY,
                "product_ndc",
                # Fall back to the package NDC when there is no matching product.
                coalesce("product_ndc", "package_ndc").alias("family"),
                when(is_current("latest.status"), col("latest.company_name")).alias(
                    "company_name"
                ),
            )
        )
        open_notices = states.filter(isnotnull("company_name"))
        closed_notices = states.filter(isnull("company_name"))
        before = materialize(
            release.ensure(
                OPEN_NOTICES, states.schema, get_distinct_keys(states, "family")
            )
        )
        after = before.join(states, list(NOTICE_KEY), "left_anti").unionByName(
            open_notices
        )
        release.together(
            partial(
                _apply_risk_deltas,
                release,
                _compute_risk_counts(after, 1).unionByName(
                    _compute_risk_counts(before, -1)
                ),
            ),
            partial(
                release.upsert,
                OPEN_NOTICES,
                open_notices,
                ["family", *NOTICE_KEY],
                remove=closed_notices,
            ),
        )

    return StreamJob("manufacturer_risk", prepare, apply, "update")


def _apply_risk_deltas(release: Release, deltas: DataFrame) -> None:
    """Apply a batch's deltas to the totals per company name spelling, then roll them up for the affected companies."""
    sum_exprs = [F.sum(name).alias(name) for name in _RISK_COUNTS]
    deltas = materialize(deltas.withColumn("company", fold("company_name")))
    existing_totals = materialize(
        release.ensure(
            RISK_BY_SPELLING, deltas.schema, get_distinct_keys(deltas, "company")
        )
    )
    spelling_totals = (
        existing_totals.unionByName(deltas)
        .groupBy("company", "company_name")
        .agg(*sum_exprs)
    )
    spelling_totals = spelling_totals.filter(col("current_affected_packages") > 0)
    company_totals = group_by_text(spelling_totals, ["company_name"], *sum_exprs)
    release.together(
        partial(
            release.upsert,
            RISK_BY_SPELLING,
            spelling_totals,
            ["company"],
            remove=existing_totals,
        ),
        partial(
            release.upsert,
            LIVE_MANUFACTURER_RISK,
            company_totals,
            ["company_name"],
            remove=existing_totals,
        ),
    )


def _compute_risk_counts(open_notices: DataFrame, sign: int) -> DataFrame:
    """Return signed distinct counts per company and product, labeled with the group's first spelling in sort order.

    Tracking counts by spelling lets a company's display name change when the notices that used it close.
    """
    ndc_columns = ("package_ndc", "product_ndc")
    count_exprs = (
        (sign * count_distinct(column)).alias(name)
        for column, name in zip(ndc_columns, _RISK_COUNTS, strict=True)
    )
    return group_by_text(
        open_notices, ["company_name"], *count_exprs, exact=["family"]
    ).drop("family")
