"""Streaming jobs that track each notice's latest revision, status changes and overdue updates."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    isnotnull,
    isnull,
    lead,
    lit,
    struct,
    unix_micros,
    when,
)

from rxgap.functions.classify import is_current
from rxgap.functions.dates import (
    MICROSECONDS_PER_HOUR,
    add_hours,
    reporting_day,
    utc_day,
)
from rxgap.functions.text import fold
from rxgap.operators.grouping import keep_last
from rxgap.operators.ordered_groups import SkewAwareWindow
from rxgap.operators.reshape import union_all
from rxgap.schemas import NOTICE_KEY
from rxgap.sources.scratch import materialize
from rxgap.sources.warehouse import Release, Snapshot
from rxgap.streaming.intake import first_deliveries
from rxgap.streaming.job import StreamJob, get_distinct_keys
from rxgap.transforms.history import REVISION_ORDER, has_key_and_timestamp

LATEST_NOTICES = "latest_notices"
INVALID_UPDATES = "unplaceable_updates"
STATUS_ALERTS = "status_alerts"
LAST_STATUSES = "last_statuses"
SILENCE_FLAGS = "silence_flags"
UPDATE_PERIODS = "update_periods"

# A current notice is overdue after 30 days without an update.
OVERDUE_HOURS = 720

# Order updates by publication time, breaking ties by arrival time.
_RECENCY_ORDER = ("published_at", "pulled_at", "update_id")


def latest_notices() -> StreamJob:
    """Build a job that upserts each notice's latest revision and quarantines updates missing a key or timestamp."""

    def prepare(updates: DataFrame) -> DataFrame:
        detail_columns = [
            name
            for name in updates.columns
            if name not in (*NOTICE_KEY, *REVISION_ORDER)
        ]
        # Give each invalid update its own group so that a single query can feed both tables.
        invalid_update_id = when(~has_key_and_timestamp(), col("update_id")).alias(
            "stray"
        )
        return (
            first_deliveries(updates)
            .groupBy(*NOTICE_KEY, invalid_update_id)
            .agg(
                F.max(struct(*REVISION_ORDER, *detail_columns)).alias("latest"),
                F.min("published_at").alias("first_published_at"),
                count("*").alias("update_count"),
            )
        )

    def apply(batch: DataFrame, release: Release) -> None:
        changes = materialize(batch)
        latest_columns = (
            f"latest.{name}"
            for name in (
                "update_id",
                "published_at",
                "company_name",
                "status",
                "availability",
            )
        )
        notices = changes.filter(isnull("stray")).select(
            *NOTICE_KEY, *latest_columns, "first_published_at", "update_count"
        )
        invalid_updates = changes.filter(isnotnull("stray")).select(
            *NOTICE_KEY, "latest.*"
        )
        release.together(
            partial(release.upsert, LATEST_NOTICES, notices, NOTICE_KEY),
            partial(release.append, INVALID_UPDATES, invalid_updates),
        )

    return StreamJob("latest_notices", prepare, apply, "update")


def status_changes() -> StreamJob:
    """Build a job that appends an alert whenever an update changes a notice's status.

    An update is ignored as stale if one with a later publication time has already arrived. The only state
    is each notice's last accepted update, and comparing against it also filters out duplicates.
    """

    def prepare(updates: DataFrame) -> DataFrame:
        return updates.filter(has_key_and_timestamp()).select(
            *NOTICE_KEY, *_RECENCY_ORDER, "status"
        )

    def apply(batch: DataFrame, release: Release) -> None:
        updates = materialize(batch)
        accepted = materialize(
            _drop_stale_updates(
                updates, _lookup_state_rows(release, LAST_STATUSES, updates)
            )
        )
        alerts = accepted.filter(
            ~col("is_first") & ~fold("old_status").eqNullSafe(fold("status"))
        ).select(
            "update_id",
            *NOTICE_KEY,
            "published_at",
            "old_status",
            col("status").alias("new_status"),
        )
        latest_statuses = keep_last(
            accepted.select(*updates.columns), NOTICE_KEY, _RECENCY_ORDER
        )
        release.together(
            partial(release.append, STATUS_ALERTS, alerts),
            partial(release.upsert, LAST_STATUSES, latest_statuses, NOTICE_KEY),
        )

    return StreamJob("status_changes", prepare, apply)


def _drop_stale_updates(updates: DataFrame, previous_state: DataFrame) -> DataFrame:
    """Drop stale updates, adding ``old_status`` and an ``is_first`` flag to the remaining rows."""
    tagged_dfs = previous_state.withColumn(
        "is_new", lit(False)
    ), updates.distinct().withColumn("is_new", lit(True))
    combined = materialize(union_all(tagged_dfs))
    window = SkewAwareWindow(combined, NOTICE_KEY, ["is_new", "pulled_at", "update_id"])
    recency = struct(*_RECENCY_ORDER)
    with_prior_max = window.scan(
        combined, newest=window.max_before(recency)
    ).withColumn("is_first", isnull("newest"))
    accepted = with_prior_max.filter(col("is_first") | (recency > col("newest")))
    return (
        window.scan(accepted, old_status=window.previous(col("status")))
        .filter("is_new")
        .drop("newest")
    )


def silence_flags(hours: int = OVERDUE_HOURS) -> StreamJob:
    """Build a job that flags current-status updates with no follow-up within ``hours``.

    A flag is retracted if a late update fills the gap. Updates are bucketed into tumbling windows of
    ``hours``. Only the last update in a window can become overdue, so state holds just the first and
    last update per notice and window, and duplicates have no effect.
    """
    period = floor(unix_micros("published_at") / (hours * MICROSECONDS_PER_HOUR)).alias(
        "period"
    )

    def prepare(updates: DataFrame) -> DataFrame:
        revision = struct(*REVISION_ORDER, "company_name", "status")
        return updates.filter(has_key_and_timestamp()).select(
            *NOTICE_KEY,
            period,
            col("published_at").alias("first_at"),
            revision.alias("last"),
        )

    def apply(batch: DataFrame, release: Release) -> None:
        updates = materialize(batch)
        periods = materialize(
            _lookup_state_rows(release, UPDATE_PERIODS, updates)
            .unionByName(updates)
            .groupBy(*NOTICE_KEY, "period")
            .agg(F.min("first_at").alias("first_at"), F.max("last").alias("last"))
        )
        next_published_at = lead("first_at").over(
            Window.partitionBy(*NOTICE_KEY).orderBy("period")
        )
        updated_on_time = coalesce(
            col("next_published_at") <= col("due_at"), lit(False)
        )
        flags = (
            periods.withColumns(
                {
                    "due_at": add_hours("last.published_at", hours),
                    "next_published_at": next_published_at,
                }
            )
            .filter(is_current("last.status") & ~updated_on_time)
            .select(
                "last.update_id",
                *NOTICE_KEY,
                "last.company_name",
                "due_at",
                "next_published_at",
            )
        )
        release.together(
            partial(release.upsert, UPDATE_PERIODS, periods, NOTICE_KEY),
            partial(release.upsert, SILENCE_FLAGS, flags, NOTICE_KEY, remove=periods),
        )

    return StreamJob("silence_flags", prepare, apply)


def get_overdue_notices(snapshot: Snapshot, as_of: date | None = None) -> DataFrame:
    """Return the stored flags with a due date before the reporting day.

    Inactivity does not trigger a micro-batch, so flags are written in advance and filtered at read time.
    """
    return snapshot.read(SILENCE_FLAGS).filter(utc_day("due_at") < reporting_day(as_of))


def _lookup_state_rows(
    release: Release, table_name: str, updates: DataFrame
) -> DataFrame:
    """Read the state rows for the notices in ``updates``, creating the table with the same schema if needed."""
    return release.ensure(
        table_name, updates.schema.toNullable(), get_distinct_keys(updates, *NOTICE_KEY)
    )
