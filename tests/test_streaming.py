"""Tests that streaming results are independent of batch boundaries, arrival order, duplicates and restarts."""

import io
import random
import re
from contextlib import redirect_stdout
from dataclasses import replace
from datetime import UTC, date, datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter
from pyspark.sql.streaming import StreamingQuery

from rxgap.queries import streams_sql
from rxgap.queries.common import AS_OF
from rxgap.schemas import SHORTAGE_UPDATES
from rxgap.session import session_settings
from rxgap.sources.tables import read_table, read_tables
from rxgap.streaming import intake, metrics, notices
from rxgap.streaming.job import StreamJob, read_inbox
from rxgap.streaming.replay import split_by_arrival_time, replay
from tests.helpers import (
    make_arrow_table,
    assert_same_rows,
    make_df,
    read_table_records,
    collect_rows,
    run_sql,
    write_tables,
)

START_TIME = datetime(2025, 3, 1, tzinfo=UTC)


@pytest.fixture
def deliver(spark, warehouse, tmp_path):
    """Return a helper that writes each list of updates to an inbox file and runs a job with one micro-batch per file."""
    inbox = tmp_path / "inbox"
    inbox.mkdir()

    def deliver(job: StreamJob, *batches: list[dict]) -> StreamingQuery:
        for updates in batches:
            pq.write_table(
                make_arrow_table(updates, SHORTAGE_UPDATES),
                inbox / f"{len(list(inbox.iterdir()))}.parquet",
            )
        query = job.start(
            read_inbox(spark, str(inbox), SHORTAGE_UPDATES, max_files=1), warehouse
        )
        query.awaitTermination()
        return query

    return deliver


def update(
    update_id: int, day_offset: int, status: str = "Current", **overrides
) -> dict:
    published_at = START_TIME + timedelta(days=day_offset)
    notice = {
        "package_ndc": "1-1-1",
        "initial_posting_date": "3/1/2025",
        "company_name": "Acme",
        "status": status,
    }
    return {
        **notice,
        "update_id": update_id,
        "published_at": published_at,
        "pulled_at": published_at,
        **overrides,
    }


# Job name -> (job factory, required catalog tables, output table, SQL for the expected result).
ORDER_INDEPENDENT_JOBS = {
    "enrich_updates": (
        intake.enrich_updates,
        ["packages", "products"],
        intake.ENRICHED_UPDATES,
        streams_sql.STREAM_ENRICH_UPDATES,
    ),
    "latest_notices": (
        notices.latest_notices,
        [],
        notices.LATEST_NOTICES,
        streams_sql.STREAM_LATEST_NOTICES,
    ),
    "silence_flags": (
        notices.silence_flags,
        [],
        None,
        streams_sql.STREAM_OVERDUE_NOTICES,
    ),
    "daily_quality": (
        metrics.daily_quality,
        ["packages"],
        metrics.DAILY_QUALITY,
        streams_sql.STREAM_DAILY_QUALITY,
    ),
    "manufacturer_risk": (
        metrics.manufacturer_risk,
        ["packages"],
        metrics.LIVE_MANUFACTURER_RISK,
        streams_sql.STREAM_MANUFACTURER_RISK,
    ),
}


@pytest.mark.parametrize("name", ORDER_INDEPENDENT_JOBS)
def test_out_of_order_and_duplicate_updates_do_not_change_result(
    spark, awkward_dir, warehouse, deliver, name
):
    make_job, catalog_tables, output_table, expected_sql = ORDER_INDEPENDENT_JOBS[name]
    updates = read_table_records(awkward_dir, "shortage_updates")
    random.Random(1).shuffle(updates)
    job = make_job(*read_tables(spark, awkward_dir, *catalog_tables))
    deliver(job, updates[:200], updates[150:230])
    deliver(job, updates[230:] + updates[:40])

    actual_df = (
        warehouse.read(output_table)
        if output_table
        else notices.get_overdue_notices(warehouse.snapshot(), AS_OF)
    )
    assert_same_rows(actual_df, run_sql(awkward_dir, expected_sql))


def test_deduplication_keeps_late_arriving_updates(warehouse, deliver):
    job = StreamJob("ids", intake.first_deliveries, keep_ids)
    for updates in ([update(1, 900)], [update(2, 901)], [update(3, 0), update(1, 900)]):
        deliver(job, updates)
    assert_same_rows(warehouse.read("ids"), [(1,), (2,), (3,)])


def track_shuffle_row_counts(monkeypatch) -> list[float]:
    """Patch the Parquet writer to record the row count of every shuffle in subsequent writes."""
    row_counts = []
    original_write = DataFrameWriter.parquet

    def measure_and_write(writer, *args, **kwargs):
        writer._df.collect()
        with redirect_stdout(io.StringIO()) as plan:
            writer._df.explain("formatted")
        row_counts.extend(
            map(
                float,
                re.findall(r"ShuffleQueryStage.*rowCount=([^)]+)", plan.getvalue()),
            )
        )
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", measure_and_write)
    return row_counts


@pytest.mark.parametrize(
    "name",
    ["enrich_updates", "silence_flags", "daily_quality", "manufacturer_risk", "alerts"],
)
def test_small_batch_does_not_shuffle_state_or_catalog(
    spark, deliver, tmp_path, monkeypatch, name
):
    make_job, catalog_tables, *_ = ORDER_INDEPENDENT_JOBS.get(
        name, (notices.status_changes, [])
    )
    codes = [random.Random(seed).randbytes(16).hex() for seed in range(10_000)]
    catalog_records = [{"package_ndc": code, "product_ndc": code} for code in codes]
    catalog_dir = write_tables(
        tmp_path / "catalog", packages=catalog_records, products=catalog_records
    )
    with session_settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "20k",
            "spark.sql.shuffle.partitions": "2",
        },
    ):
        job = make_job(*read_tables(spark, catalog_dir, *catalog_tables))
        deliver(
            job,
            [
                update(update_id, 0, package_ndc=code, company_name=code)
                for update_id, code in enumerate(codes)
            ],
        )
        shuffle_row_counts = track_shuffle_row_counts(monkeypatch)
        deliver(
            job,
            *(
                [update(-day, day, "Resolved", package_ndc=codes[day])]
                for day in (1, 2)
            ),
        )
    assert 0 < max(shuffle_row_counts) < 10


def test_table_folder_count_stays_bounded_across_batches(spark, warehouse):
    job = StreamJob("ids", intake.first_deliveries, keep_ids)
    for batch_id in range(50):
        job.commit(
            warehouse, make_df(spark, "shortage_updates", update(batch_id, 0)), batch_id
        )
        assert len(warehouse.snapshot().tables["ids"].folders) <= 10
    assert_same_rows(warehouse.read("ids"), list(zip(range(50))))


def test_alerts_are_independent_of_batch_boundaries_and_duplicates(
    awkward_dir, warehouse, deliver
):
    updates = sorted(
        read_table_records(awkward_dir, "shortage_updates"),
        key=lambda row: (row["pulled_at"], row["update_id"]),
    )
    for start, end in [(0, 7), (0, 333), (100, len(updates))]:
        deliver(notices.status_changes(), updates[start:end])
    assert_same_rows(
        warehouse.read(notices.STATUS_ALERTS),
        run_sql(awkward_dir, streams_sql.STREAM_STATUS_CHANGES),
    )


def keep_ids(updates, release) -> None:
    release.append("ids", updates.select("update_id"))


def test_batch_failing_before_commit_is_retried_on_restart(warehouse, deliver):
    def fail_after_writing(updates, release):
        keep_ids(updates, release)
        raise OSError("lost")

    job = StreamJob("ids", intake.first_deliveries, keep_ids)
    deliver(job, [update(1, 0)])
    with pytest.raises(StreamingQueryException):
        deliver(replace(job, apply=fail_after_writing), [update(1, 0), update(2, 0)])
    assert collect_rows(warehouse.read("ids")) == [(1,)]
    deliver(job)
    assert_same_rows(warehouse.read("ids"), [(1,), (2,)])


def test_batch_failing_after_commit_is_not_reapplied(warehouse, deliver):
    class FailAfterCommitJob(StreamJob):
        def commit(self, *args):
            super().commit(*args)
            raise OSError("lost")

    with pytest.raises(StreamingQueryException):
        deliver(
            FailAfterCommitJob("ids", intake.first_deliveries, keep_ids), [update(1, 0)]
        )
    deliver(
        StreamJob("ids", intake.first_deliveries, keep_ids),
        [update(1, 0), update(2, 0)],
    )
    assert_same_rows(warehouse.read("ids"), [(1,), (2,)])


def test_updates_missing_key_or_timestamp_are_quarantined_once(warehouse, deliver):
    invalid_updates = [
        update(2, 1, package_ndc=None),
        update(3, 2, published_at=None),
        update(4, 3, initial_posting_date=None),
    ]
    deliver(notices.latest_notices(), [update(1, 0), *invalid_updates], invalid_updates)
    assert_same_rows(
        warehouse.read(notices.INVALID_UPDATES).select("update_id"), [(2,), (3,), (4,)]
    )
    assert collect_rows(
        warehouse.read(notices.LATEST_NOTICES).select("update_id", "update_count")
    ) == [(1, 1)]


def test_overdue_flag_is_cleared_by_late_update_and_set_by_elapsed_time(
    warehouse, deliver
):
    def get_overdue_ids(as_of: date) -> list[tuple]:
        return collect_rows(
            notices.get_overdue_notices(warehouse.snapshot(), as_of).select("update_id")
        )

    deliver(notices.silence_flags(), [update(1, 0), update(3, 60)])
    assert get_overdue_ids(date(2025, 5, 30)) == [(1,)]
    deliver(notices.silence_flags(), [update(2, 30)])
    assert get_overdue_ids(date(2025, 5, 30)) == []
    assert get_overdue_ids(date(2025, 5, 31)) == [(3,)]


def test_manufacturer_is_relabelled_then_removed_as_notices_resolve(
    spark, empty_dir, warehouse, deliver
):
    job = metrics.manufacturer_risk(read_table(spark, empty_dir, "packages"))
    steps = [
        (
            [update(1, 0), update(2, 0, package_ndc="2-2-2", company_name="ACME")],
            [("ACME", 2, 0)],
        ),
        ([update(3, 1, "Resolved", package_ndc="2-2-2")], [("Acme", 1, 0)]),
        ([update(4, 1, "Resolved")], []),
    ]
    for updates, expected in steps:
        deliver(job, updates)
        assert collect_rows(warehouse.read(metrics.LIVE_MANUFACTURER_RISK)) == expected


def test_replay_delivers_each_row_exactly_once_across_batches(
    spark, tiny_dir, warehouse
):
    updates = read_table(spark, tiny_dir, "shortage_updates")
    assert (
        min(
            batch_df.count()
            for batch_df in split_by_arrival_time(updates, "pulled_at", 3)
        )
        > updates.count() / 4
    )

    job = StreamJob("ids", lambda stream: stream, keep_ids)
    replay(job, updates, "pulled_at", warehouse)
    assert warehouse.snapshot().stream_batches == {"ids": 2}
    assert_same_rows(warehouse.read("ids"), updates.select("update_id"))
    with pytest.raises(ValueError, match="already run"):
        replay(job, updates, "pulled_at", warehouse)
