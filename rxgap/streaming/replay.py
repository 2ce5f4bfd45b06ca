"""Backfill a streaming job by replaying historical data in arrival order."""

import json
import operator

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, percentile_approx, unix_micros

from rxgap.operators.slices import SLICE_COLUMN, with_slice
from rxgap.sources.scratch import materialize, scratch_scope
from rxgap.sources.warehouse import Warehouse
from rxgap.streaming.job import StreamJob, read_inbox

# Target rows per state partition in a backfill, with a minimum of one partition per core.
ROWS_PER_PARTITION = 5_000_000
# Target rows per batch, so that a longer history produces more batches rather than larger ones.
ROWS_PER_BATCH = 100_000_000


def split_by_arrival_time(
    history: DataFrame, arrival_column: str, num_batches: int
) -> list[DataFrame]:
    """Split ``history`` by arrival time into at most ``num_batches`` consecutive batches of similar size."""
    arrival_micros = unix_micros(arrival_column)
    quantiles = percentile_approx(
        arrival_micros, [i / num_batches for i in range(1, num_batches + 1)]
    )
    boundaries = sorted(set(history.agg(quantiles).first()[0] or []))[:-1]
    with_arrival = history.withColumn("_arrival", arrival_micros)
    sliced = with_slice(
        with_arrival,
        ["_arrival"],
        [json.dumps({"_arrival": boundary}) for boundary in boundaries],
        passes=operator.gt,
    )
    # Materialize partitioned by batch to avoid rescanning the history for each one.
    partitioned = materialize(
        sliced.withColumnRenamed(SLICE_COLUMN, "delivery").drop("_arrival"),
        partition_by="delivery",
    )
    return [
        partitioned.filter(col("delivery") == i).drop("delivery")
        for i in range(len(boundaries) + 1)
    ]


def get_inbox_folder(warehouse: Warehouse, job: StreamJob) -> str:
    """Return the input folder that ``replay`` uses for a job. Live data can be written there after the backfill."""
    return warehouse.root.path(f"inbox/{job.name}")


def replay(
    job: StreamJob,
    history: DataFrame,
    arrival_column: str,
    warehouse: Warehouse,
    min_batches: int = 3,
) -> None:
    """Replay ``history`` through a new job, targeting at least ``min_batches`` batches and restarting between them."""
    if job.name in warehouse.snapshot().stream_batches:
        raise ValueError(
            f"{job.name} has already run in this warehouse; a backfill needs a new one"
        )
    inbox = get_inbox_folder(warehouse, job)
    row_count = history.count()
    partitions = max(
        warehouse.spark.sparkContext.defaultParallelism, row_count // ROWS_PER_PARTITION
    )
    with scratch_scope(warehouse.spark):
        for batch in split_by_arrival_time(
            history, arrival_column, max(min_batches, row_count // ROWS_PER_BATCH)
        ):
            batch.write.mode("append").parquet(inbox)
            # The files of a batch are unordered, so they must be read in a single micro-batch.
            stream = read_inbox(warehouse.spark, inbox, history.schema, max_files=None)
            job.start(stream, warehouse, partitions=partitions).awaitTermination()
