"""Utilities for writing streams to a warehouse with exactly-once semantics."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from rxgap.operators.joins import null_safe_semi_join, salted_lookup_join
from rxgap.session import session_settings
from rxgap.sources.scratch import materialize, scratch_scope
from rxgap.sources.warehouse import Release, Warehouse

# State grows with the data, so default to RocksDB with changelog checkpointing. Session settings take precedence.
STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Maximum files per micro-batch, which bounds the batch size when catching up after downtime.
MAX_BATCH_FILES = 1000


def read_inbox(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    max_files: int | None = MAX_BATCH_FILES,
) -> DataFrame:
    """Read a folder of Parquet files as a stream, with at most ``max_files`` per micro-batch."""
    reader = spark.readStream.schema(schema)
    return (
        reader.option("maxFilesPerTrigger", max_files) if max_files else reader
    ).parquet(folder)


def get_distinct_keys(batch: DataFrame, *columns: str) -> DataFrame:
    """Return a materialized batch's distinct keys, also materialized so that join planning uses their actual size."""
    return materialize(batch.select(*columns).distinct())


def join_package_details(
    batch: DataFrame, catalog: DataFrame, row_id: str
) -> DataFrame:
    """Join a materialized batch to the catalog, first filtering the catalog to the batch's packages."""
    return salted_lookup_join(
        batch,
        null_safe_semi_join(catalog, get_distinct_keys(batch, "package_ndc")),
        "package_ndc",
        row_id=row_id,
    )


@dataclass(frozen=True)
class StreamJob:
    """A streaming job: ``prepare`` transforms the stream, and ``apply`` writes one micro-batch of its output.

    A batch's writes are committed atomically with its batch ID. This makes commits idempotent: a batch
    that Spark replays after a restart is recognized by its ID and is not applied again.
    """

    name: str
    prepare: Callable[[DataFrame], DataFrame]
    apply: Callable[[DataFrame, Release], None]
    output_mode: str = "append"

    def start(
        self,
        stream: DataFrame,
        warehouse: Warehouse,
        trigger_interval: str | None = None,
        partitions: int | None = None,
    ) -> StreamingQuery:
        """Start or resume the job. It runs at ``trigger_interval`` (e.g. ``"1 minute"``), or until caught up if unset.

        The first start permanently fixes the number of state ``partitions``, which defaults to the session's
        number of shuffle partitions.
        """
        spark = stream.sparkSession
        settings = {
            key: spark.conf.get(key, value) for key, value in STATE_DEFAULTS.items()
        }
        if partitions:
            settings["spark.sql.shuffle.partitions"] = str(partitions)
        writer = (
            self.prepare(stream)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", warehouse.root.path(f"_streams/{self.name}"))
            .trigger(
                **(
                    {"processingTime": trigger_interval}
                    if trigger_interval
                    else {"availableNow": True}
                )
            )
            .foreachBatch(partial(self.commit, warehouse))
        )
        with session_settings(spark, settings):
            return writer.start()

    def commit(self, warehouse: Warehouse, batch: DataFrame, batch_id: int) -> None:
        """Apply and publish one micro-batch, unless it is already committed."""
        if warehouse.snapshot().stream_batches.get(self.name, -1) >= batch_id:
            # Spark commits state as rows are computed, so a replayed batch must still be fully evaluated.
            batch.write.format("noop").mode("append").save()
            return
        # Stateful streams disable adaptive query execution, but the batch's joins need it to handle skew.
        aqe_settings = session_settings(
            batch.sparkSession, {"spark.sql.adaptive.enabled": "true"}
        )
        with aqe_settings, scratch_scope(
            warehouse.spark
        ), warehouse.release() as release:
            self.apply(batch, release)
            release.stream_batches[self.name] = batch_id
