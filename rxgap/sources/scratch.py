"""Scratch storage in the cluster's shared directory, configured by ``spark.checkpoint.dir``."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, count_if

from rxgap.sources.files import TemporaryFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scope: ContextVar[TemporaryFolder | None] = ContextVar("scratch_scope", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the shared checkpoint directory. It must be configured unless Spark is running in local mode."""
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="rxgap-"))
    return spark.sparkContext.getCheckpointDir()


def new_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared directory. Data written there persists after the application exits."""
    return f"{get_shared_folder(spark).rstrip('/')}/rxgap-{purpose}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete tables materialized within the block when it exits, rather than on application exit."""
    scratch_dir = TemporaryFolder(spark, get_shared_folder(spark))
    token = _scope.set(scratch_dir)
    try:
        yield
    finally:
        _scope.reset(token)
        scratch_dir.remove()


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique shared path, cleaned up when the current scope exits, or on application exit if unscoped."""
    return (
        _scope.get() or _get_application_folder(spark, get_shared_folder(spark))
    ).path(uuid.uuid4().hex)


def materialize(df: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Write a DataFrame to a temporary Parquet table and read it back, so that it is computed only once.

    Unlike caching, this survives executor loss, truncates the lineage, and gives the optimizer accurate
    size statistics for choosing join strategies.
    """
    spark = df.sparkSession
    scratch_path = new_scratch_path(spark)
    df.write.parquet(scratch_path, partitionBy=partition_by)
    return spark.read.schema(df.schema).parquet(scratch_path)


def materialize_counting(
    df: DataFrame, condition: Column | None = None
) -> tuple[DataFrame, int]:
    """Materialize a DataFrame and count its rows, or only those matching ``condition``, in a single pass."""
    observation = Observation()
    count_expr = count("*") if condition is None else count_if(condition)
    materialized_df = materialize(df.observe(observation, count_expr.alias("rows")))
    return materialized_df, observation.get["rows"]


@cache
def _get_application_folder(spark: SparkSession, parent_dir: str) -> TemporaryFolder:
    return TemporaryFolder(spark, parent_dir)
