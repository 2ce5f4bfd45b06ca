"""Limit the size of the Arrow batches that Spark sends to Python workers, regardless of text length."""

from pyspark.sql import SparkSession

BATCH_BYTES = 3 << 20

_MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the session's Arrow batch size at ``BATCH_BYTES``, unless a limit is already configured.

    Executors hold several copies of a batch off-heap at once. The setting is not restored because DataFrames are
    evaluated lazily: Spark only reads it at execution time, after the operator has returned.
    """
    if spark.conf.get(_MAX_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_KEY, str(BATCH_BYTES))
