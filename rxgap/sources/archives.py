"""Readers for the product and shortage exports: JSON documents with a ``results`` array, usually zipped.

Archives are rows of ``file_name``, ``dataset`` and ``content``. Parsing them produces *entries*: one row per
record, with its ``file_name``, its 1-based ``position`` and its fields in a ``product`` or ``notice``
struct, plus one row per unreadable archive, with the error message in ``problem``.
"""

from functools import partial

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, lit, struct
from pyspark.sql.pandas.types import from_arrow_schema

from rxgap.operators.reshape import repartition_for_parallelism
from rxgap.schemas import PRODUCT_DATASET, SHORTAGE_DATASET
from rxgap.sources import json_records, unzip

# Pickle these modules by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(json_records)
cloudpickle.register_pickle_by_value(unzip)


def read_archive_files(spark: SparkSession, path: str, dataset: str) -> DataFrame:
    """Load zip files from a file path, directory or glob as archive rows tagged with ``dataset``."""
    parent_dir, _, basename = path.rpartition("/")
    # Pass globs via pathGlobFilter: with a glob as the path, Spark finds the files but logs a spurious error.
    load_path, pattern = (
        (parent_dir or ".", basename) if "*" in basename else (path, "*.zip")
    )
    files_df = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", pattern)
        .load(load_path)
    )
    return files_df.select(
        col("path").alias("file_name"),
        lit(dataset).alias("dataset"),
        col("modificationTime").alias("fetched_at"),
        "content",
    )


def read_archives(archives_df: DataFrame) -> DataFrame:
    """Parse a batch or streaming DataFrame of archives into entries."""
    return _repartition_archives(archives_df).mapInArrow(
        unzip.archive_entries, from_arrow_schema(unzip.ENTRY_SCHEMA)
    )


def read_documents(spark: SparkSession, path: str, dataset: str) -> DataFrame:
    """Parse a dataset's uncompressed JSON documents into entries. A malformed document fails the job."""
    files_df = spark.read.format("binaryFile").load(path).select("path", "length")
    return files_df.mapInArrow(
        partial(unzip.document_entries, dataset=dataset),
        from_arrow_schema(unzip.ENTRY_SCHEMA),
    )


def extract_documents(archives_df: DataFrame, folder: str) -> DataFrame:
    """Return a status row per archive. Evaluating the result writes valid documents to ``folder/<dataset>/``."""
    extract = partial(unzip.extract_documents, folder=folder)
    return _repartition_archives(archives_df).mapInArrow(
        extract, from_arrow_schema(unzip.REPORT_SCHEMA)
    )


def product_records(entries: DataFrame) -> DataFrame:
    """Select the product records from ``entries``, preserving arrays and nested packaging."""
    return _filter_valid_records(entries, PRODUCT_DATASET).select(
        "file_name", "position", "product.*"
    )


def shortage_records(entries: DataFrame) -> DataFrame:
    """Select the shortage notices from ``entries``."""
    return _filter_valid_records(entries, SHORTAGE_DATASET).select(
        "file_name", "position", "notice.*"
    )


def get_unreadable_archives(entries: DataFrame) -> DataFrame:
    """Return the archives that could not be read, with the error message for each."""
    return entries.where(isnotnull("problem")).select("file_name", "dataset", "problem")


def with_record_no(records_df: DataFrame) -> DataFrame:
    """Add a ``record_no`` sort key that orders records by file name, then position."""
    return records_df.withColumn("record_no", struct("file_name", "position"))


def _filter_valid_records(entries: DataFrame, dataset: str) -> DataFrame:
    return entries.where((col("dataset") == dataset) & isnull("problem"))


def _repartition_archives(archives_df: DataFrame) -> DataFrame:
    return repartition_for_parallelism(
        archives_df.select("file_name", "dataset", "content"), "file_name"
    )
