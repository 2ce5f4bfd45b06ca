"""Streaming file I/O from within tasks, for binary formats that Spark has no reader or writer for."""

import uuid
from collections.abc import Callable, Iterator, Sequence
from itertools import chain

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from rxgap.llm.batches import limit_arrow_batch_size
from rxgap.sources.files import Folder
from rxgap.sources.locations import resolve_filesystem
from rxgap.sources.scratch import materialize

Serializer = Callable[
    [Iterator[pa.RecordBatch]], Iterator[tuple[bytes, pa.RecordBatch]]
]


def list_files(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """List the ``path`` and ``length`` of files in the given folders or glob patterns, without reading content."""
    files = spark.read.format("binaryFile").load(
        paths if isinstance(paths, str) else list(paths)
    )
    return files.select("path", "length")


def open_file(location: str) -> pa.NativeFile:
    """Open a file for random-access reads, without decompression."""
    file_system, path = resolve_filesystem(location)
    return file_system.open_input_file(path)


def write_task_files(
    df: DataFrame, folder: str, suffix: str, serialize: Serializer, manifest_schema: str
) -> DataFrame:
    """Write one file per non-empty partition to ``folder``, and return a manifest of their contents.

    ``serialize`` converts batches to bytes and manifest rows, to which a ``path`` column is added. Raises
    ``FileExistsError`` if the folder already contains part files with this suffix.

    Each task attempt writes its own hidden staging file. The files listed in the manifest are renamed to their final
    paths only after the whole manifest is materialized. A file and its manifest rows therefore always come from the
    same attempt, even if a lost or speculative attempt keeps running. A job that fails while writing leaves no
    visible output and is safe to rerun.
    """
    target = Folder(df.sparkSession, folder)
    if target.find(f"part-*{suffix}"):
        raise FileExistsError(f"{target.location} already holds {suffix} files")
    target.make_folder("")
    location = target.location

    def write_staging_file(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        parts = serialize(batches)
        if (first := next(parts, None)) is None:
            return
        path = f"{location}/part-{TaskContext.get().partitionId():06d}{suffix}"
        staging_location = f"{location}/_{uuid.uuid4().hex}"
        file_system, staging_path = resolve_filesystem(staging_location)
        with file_system.open_output_stream(staging_path, compression=None) as stream:
            for content, entries in chain([first], parts):
                stream.write(content)
                entries_with_path = entries.append_column(
                    "path", pa.repeat(path, len(entries))
                )
                yield entries_with_path.append_column(
                    "draft", pa.repeat(staging_location, len(entries))
                )

    limit_arrow_batch_size(df.sparkSession)
    manifest = materialize(
        df.mapInArrow(
            write_staging_file, f"{manifest_schema}, path string, draft string"
        )
    )
    files = manifest.select("path", "draft").distinct()
    repartitioned = files.repartition(
        df.sparkSession.sparkContext.defaultParallelism, "path"
    )
    repartitioned.mapInArrow(_commit_files, files.schema).write.format("noop").mode(
        "append"
    ).save()
    return manifest.drop("draft")


def _commit_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rename each staging file (``draft``) to its final ``path``, unless an earlier attempt already committed it."""
    for batch in batches:
        for file in batch.to_pylist():
            (file_system, staging_path), (_, path) = resolve_filesystem(
                file["draft"]
            ), resolve_filesystem(file["path"])
            if not file_system.get_file_info(path).is_file:
                file_system.move(staging_path, path)
        yield batch
