"""Write flat token files and count the tokens per document by scanning for separators.

A token file contains only fixed-width ids, with an end-of-document id after each document and no header or index.
It can therefore be read from any multiple of that width, so a file of any size can be split across tasks.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    explode,
    lit,
    posexplode,
    sequence,
)

from rxgap.llm.arrays import list_array, list_view, slices_by_size
from rxgap.llm.documents import doc_id
from rxgap.llm.task_files import list_files, open_file, write_task_files
from rxgap.session import get_shuffle_partitions
from rxgap.sources.scratch import materialize

BLOCK_TOKENS = 4 << 20


def write_token_files(
    encoded_docs: DataFrame, folder: str, separator: int, dtype: str = "<u2"
) -> DataFrame:
    """Write each row's ``token_ids`` followed by ``separator``, and return its ``doc_id``, ``ordinal`` and ``path``.

    A null list is written as an empty document. The job fails if a token id is null, equals the separator or does
    not fit ``dtype``, since the file could not be read back.
    """
    limits = _validate_token_dtype(dtype, separator)

    def serialize(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[bytes, pa.RecordBatch]]:
        docs_written = 0
        for batch in batches:
            all_ids, offsets = list_view(batch["token_ids"])
            for block_slice in slices_by_size(np.diff(offsets), BLOCK_TOKENS):
                ids = all_ids[offsets[block_slice.start] : offsets[block_slice.stop]]
                if not np.all(
                    (ids >= limits.min) & (ids <= limits.max) & (ids != separator)
                ):
                    raise ValueError(
                        f"token ids must fit {dtype} and differ from the separator {separator}"
                    )
                content = np.insert(
                    ids.astype(dtype),
                    offsets[1:][block_slice] - offsets[block_slice.start],
                    separator,
                )
                ordinals = docs_written + np.arange(block_slice.start, block_slice.stop)
                yield content.tobytes(), pa.record_batch(
                    {"doc_id": batch["doc_id"][block_slice], "ordinal": ordinals}
                )
            docs_written += len(batch)

    doc_tokens = encoded_docs.select(doc_id(), "token_ids")
    return write_task_files(
        doc_tokens, folder, ".tokens", serialize, "doc_id bigint, ordinal bigint"
    )


def count_tokens(
    spark: SparkSession,
    paths: str | Sequence[str],
    separator: int,
    dtype: str = "<u2",
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Return ``path``, ``ordinal``, ``first_token``, ``n_tokens`` and ``terminated`` for each document in the files.

    Tasks scan blocks of ``block_tokens`` for separators. A prefix scan over one summary row per block then computes
    how many documents precede each block and where its first document starts, which may be many blocks earlier.

    Ordinals and positions are zero-based within each file, and ``n_tokens`` excludes the separator. Two consecutive
    separators delimit an empty document. Data after the last separator is a document with ``terminated`` false; the
    bytes of a truncated token belong to it but are not counted. An empty file has no documents.
    """
    token_bytes = _validate_token_dtype(dtype, separator).bits // 8
    block_bytes = block_tokens * token_bytes
    files = list_files(spark, paths).filter(col("length") > 0)
    blocks = files.withColumn(
        "offset", explode(sequence(lit(0), col("length") - 1, lit(block_bytes)))
    )

    def find_separators(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (block for batch in batches for block in batch.to_pylist()):
            offset = block["offset"]
            size = min(block_bytes, block["length"] - block["offset"])
            with open_file(block["path"]) as file:
                tokens = np.frombuffer(
                    file.read_at(size, offset), dtype, size // token_bytes
                )
            ends = np.flatnonzero(tokens == separator)
            is_truncated = offset + size == block["length"] and bool(
                size % token_bytes or tokens[-1] != separator
            )
            ends = offset // token_bytes + (
                np.append(ends, len(tokens)) if is_truncated else ends
            )
            summary = {
                "path": [block["path"]],
                "offset": [offset],
                "is_cut": [is_truncated],
                "found": [len(ends)],
            }
            yield pa.record_batch(
                {
                    **summary,
                    "last": [ends.max(initial=-1)],
                    "ends": list_array(ends, [0, len(ends)]),
                }
            )

    schema = "path string, offset bigint, is_cut boolean, found bigint, last bigint, ends array<bigint>"
    repartitioned = blocks.repartition(get_shuffle_partitions(spark), "path", "offset")
    return _merge_block_boundaries(
        materialize(repartitioned.mapInArrow(find_separators, schema))
    )


def _merge_block_boundaries(blocks: DataFrame) -> DataFrame:
    preceding_window = (
        Window.partitionBy("path")
        .orderBy("offset")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_stats = blocks.select(
        "path",
        "offset",
        coalesce(F.sum("found").over(preceding_window), lit(0)).alias("found_before"),
        coalesce(F.max("last").over(preceding_window), lit(-1)).alias("last_before"),
    )
    previous_ends = F.slice(
        array_prepend("ends", col("last_before")), 1, F.size("ends")
    )
    joined = blocks.join(prefix_stats, ["path", "offset"]).withColumn(
        "previous", previous_ends
    )
    documents = joined.select(
        "*", posexplode(arrays_zip("previous", "ends")).alias("place", "between")
    )
    return documents.select(
        "path",
        (col("found_before") + col("place")).alias("ordinal"),
        (col("between.previous") + 1).alias("first_token"),
        (col("between.ends") - col("between.previous") - 1).alias("n_tokens"),
        (~col("is_cut") | (col("place") < col("found") - 1)).alias("terminated"),
    )


def _validate_token_dtype(dtype: str, separator: int) -> np.iinfo:
    limits = np.iinfo(dtype)
    if not limits.min <= separator <= limits.max:
        raise ValueError(f"the separator {separator} does not fit {dtype}")
    return limits
