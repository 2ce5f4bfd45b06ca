"""Suffix-array deduplication: remove every passage that already appears in an earlier document.

A single suffix array over the whole corpus would not fit in memory, so the corpus is indexed with many small ones
that together find every duplicate:

1. Documents are hash-partitioned into *chunks*. Anchors are counted per chunk to find shared ones (see ``anchors``).
2. The fragments around shared anchors are shuffled by route. For each batch of complete routes, a suffix array and
   a Burrows-Wheeler transform are built to find the repeated windows (see ``bwt``).
3. A very frequent anchor is split across several routes. The first occurrences of windows on each route are compared
   across routes in a second pass of step 2, keyed by their full content.
4. The duplicate spans are shuffled back to their chunks and removed.

The texts are shuffled once, and that shuffle is read in steps 1, 2 and 4. Task memory scales with the chunk size
and the longest document.
"""

import math
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit, pmod, xxhash64

from rxgap.llm.anchors import AnchorRouter, hash_windows
from rxgap.llm.arrays import (
    binary_array,
    lengths_to_offsets,
    byte_view,
    list_array,
    get_parent_indices,
    concat_ranges,
    find_run_offsets,
    slices_by_size,
)
from rxgap.llm.bwt import find_repeats
from rxgap.llm.documents import doc_id, text_or_empty

# A task needs up to 20x its chunk size in memory.
MIN_CHUNK_BYTES = 4 << 20
MAX_CHUNK_BYTES = 32 << 20
MAX_RUNS_PER_ROUTE = 1024

# Up to this size, suffix array sorting fits in the CPU cache. A larger route is indexed on its own.
_INDEX_BYTES = 1 << 16
_CHUNKS_PER_BUCKET = 4
_TEXT_BYTES_PER_COUNT_ROW = 256

_COUNTS = (
    "bucket bigint, chunk bigint, fingerprints binary, zones binary, tallies binary"
)
_ROUTES = "chunk bigint, keys binary, routes binary"
# Rows with content are fragments still to be checked for duplicates; rows with null content are spans to remove.
_FRAGMENTS = """route bigint, chunk bigint, start bigint, size bigint, document bigint, provisional boolean,
    content binary"""
_RESULT = "doc_id bigint, n_bytes bigint, removed array<struct<start: bigint, end: bigint>>, kept binary"


class _Chunk(NamedTuple):
    """A chunk's concatenated texts, in an order that is deterministic across steps and task attempts."""

    number: int
    ids: pa.ChunkedArray
    data: np.ndarray
    bounds: np.ndarray


def remove_repeated_passages(
    docs: DataFrame, min_length: int = 50, max_chunk_bytes: int = MAX_CHUNK_BYTES
) -> DataFrame:
    """Remove duplicate substrings, returning ``doc_id``, ``n_bytes``, ``removed`` and ``kept`` for each row.

    A byte of the UTF-8 text is removed if it lies in a substring of ``min_length`` bytes that also occurs in a
    document with a smaller id. Substrings are matched against the original input and never cross documents.
    ``removed`` lists the maximal removed spans (``start``, ``end``). ``kept`` holds the remaining bytes, and is
    binary because a span boundary may fall inside a multi-byte character.

    Null text is treated as empty. Null ids sort last, and rows that share an id are not deduplicated against each
    other. Other columns are dropped, and empty input gives empty output. ``max_chunk_bytes`` trades task memory
    against shuffle size, and never changes the result.
    """
    if min_length < 1 or max_chunk_bytes < 1:
        raise ValueError("min_length and max_chunk_bytes must be positive")
    texts = docs.select(doc_id(), text_or_empty().cast("binary").alias("text"))
    total_bytes = texts.agg(F.sum(length("text") + min_length)).first()[0] or 0
    chunk_bytes = min(choose_chunk_bytes(total_bytes), max_chunk_bytes)
    n_chunks = max(
        total_bytes // chunk_bytes + 1,
        2 * docs.sparkSession.sparkContext.defaultParallelism,
    )
    router = AnchorRouter(
        min_length,
        min_length * 3 // 5 or 1,
        n_chunks // _CHUNKS_PER_BUCKET + 1,
        MAX_RUNS_PER_ROUTE,
    )

    def group_by_chunk() -> GroupedData:
        # Re-alias the columns on each call, because columns shared by both sides of a cogroup are ambiguous.
        chunk = pmod(xxhash64("doc_id", "text"), lit(n_chunks)).alias("chunk")
        return texts.select(
            chunk, *(col(name).alias(name) for name in texts.columns)
        ).groupBy("chunk")

    def count_anchors(rows: pa.Table) -> pa.Table:
        chunk = _load_chunk(rows)
        return router.count_anchors(
            chunk.number, router.find_runs(chunk.data, chunk.bounds)
        )

    def extract_fragments(rows: pa.Table, routes: pa.Table) -> pa.Table:
        chunk = _load_chunk(rows)
        doc_ids = np.asarray(chunk.ids.fill_null(np.iinfo(np.int64).max))
        runs = router.find_runs(chunk.data, chunk.bounds)
        return router.cut_fragments(chunk.number, chunk.data, runs, doc_ids, routes)

    def detect_duplicates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows in _batch_by_route(batches):
            yield from rows.filter(rows["content"].is_null()).to_batches()
            yield from _find_duplicate_spans(
                rows.filter(rows["content"].is_valid()), min_length
            ).to_batches()

    anchor_counts = group_by_chunk().applyInArrow(count_anchors, _COUNTS)
    routes = anchor_counts.groupBy("bucket").applyInArrow(
        lambda bucket: router.assign_routes(bucket), _ROUTES
    )
    fragments = (
        group_by_chunk()
        .cogroup(routes.groupBy("chunk"))
        .applyInArrow(extract_fragments, _FRAGMENTS)
    )
    for _ in range(2):
        # A total sort order ensures that a retried task builds the same batches and routes every row identically.
        routed = fragments.repartition("route").sortWithinPartitions(
            "route", "chunk", "start"
        )
        fragments = routed.mapInArrow(detect_duplicates, _FRAGMENTS)
    spans = fragments.select("chunk", "start", "size")
    return (
        group_by_chunk()
        .cogroup(spans.groupBy("chunk"))
        .applyInArrow(_remove_spans, _RESULT)
    )


def choose_chunk_bytes(corpus_bytes: int) -> int:
    """Choose a chunk size in bytes for the given corpus size.

    Every chunk sends a row of counts to every bucket, so the row count is quadratic in the number of chunks. Scaling
    chunks with the square root of the corpus size keeps the row count linear in the text size and avoids tiny rows.
    """
    return max(
        MIN_CHUNK_BYTES,
        math.isqrt(corpus_bytes * _TEXT_BYTES_PER_COUNT_ROW // _CHUNKS_PER_BUCKET),
    )


def _load_chunk(rows: pa.Table) -> _Chunk:
    rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
    return _Chunk(rows["chunk"][0].as_py(), rows["doc_id"], *byte_view(rows["text"]))


def _batch_by_route(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rebatch rows sorted by route into tables of about ``_INDEX_BYTES``, without splitting any route."""
    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        buffered.append(batch)
        if batch["route"][-1] != buffered[0]["route"][0]:
            rows = pa.Table.from_batches(buffered)
            route_starts = find_run_offsets(np.asarray(rows["route"]))[:-1]
            sizes = np.asarray(rows["size"]) * np.asarray(rows["content"].is_valid())
            for route_slice in slices_by_size(
                np.diff(lengths_to_offsets(sizes)[route_starts]), _INDEX_BYTES
            ):
                yield rows[
                    route_starts[route_slice.start] : route_starts[route_slice.stop]
                ]
            buffered = rows[route_starts[-1] :].to_batches()
    if buffered:
        yield pa.Table.from_batches(buffered)


def _find_duplicate_spans(fragments: pa.Table, window_size: int) -> pa.Table:
    """Return the spans of repeated windows, plus the unmatched windows of provisional fragments for rechecking."""
    data, offsets = byte_view(fragments["content"])
    window_offsets = lengths_to_offsets(np.diff(offsets) - window_size + 1)
    fragment_indices = get_parent_indices(window_offsets)
    local_offsets = np.arange(window_offsets[-1]) - window_offsets[fragment_indices]
    is_repeated = _flag_repeated_windows(
        fragments, np.diff(window_offsets), window_size
    )

    def build_span_columns(
        first_windows: np.ndarray, sizes: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Build the location columns for spans that start at the given window indices."""
        locations = {
            name: np.asarray(fragments[name])[fragment_indices[first_windows]]
            for name in ("chunk", "start", "document")
        }
        locations["start"] += local_offsets[first_windows]
        return locations | {"size": sizes, "provisional": np.zeros(len(sizes), bool)}

    run_offsets = find_run_offsets(fragment_indices, is_repeated)
    is_span = is_repeated[run_offsets[:-1]]
    spans = build_span_columns(
        run_offsets[:-1][is_span], np.diff(run_offsets)[is_span] + window_size - 1
    )
    spans |= {
        "route": spans["chunk"] << 32 | spans["start"],
        "content": pa.nulls(is_span.sum(), pa.binary()),
    }

    unresolved = np.flatnonzero(
        ~is_repeated & np.asarray(fragments["provisional"])[fragment_indices]
    )
    starts = offsets[fragment_indices[unresolved]] + local_offsets[unresolved]
    sizes = np.full(len(unresolved), window_size)
    to_recheck = build_span_columns(unresolved, sizes)
    to_recheck["route"] = hash_windows(data, window_size, starts).view(np.int64)
    to_recheck["content"] = binary_array(
        data[concat_ranges(starts, sizes)], lengths_to_offsets(sizes)
    )
    return pa.concat_tables(
        [pa.table(rows).select(fragments.column_names) for rows in (spans, to_recheck)]
    )


def _flag_repeated_windows(
    fragments: pa.Table, window_counts: np.ndarray, window_size: int
) -> np.ndarray:
    """Flag each fragment window that also occurs in a document with a smaller id.

    Routes with a single fragment are not indexed, and identical fragments are indexed only once.
    """
    route_sizes = np.diff(find_run_offsets(np.asarray(fragments["route"])))
    is_indexed = np.repeat(route_sizes > 1, route_sizes)
    encoded = (
        fragments["content"].filter(is_indexed).combine_chunks().dictionary_encode()
    )
    content_indices = np.asarray(encoded.indices)
    doc_ids = np.asarray(fragments["document"])[is_indexed]
    min_doc_ids = np.full(len(encoded.dictionary), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, content_indices, doc_ids)
    text, offsets = byte_view(encoded.dictionary)
    has_match = find_repeats(text, offsets, min_doc_ids, window_size)[
        concat_ranges(offsets[content_indices], window_counts[is_indexed])
    ]
    is_repeated = np.zeros(window_counts.sum(), bool)
    is_repeated[np.repeat(is_indexed, window_counts)] = has_match | np.repeat(
        doc_ids > min_doc_ids[content_indices], window_counts[is_indexed]
    )
    return is_repeated


def _remove_spans(rows: pa.Table, spans: pa.Table) -> pa.Table:
    """Merge a chunk's adjacent or overlapping spans and remove them from its texts."""
    chunk = _load_chunk(rows)
    spans = spans.sort_by("start")
    starts = np.asarray(spans["start"])
    running_max_end = np.maximum.accumulate(starts + np.asarray(spans["size"]))
    group_ids = np.cumsum(starts > np.append(0, running_max_end)[:-1])
    group_offsets = find_run_offsets(
        group_ids, np.searchsorted(chunk.bounds, starts, "right")
    )
    starts = starts[group_offsets[:-1]]
    ends = running_max_end[group_offsets[1:] - 1]
    boundaries = np.concatenate(
        [[0], np.column_stack([starts, ends]).ravel(), chunk.bounds[-1:]]
    )
    retained_bytes = chunk.data[
        np.repeat(np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries))
    ]
    span_offsets = np.searchsorted(starts, chunk.bounds)
    doc_starts = chunk.bounds[get_parent_indices(span_offsets)]
    removed_spans = pa.StructArray.from_arrays(
        [starts - doc_starts, ends - doc_starts], ["start", "end"]
    )
    return pa.table(
        {
            "doc_id": chunk.ids,
            "n_bytes": np.diff(chunk.bounds),
            "removed": list_array(removed_spans, span_offsets),
            "kept": binary_array(
                retained_bytes,
                chunk.bounds - lengths_to_offsets(ends - starts)[span_offsets],
            ),
        }
    )
