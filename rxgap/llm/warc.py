"""Write web pages to WARC archives and stream records back from them."""

import string
import uuid
from collections.abc import Iterator, Sequence
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, equal_null, length, lit, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rxgap.llm.arrays import lengths_to_offsets, split_batches
from rxgap.llm.exact_dedup import mark_duplicates
from rxgap.llm.task_files import list_files, open_file, write_task_files
from rxgap.llm.warc_records import format_sha1_digest, pack_record, read_records

# Extension headers for a record's page ID and, on revisit records, the ID of the page that stores the payload.
PAGE_ID_FIELD = "Page-ID"
REFERS_TO_PAGE_FIELD = "Refers-To-Page-ID"

RECORD_SCHEMA = """path string, offset bigint, record_type string, url string, headers map<string, string>,
    http_head string, payload binary, payload_bytes bigint, payload_sha1 string, problem string"""

# The WARC 1.1 profile URI for revisit records with an identical payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BATCH_BYTES = 4 << 20
_BATCH_RECORDS = 2_000


def write_warc(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 1000,
    captured_at: datetime | None = None,
    level: int = 4,
) -> DataFrame:
    """Write one record per (``page_id``, ``url``, ``html``) row and return its ``page_id``, ``offset`` and ``path``.

    The payload is the UTF-8 encoded HTML, or empty if null. Identical payloads of at least ``min_revisit_bytes``
    are deduplicated: the page with the largest ID is stored as a ``response`` and the rest as ``revisit`` records.
    Null IDs rank lowest, and duplicate rows each get a record. A null URL becomes ``about:blank``, and characters
    not allowed in a header are percent-encoded. Other columns are ignored, and empty input writes no files.
    ``level`` is the gzip compression level.
    """
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payload = (
        coalesce(col("html").cast("string"), lit("")).cast("binary").alias("payload")
    )
    url = col("url").cast("string").cast("binary").alias("url")
    rows = pages.select(col("page_id").cast("bigint"), url, payload)
    is_revisit = ~equal_null("page_id", "keep_id") & (
        length("payload") >= min_revisit_bytes
    )
    marked = mark_duplicates(rows, col("payload"), "page_id")
    records = marked.select(
        *rows.columns, when(is_revisit, col("keep_id")).alias("original")
    )

    def serialize(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[bytes, pa.RecordBatch]]:
        bytes_written = 0
        for batch in split_batches(batches, "payload", _BATCH_BYTES):
            members = [
                pack_record(*_build_page_record(warc_date, **page), level)
                for page in batch.to_pylist()
            ]
            offsets = bytes_written + lengths_to_offsets(
                [len(member) for member in members]
            )
            yield b"".join(members), pa.record_batch(
                {"page_id": batch["page_id"], "offset": offsets[:-1]}
            )
            bytes_written = offsets[-1]

    return write_task_files(
        records, folder, ".warc.gz", serialize, "page_id bigint, offset bigint"
    )


def read_warc(
    spark: SparkSession, paths: str | Sequence[str], payloads: bool = True
) -> DataFrame:
    """Read WARC archives from directories or glob patterns, returning one ``RECORD_SCHEMA`` row per record.

    Each archive is streamed by one task, one gzip member at a time, so memory use scales with the largest record
    rather than the file size. Blocks are framed by content length, and block and payload digests are verified.
    Invalid records are reported in ``problem``; they never fail the read and are never silently dropped.

    ``headers`` is keyed by lowercase name. Revisit records have a null ``payload`` but carry the size and SHA-1 of
    the original. If ``payloads`` is false, payloads are verified but returned as null. Empty files yield no rows.
    """
    schema = to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))

    def read_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records, buffered_bytes = [], 0
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            with open_file(path) as file:
                for record in read_records(file):
                    payload = record.get("payload") if payloads else None
                    records.append({**record, "path": path, "payload": payload})
                    buffered_bytes += len(payload or b"")
                    if buffered_bytes >= _BATCH_BYTES or len(records) >= _BATCH_RECORDS:
                        yield pa.RecordBatch.from_pylist(records, schema)
                        records, buffered_bytes = [], 0
        if records:
            yield pa.RecordBatch.from_pylist(records, schema)

    return list_files(spark, paths).mapInArrow(read_archives, RECORD_SCHEMA)


def _build_page_record(
    warc_date: str,
    page_id: int | None,
    url: bytes | None,
    payload: bytes,
    original: int | None,
) -> tuple[dict[str, str], bytes]:
    """Build the headers and block of a page's record: a revisit if ``original`` is set, otherwise a response."""
    digest = format_sha1_digest(payload)
    headers = {
        "WARC-Type": "response" if original is None else "revisit",
        "WARC-Record-ID": _build_record_id(warc_date, page_id, digest),
        "WARC-Date": warc_date,
        "WARC-Target-URI": quote(url or b"about:blank", safe=string.punctuation),
        "WARC-Payload-Digest": digest,
        "Content-Type": "application/http; msgtype=response",
    }
    if page_id is not None:
        headers[PAGE_ID_FIELD] = str(page_id)
    http_head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    if original is None:
        return headers, http_head.encode() + payload
    headers["WARC-Profile"] = _REVISIT_PROFILE
    headers["WARC-Refers-To"] = _build_record_id(warc_date, original, digest)
    headers[REFERS_TO_PAGE_FIELD] = str(original)
    return headers, http_head.encode()


def _build_record_id(warc_date: str, page_id: int | None, digest: str) -> str:
    """Build a deterministic record ID, so a revisit can reference its response without a lookup."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{warc_date}/{page_id}/{digest}').urn}>"
