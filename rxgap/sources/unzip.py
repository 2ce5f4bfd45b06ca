"""Unzip and parse export files in executor tasks, the only step for which Spark has no built-in reader.

Each document is streamed twice: first to validate it in full, so that a corrupt one never yields partial results,
then to read its records. A task holds the compressed archive and one record batch in memory, never the whole document.
"""

import io
import re
import shutil
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import islice
from typing import BinaryIO, NamedTuple, TextIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql.pandas.types import to_arrow_type

from rxgap.schemas import (
    PRODUCT_DATASET,
    PRODUCT_RECORD,
    SHORTAGE_DATASET,
    SHORTAGE_RECORD,
)
from rxgap.sources.json_records import (
    ResultsMetadata,
    validate_document,
    make_converter,
    read_results,
)
from rxgap.sources.locations import resolve_filesystem

ENTRY_SCHEMA = pa.schema(
    {
        "file_name": pa.string(),
        "dataset": pa.string(),
        "position": pa.int64(),
        "problem": pa.string(),
        "product": to_arrow_type(PRODUCT_RECORD),
        "notice": to_arrow_type(SHORTAGE_RECORD),
    }
)

REPORT_SCHEMA = pa.schema(
    {
        "file_name": pa.string(),
        "dataset": pa.string(),
        "readable": pa.bool_(),
        "member_name": pa.string(),
        "json_bytes": pa.int64(),
        "record_count": pa.int64(),
        "problem": pa.string(),
    }
)

_RECORD_COLUMNS = {PRODUCT_DATASET: "product", SHORTAGE_DATASET: "notice"}
_BATCH_ROWS = 1024


class UnreadableArchive(Exception):
    """Raised when an archive is corrupt or does not contain exactly one valid export document."""


class Document(NamedTuple):
    """A validated export document. Each call to ``open`` returns a new stream positioned at the start."""

    name: str
    size: int
    open: Callable[[], BinaryIO]
    results: ResultsMetadata

    def records(self) -> Iterator[dict]:
        """Yield the records in the document's ``results`` array."""
        with _as_text(self.open()) as stream:
            yield from read_results(stream, self.results)


def open_archive(content: bytes | None) -> Document:
    """Validate and return the archive's single JSON member. Other members are never decompressed or validated."""
    if content is None:
        raise UnreadableArchive("no content")
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        members = [
            member for member in archive.infolist() if member.filename.endswith(".json")
        ]
        if len(members) != 1:
            raise UnreadableArchive(f"{len(members)} JSON members instead of one")
        return _load_validated_document(
            members[0].filename, members[0].file_size, partial(archive.open, members[0])
        )
    except (UnreadableArchive, MemoryError):
        raise
    except Exception as error:
        # Corruption can raise many exception types, depending on its location and the compression codec.
        raise UnreadableArchive(f"not an intact zip: {error}") from error


def archive_entries(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Parse archives in ``mapInArrow``, emitting one row per record and one error row per unreadable archive."""

    def generate_entries() -> Iterator[dict]:
        for source, content in _iter_archives(batches):
            try:
                yield from _iter_entries(source, open_archive(content))
            except UnreadableArchive as error:
                yield {**source, "problem": str(error)}

    return _to_record_batches(generate_entries(), ENTRY_SCHEMA)


def document_entries(
    batches: Iterable[pa.RecordBatch], dataset: str
) -> Iterator[pa.RecordBatch]:
    """Parse the JSON file at each ``path`` in ``mapInArrow``, emitting one row per record. Raises if malformed."""

    def generate_entries() -> Iterator[dict]:
        for file in (file for batch in batches for file in batch.to_pylist()):
            file_system, path = resolve_filesystem(file["path"])
            document = _load_validated_document(
                file["path"],
                file["length"],
                partial(file_system.open_input_stream, path),
            )
            yield from _iter_entries(
                {"file_name": path.rpartition("/")[2], "dataset": dataset}, document
            )

    return _to_record_batches(generate_entries(), ENTRY_SCHEMA)


def extract_documents(
    batches: Iterable[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    """Extract valid documents under ``folder`` in ``mapInArrow``, emitting one status row per archive."""
    file_system, root = resolve_filesystem(folder)

    def extract_and_report() -> Iterator[dict]:
        for source, content in _iter_archives(batches):
            try:
                document = open_archive(content)
            except UnreadableArchive as error:
                yield {**source, "readable": False, "problem": str(error)}
                continue
            dataset = encode_file_name(source["dataset"])
            name = encode_file_name(source["file_name"])
            _write_file(file_system, f"{root}/{dataset}", f"{name}.json", document)
            stats = {
                "json_bytes": document.size,
                "record_count": document.results.length,
            }
            yield {**source, "readable": True, "member_name": document.name, **stats}

    return _to_record_batches(extract_and_report(), REPORT_SCHEMA)


def encode_file_name(name: str) -> str:
    """Percent-encode a file name to prevent path traversal and keep the file from being treated as hidden."""
    return re.sub(
        r"\A[._]", lambda match: f"%{ord(match[0]):02X}", quote(name, safe="")
    )


def _load_validated_document(
    name: str, size: int, open_stream: Callable[[], BinaryIO]
) -> Document:
    try:
        with _as_text(open_stream()) as stream:
            return Document(name, size, open_stream, validate_document(stream))
    except (ValueError, RecursionError) as error:
        raise UnreadableArchive(f"{name} is no export document: {error}") from error


def _as_text(stream: BinaryIO) -> TextIO:
    return io.TextIOWrapper(stream, encoding="utf-8", newline="")


def _iter_entries(source: dict, document: Document) -> Iterator[dict]:
    """Yield one entry per record. Entries for an unknown dataset contain only source metadata and position."""
    column = _RECORD_COLUMNS.get(source["dataset"])
    convert = column and make_converter(ENTRY_SCHEMA.field(column).type)
    for position, record in enumerate(document.records(), start=1):
        yield {
            **source,
            "position": position,
            **({column: convert(record)} if column else {}),
        }


def _write_file(
    file_system: fs.FileSystem, folder: str, name: str, document: Document
) -> None:
    """Write to a hidden temporary file, then rename it, so that failed or retried tasks leave no partial document."""
    temp_path = f"{folder}/.{uuid.uuid4().hex}"
    file_system.create_dir(folder)
    with document.open() as source, file_system.open_output_stream(
        temp_path, compression=None
    ) as target:
        shutil.copyfileobj(source, target)
    file_system.move(temp_path, f"{folder}/{name}")


def _iter_archives(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[dict, bytes | None]]:
    for batch in batches:
        for source, content in zip(
            batch.select(["file_name", "dataset"]).to_pylist(), batch["content"]
        ):
            yield source, content.as_py()


def _to_record_batches(
    rows: Iterator[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    while chunk := list(islice(rows, _BATCH_ROWS)):
        yield pa.RecordBatch.from_pylist(chunk, schema)
