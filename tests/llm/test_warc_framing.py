"""Tests for Content-Length framing within a gzip member. All records, including the corrupt ones, are synthetic."""

import gzip
import io
import tracemalloc

import pytest

from rxgap.llm import warc_records
from rxgap.llm.warc_records import pack_record, read_records


def pack_resource_record(block: bytes) -> bytes:
    return pack_record({"WARC-Type": "resource"}, block, 1)


def plain(block: bytes) -> bytes:
    return gzip.decompress(pack_resource_record(block))


def read_payloads_or_errors(archive: bytes) -> list:
    return [
        record["problem"] or record["payload"]
        for record in read_records(io.BytesIO(archive))
    ]


@pytest.mark.parametrize("step", [1, 7, 1 << 18])
def test_reads_all_records_in_single_gzip_member(monkeypatch, step):
    monkeypatch.setattr(warc_records, "_INFLATED_BYTES", step)
    blocks = [b"first", b"", b"quoting\r\n\r\n" + plain(b"another record"), b"x" * 3000]
    archive = gzip.compress(b"".join(map(plain, blocks))) + pack_resource_record(
        b"alone"
    )
    assert read_payloads_or_errors(archive) == [*blocks, b"alone"]


def test_truncated_member_yields_complete_records_then_reports_error():
    archive = gzip.compress(plain(b"first") + plain(bytes(range(256))))
    assert read_payloads_or_errors(archive[:-60]) == [b"first", "cut member"]


@pytest.mark.parametrize(
    ("start", "problem"),
    [(plain(b"short"), "wrong content length"), (b"no record", "not a WARC record")],
)
def test_data_beyond_content_length_is_not_buffered(start, problem):
    archive = gzip.compress(start + bytes(40 << 20), 1) + pack_resource_record(b"next")
    tracemalloc.start()
    try:
        assert read_payloads_or_errors(archive) == [problem, b"next"]
        assert tracemalloc.get_traced_memory()[1] < 4 << 20
    finally:
        tracemalloc.stop()
