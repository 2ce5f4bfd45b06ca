import gzip
import hashlib
import io
import random
import tracemalloc

import pytest

from rxgap.llm import queries, queries_sql
from rxgap.llm.documents import read_corpus_table
from rxgap.llm.warc import read_warc, write_warc
from rxgap.llm.warc_records import pack_record, read_records
from rxgap.operators.reshape import create_small_df
from tests.helpers import assert_same_rows
from tests.llm.corpus import run_corpus_sql

# All pages and records in this module, including the corrupt ones, are synthetic.
VALID_RECORD = pack_record({"WARC-Type": "resource"}, b"hello", level=6)


def make_gzip_member(headers: str, block: bytes = b"hello") -> bytes:
    return gzip.compress(
        f"WARC/1.0\r\nWARC-Type: resource\r\n{headers}\r\n\r\n".encode()
        + block
        + b"\r\n\r\n"
    )


def read_record_errors(archive: bytes) -> list[str | None]:
    return [record["problem"] for record in read_records(io.BytesIO(archive))]


def test_warc_round_trip_matches_reference_sql(spark, corpus_dir):
    pages = read_corpus_table(spark, corpus_dir, "pages").toArrow()
    expected = run_corpus_sql(queries_sql.WARC_ROUND_TRIP, pages=pages)
    assert_same_rows(queries.warc_round_trip(spark, corpus_dir), expected)


def test_pages_round_trip_and_revisits_reference_original_response(spark, tmp_path):
    large_html = "é" * 500
    small_html = "x" * 999
    warc_like_html = "\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n"
    pages = [(1, "http://a.test/é x\r\nEvil: 1", large_html), (2, None, large_html)]
    pages += [(3, "u", small_html), (4, "u", small_html), (5, "u", warc_like_html)]
    manifest_df = write_warc(
        create_small_df(spark, pages, "page_id bigint, url string, html string"),
        str(tmp_path),
    )
    records = {
        row.page_id: row
        for row in read_warc(spark, str(tmp_path))
        .join(manifest_df, ["path", "offset"])
        .collect()
    }
    assert [records[page_id].record_type for page_id in range(1, 6)] == ["revisit"] + [
        "response"
    ] * 4
    assert [records[page_id].payload for page_id in range(1, 6)] == [
        None,
        *(html.encode() for _, _, html in pages[1:]),
    ]
    assert records[1].headers["warc-refers-to"] == records[2].headers["warc-record-id"]
    assert (records[1].url, records[2].url) == (
        "http://a.test/%C3%A9%20x%0D%0AEvil:%201",
        "about:blank",
    )
    assert all(
        gzip.decompress(path.read_bytes()).startswith(b"WARC/1.1\r\n")
        for path in tmp_path.glob("part-*")
    )


@pytest.mark.parametrize(
    "middle, problem",
    [
        (
            make_gzip_member(
                f"content-length: 5\r\nWARC-Block-Digest:\r\n SHA-256:{hashlib.sha256(b'hello').hexdigest()}"
            ),
            None,
        ),
        (make_gzip_member("Content-Length: 4"), "wrong content length"),
        (make_gzip_member("Content-Length: five"), "wrong content length"),
        (
            make_gzip_member(
                f"Content-Length: 5\r\nWARC-Block-Digest: sha1:{'A' * 32}"
            ),
            "wrong block digest",
        ),
        (
            make_gzip_member(
                f"Content-Length: 5\r\nWARC-Payload-Digest: sha1:{'0' * 40}"
            ),
            "wrong payload digest",
        ),
        (
            make_gzip_member("Content-Length: 5\r\nWARC-Block-Digest: crc:1"),
            "unreadable block digest",
        ),
        (gzip.compress(b"<html>"), "not a WARC record"),
        (VALID_RECORD[:-6] + b"??????", "damaged member"),
        (b"junk \x1f\x8b\x08\xff" + bytes(70_000), "damaged member"),
    ],
    ids=lambda value: "" if isinstance(value, bytes) else None,
)
def test_reader_reports_corrupt_record_and_continues(middle, problem):
    assert read_record_errors(VALID_RECORD + middle + VALID_RECORD) == [
        None,
        problem,
        None,
    ]


def test_truncated_archive_yields_complete_records():
    assert read_record_errors(VALID_RECORD + VALID_RECORD[:-9]) == [None, "cut member"]
    assert read_record_errors(b"") == []


def test_peak_memory_scales_with_record_size_not_archive_size():
    archive = io.BytesIO(
        pack_record(
            {"WARC-Type": "resource"}, random.Random(0).randbytes(100_000), level=1
        )
        * 200
    )
    tracemalloc.start()
    sizes = [record["payload_bytes"] for record in read_records(archive)]
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert sizes == [100_000] * 200 and peak_bytes < 2_000_000
