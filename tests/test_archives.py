"""Tests for reading zipped exports. The corrupt documents used here are synthetic."""

import io
import json
import tracemalloc
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rxgap.plans.ingest import UNREADABLE_ARCHIVES, documents_folder
from rxgap.queries import loading, loading_sql, streams
from rxgap.queries.common_sql import WITH_CLEAN_EXPORT
from rxgap.schemas import PRODUCT_RECORD, SHORTAGE_RECORD
from rxgap.sources import archives, json_records
from rxgap.sources.unzip import (
    UnreadableArchive,
    archive_entries,
    open_archive,
    encode_file_name,
)
from rxgap.streaming.intake import REJECTED_ARCHIVES
from tests import brute_force
from tests.awkward_data import format_list
from tests.helpers import (
    assert_same_rows,
    make_export_archive,
    read_table_records,
    collect_rows,
    run_sql,
    write_tables,
    make_zip,
)

JSON_VALUES = st.recursive(
    st.none() | st.booleans() | st.integers() | st.text(max_size=5),
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(st.sampled_from(["results", "a", '"]}']), children),
    max_leaves=8,
)
RECORDS = st.lists(
    st.dictionaries(st.text(max_size=3), JSON_VALUES, max_size=3), max_size=4
)


def flatten_record(record: dict, field_names: list[str]) -> tuple:
    values = (record.get(name) for name in ["file_name", "position", *field_names])
    return tuple(
        format_list(value) if isinstance(value, list) else value for value in values
    )


def unreadable_archive_names(data_dir: str, dataset: str) -> list[tuple]:
    files = [
        file
        for file in read_table_records(data_dir, "export_files")
        if file["dataset"] == dataset
    ]
    return [
        (file["file_name"],)
        for file in files
        if not brute_force.open_archive(file["content"])
    ]


def read_records_in_chunks(text: str, chunk_size: int = 7) -> list[dict]:
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(json_records, "CHUNK_CHARACTERS", chunk_size)
        records = json_records.read_results(
            io.StringIO(text), json_records.validate_document(io.StringIO(text))
        )
        return [
            json.loads(json_records.make_converter(pa.string())(record))
            for record in records
        ]


def write_shortage_archive(tmp_path: Path, content: bytes) -> str:
    return write_tables(
        tmp_path,
        export_files=[
            {"file_name": "a.zip", "dataset": "shortages", "content": content}
        ],
    )


@settings(deadline=None, database=None)
@given(
    JSON_VALUES, RECORDS, JSON_VALUES, st.sampled_from([None, 0, 2]), st.integers(1, 60)
)
def test_chunked_read_returns_all_records_for_any_chunk_size(
    before, records, after, indent, chunk_size
):
    text = json.dumps(
        {"meta": before, "total": -1.5e30, "results": records, "more": after},
        indent=indent,
    )
    assert read_records_in_chunks(text, chunk_size) == records


@pytest.mark.parametrize(
    ("opening", "ending", "entries"),
    [("", "{}]}", 15_001), ("", "{}]", 1), ('{"a" 1},', "{}]}", 1)],
)
def test_peak_memory_is_bounded_and_corrupt_documents_yield_no_records(
    opening, ending, entries
):
    record = json.dumps({"package_ndc": "0001-0100-01", "unknown": "x" * 2000})
    content = make_zip(
        {"a.json": '{"results": [' + opening + f"{record}," * 15_000 + ending}
    )
    batch = pa.record_batch(
        {"file_name": ["a.zip"], "dataset": ["shortages"], "content": [content]}
    )
    tracemalloc.start()
    entry_count = sum(map(len, archive_entries([batch])))
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert entry_count == entries and peak_bytes < 15_000 * len(record) / 5


def test_ignores_unknown_fields_and_preserves_numeric_literals(spark, tmp_path):
    unknown_fields = f'"huge": {"7" * 5000}, "deep": {"[" * 1100}{"]" * 1100}'
    numbers = '{"fee": 1.10, "ids": [ 12345678901234567890.5, -0, 1E+2, true ]}'
    contacts = [numbers, "[" * 1100 + "]" * 1100, '"\\ud800"']
    notices = ", ".join(
        f'{{{unknown_fields}, "package_ndc": "1-1-1", "contact_info": {contact}}}'
        for contact in contacts
    )
    content = make_zip({"a.json": f'{{"results": [{notices}]}}'})
    result_df = loading.read_shortage_export(
        spark, write_shortage_archive(tmp_path, content)
    )
    expected_contacts = [
        '{"fee":1.10,"ids":[12345678901234567890.5,-0,1E+2,true]}',
        contacts[1],
        "?",
    ]
    assert_same_rows(
        result_df.select("package_ndc", "contact_info"),
        [("1-1-1", text) for text in expected_contacts],
    )


def test_ignores_unreadable_non_json_member():
    content = bytearray(
        make_zip({"README.txt": "locked", "a.json": '{"results": [{}, {}]}'})
    )
    # Set the first member's "encrypted" flag in the central directory.
    content[content.index(b"PK\x01\x02") + 8] |= 1
    assert list(open_archive(bytes(content)).records()) == [{}, {}]


def test_rejects_truncated_documents():
    text = json.dumps({"results": [{"a": [1, {"b": "}]}"}]}, {}], "meta": {"total": 2}})
    for length in range(len(text)):
        with pytest.raises(ValueError):
            read_records_in_chunks(text[:length])


@pytest.mark.parametrize(
    "text",
    [
        '{"results": [{},]}',
        '{"results": [{}],}',
        "{1: 2}",
        '{"results": [{"a": NaN}]}',
        '{"results": {}}',
    ],
)
def test_rejects_malformed_documents(text):
    with pytest.raises(ValueError):
        read_records_in_chunks(text)


def test_corrupt_byte_never_yields_incorrect_records():
    intact = make_export_archive(
        [{"package_ndc": f"0001-0100-{number:02d}"} for number in range(20)]
    )
    for index in range(len(intact)):
        corrupt = intact[:index] + bytes([intact[index] ^ 0x55]) + intact[index + 1 :]
        try:
            assert list(open_archive(corrupt).records()) == list(
                open_archive(intact).records()
            )
        except UnreadableArchive as error:
            assert str(error)


def test_unpacking_reports_every_archive_and_writes_documents_unchanged(
    spark, data_dir, warehouse
):
    report_df = loading.unpack_exports(
        spark, data_dir, output_dir=warehouse.root.location
    )
    report_by_file = {row.file_name: row for row in report_df.collect()}
    files = read_table_records(data_dir, "export_files")
    assert report_df.count() == len(files)
    for file in files:
        row, expected = report_by_file[file["file_name"]], brute_force.open_archive(
            file["content"]
        )
        folder = Path(
            documents_folder(warehouse.snapshot(), file["dataset"]).removeprefix(
                "file:"
            )
        )
        document_path = folder / f"{encode_file_name(file['file_name'])}.json"
        if expected:
            assert row[1:] == (
                file["dataset"],
                True,
                expected[0],
                len(expected[1]),
                len(expected[2]),
                None,
            )
            assert document_path.read_bytes() == expected[1]
        else:
            assert (
                row[1:6] == (file["dataset"], False, None, None, None) and row.problem
            )
            assert not document_path.exists()


@pytest.mark.parametrize("name", ["../up", "..", "_hidden", ".hidden", "a/b", "c:d"])
def test_file_name_encoding_prevents_path_traversal_and_hidden_files(name):
    assert (
        not set(encode_file_name(name)) & set("/:")
        and encode_file_name(name)[0] not in "._"
    )


def test_reads_product_records_unmodified(spark, data_dir, warehouse):
    expected = [
        (
            *flatten_record(record, PRODUCT_RECORD.names[:-1]),
            None if record["packaging"] is None else len(record["packaging"]),
        )
        for record in brute_force.read_export_records(data_dir, "ndc")
    ]
    assert_same_rows(
        loading.read_product_export(
            spark, data_dir, output_dir=warehouse.root.location
        ),
        expected,
    )
    assert (
        warehouse.read("product_records").schema["packaging"]
        == PRODUCT_RECORD["packaging"]
    )
    assert_same_rows(
        warehouse.read(UNREADABLE_ARCHIVES).select("file_name"),
        unreadable_archive_names(data_dir, "ndc"),
    )


def test_reads_all_notice_formats(spark, data_dir):
    expected = [
        flatten_record(record, SHORTAGE_RECORD.names)
        for record in brute_force.read_export_records(data_dir, "shortages")
    ]
    assert_same_rows(loading.read_shortage_export(spark, data_dir), expected)
    expected_unpacked = [
        (f"{encode_file_name(name)}.json", *values) for name, *values in expected
    ]
    assert_same_rows(loading.read_json_envelope(spark, data_dir), expected_unpacked)


def test_full_refresh_matches_cleaned_and_enriched_records(spark, data_dir, tmp_path):
    parsed_dir = write_tables(
        tmp_path,
        product_records=brute_force.read_export_records(data_dir, "ndc"),
        shortage_records=brute_force.read_export_records(data_dir, "shortages"),
    )
    assert_same_rows(
        loading.full_refresh(spark, data_dir),
        run_sql(parsed_dir, loading_sql.REFRESH_THROUGH_CSV),
    )


def test_streaming_ingest_returns_cleaned_notices(spark, data_dir, warehouse, tmp_path):
    records = brute_force.read_export_records(data_dir, "shortages")
    cleaned = run_sql(
        write_tables(tmp_path / "parsed", shortage_records=records),
        f"{WITH_CLEAN_EXPORT} SELECT * EXCLUDE (contact_info) FROM new_notices",
    )
    expected = [
        (*flatten_record(records[record_no], []), *values)
        for record_no, *values in collect_rows(cleaned)
    ]
    assert_same_rows(
        streams.stream_export_ingest(
            spark, data_dir, output_dir=warehouse.root.location
        ),
        expected,
    )
    assert_same_rows(
        warehouse.read(REJECTED_ARCHIVES).select("file_name"),
        unreadable_archive_names(data_dir, "shortages"),
    )


def test_reads_zip_files_from_directory(spark, tmp_path):
    (tmp_path / "b.zip").write_bytes(
        make_export_archive([{"product_ndc": "0002-0001"}])
    )
    (tmp_path / "a.zip").write_bytes(
        make_export_archive(
            [{"product_ndc": "0001-0001"}, {"product_ndc": "0001-0002"}]
        )
    )
    (tmp_path / "notes.txt").write_text("not an archive")
    entries_df = archives.read_archives(
        archives.read_archive_files(spark, str(tmp_path), "ndc")
    )
    records_df = archives.with_record_no(archives.product_records(entries_df)).orderBy(
        "record_no"
    )
    assert collect_rows(records_df.select("product_ndc")) == [
        ("0001-0001",),
        ("0001-0002",),
        ("0002-0001",),
    ]
    assert archives.get_unreadable_archives(entries_df).isEmpty()


@pytest.mark.parametrize(
    "text", ['{"results": [{"status": "Current"}, {"sta', '{"error": "busy"}']
)
def test_invalid_json_file_raises_instead_of_returning_empty_table(
    spark, tmp_path, text
):
    (tmp_path / "export.json").write_text(text)
    with pytest.raises(Exception, match="export.json"):
        archives.read_documents(spark, str(tmp_path), "shortages").collect()
