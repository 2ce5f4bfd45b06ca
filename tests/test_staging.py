"""Tests for writing, parsing, validating and loading CSV files. The edge-case file contents are synthetic."""

import csv
from itertools import product
from pathlib import Path

import pytest
from pyspark.sql.types import StructType
from rxgap.operators.reshape import create_small_df
from rxgap.queries import loading, monitoring
from rxgap.schemas import PRODUCTS, STAGED_SCHEMAS
from rxgap.sources.csv_files import (
    parse_csv_files,
    read_csv,
    read_written_csv,
    write_csv,
)
from tests import brute_force
from tests.helpers import assert_same_rows, collect_rows

TWO_STRING_SCHEMA = "a string, b string"


def test_staged_columns_are_mapped_by_header(spark, data_dir):
    boolean_values = {"True": True, "False": False}
    expected = [
        (
            row["file_name"],
            row["row_no"],
            run_date,
            *(
                boolean_values.get(row[name]) if name == "finished" else row[name]
                for name in PRODUCTS.names
            ),
        )
        for run_date, run in brute_force.read_staged_runs(data_dir).items()
        for row in run.get("ndc_core", [])
    ]
    assert_same_rows(loading.read_staged_csv(spark, data_dir), expected)


def test_constraint_violations_are_counted_per_rule_and_run(spark, data_dir):
    expected = [
        (run_date, rule, count)
        for run_date, run in brute_force.read_staged_runs(data_dir).items()
        for rule, count in brute_force.count_violations(run).items()
    ]
    assert_same_rows(monitoring.constraint_violations(spark, data_dir), expected)


def test_drift_is_measured_against_previous_run(spark, data_dir):
    expected = []
    runs = brute_force.read_staged_runs(data_dir)
    for kind in STAGED_SCHEMAS:
        previous_date, previous_codes = None, set()
        for run_date, run in runs.items():
            staged_codes = [
                row["product_ndc" if kind == "ndc_core" else "package_ndc"]
                for row in run.get(kind, [])
            ]
            codes = set(staged_codes) - {None}
            change_counts = (
                (len(codes - previous_codes), len(previous_codes - codes))
                if previous_date
                else (None, None)
            )
            alert = 10 * len(previous_codes - codes) > len(previous_codes)
            expected.append(
                (
                    run_date,
                    kind,
                    len(staged_codes),
                    len(codes),
                    previous_date,
                    *change_counts,
                    alert,
                )
            )
            previous_date, previous_codes = run_date, codes
    assert_same_rows(monitoring.staged_run_drift(spark, data_dir), expected)


@pytest.mark.parametrize(
    ("content", "expected"),
    [
        ("b,a\r\n1,007\r\n", [("007", "1")]),
        ('"a","b"\n"x,""y""\r\nz",\\\n', [('x,"y"\r\nz', "\\")]),
        ('a,b\n5" tube,6" tube\nnext,row', [('5" tube', '6" tube'), ("next", "row")]),
        ('\n\na,b\n\n\r\n""\n \n,\n', [(None, None), (" ", None), (None, None)]),
        ('a,b\n"NA", NA\nnull,N/A,surplus\n', [(None, " NA"), ("null", None)]),
        ("A,c\n1,2\n", [(None, None)]),
        ('a,b\n"""",x\ry\n', [('"', "x\ry")]),
        ("a,b\n" + '"' + '""\n' * 50_000 + '",end', [('"\n' * 50_000, "end")]),
    ],
    ids=[
        "reordered",
        "quoted",
        "stray quotes",
        "empty lines",
        "placeholders",
        "absent",
        "lone return",
        "huge",
    ],
)
def test_csv_dialect(spark, content, expected):
    files_df = create_small_df(
        spark, [("f", content)], "file_name string, content string"
    )
    parsed_df = parse_csv_files(files_df, StructType.fromDDL(TWO_STRING_SCHEMA))
    assert collect_rows(parsed_df) == [
        ("f", row_number, *row) for row_number, row in enumerate(expected, start=1)
    ]


def test_csv_round_trips_special_characters_for_spark_and_external_readers(
    spark, tmp_path
):
    fragments = ["", " ", ",", '"', "\\", "\n", "\r", "\t", "#", "0", "é\U0001f48a"]
    values = sorted({"".join(parts) for parts in product(fragments, repeat=3)} - {""})
    expected = [*zip(values, reversed(values)), (None, "x"), ("x", None)]
    output_dir = tmp_path / "out"
    write_csv(create_small_df(spark, expected, TWO_STRING_SCHEMA), str(output_dir))

    assert_same_rows(read_written_csv(spark, [str(output_dir)], ["a", "b"]), expected)
    assert_same_rows(
        read_csv(spark, str(output_dir), StructType.fromDDL(TWO_STRING_SCHEMA)).select(
            "a", "b"
        ),
        expected,
    )
    actual = []
    for path in sorted(output_dir.glob("*.csv")):
        with path.open(newline="") as csv_file:
            actual += [
                (row["a"] or None, row["b"] or None) for row in csv.DictReader(csv_file)
            ]
    assert actual == expected
