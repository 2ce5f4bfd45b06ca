"""Tests for loading staged runs into existing database tables. The edge-case file contents are synthetic."""

import json
from datetime import date

import pytest
from rxgap.queries import loading
from rxgap.schemas import STAGED_SCHEMAS
from tests.helpers import collect_rows

EMOJI_TEXT = "\U0001f48a" * 50
LONG_NOTE = "n" * 40_000


def make_staged_files(day: int, *contents: str) -> list[dict]:
    return [
        {
            "file_name": f"{day}/{kind}",
            "staged_on": date(2026, 1, day),
            "kind": kind,
            "content": content,
        }
        for kind, content in zip(STAGED_SCHEMAS, contents)
    ]


def test_tables_stay_empty_without_staged_runs(spark, empty_dir):
    assert collect_rows(loading.load_existing_database(spark, empty_dir)) == []
