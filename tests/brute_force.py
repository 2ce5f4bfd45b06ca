"""Pure-Python reference implementations for verifying Spark logic that SQL cannot express."""

import csv
import io
import json
import unicodedata
import zipfile
from collections import Counter, defaultdict

from rxgap.schemas import PACKAGING, STAGED_SCHEMAS
from tests.helpers import read_table_records

PLACEHOLDERS = {"", "nan", "None", "N/A", "NA", "NULL"}


def open_archive(content: bytes | None) -> tuple[str, bytes, list[dict]] | None:
    """Return the JSON member's name, bytes and records, or None if the archive is unreadable."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        (name,) = [name for name in archive.namelist() if name.endswith(".json")]
        records = json.loads(archive.read(name).decode())["results"]
    except (zipfile.BadZipFile, ValueError, KeyError, TypeError):
        return None
    if isinstance(records, list) and all(
        isinstance(record, dict) for record in records
    ):
        return name, archive.read(name), records
    return None


def read_export_records(data_dir: str, dataset: str) -> list[dict]:
    """Read records from a dataset's readable archives in export order, normalizing their field types."""
    records = []
    for file in sorted(
        read_table_records(data_dir, "export_files"), key=lambda file: file["file_name"]
    ):
        parsed = open_archive(file["content"]) if file["dataset"] == dataset else None
        for position, record in enumerate(parsed[2] if parsed else [], start=1):
            record = {
                **record,
                "file_name": file["file_name"],
                "position": position,
                "record_no": len(records),
            }
            if isinstance(record.get("contact_info"), dict | list):
                record["contact_info"] = json.dumps(
                    record["contact_info"], separators=(",", ":"), ensure_ascii=False
                )
            if isinstance(record.get("therapeutic_category"), str):
                record["therapeutic_category"] = [record["therapeutic_category"]]
            if isinstance(record.get("packaging"), list):
                record["packaging"] = [
                    (
                        None
                        if element is None
                        else {name: element.get(name) for name in PACKAGING.names}
                    )
                    for element in record["packaging"]
                ]
            else:
                record["packaging"] = None
            records.append(record)
    return records


def read_staged_runs(data_dir: str) -> dict:
    """Read staged rows in file order, grouped by run (oldest first) and then by file kind."""
    runs = defaultdict(dict)
    for file in sorted(
        read_table_records(data_dir, "staged_files"),
        key=lambda file: (file["staged_on"], file["file_name"]),
    ):
        rows = runs[file["staged_on"]].setdefault(file["kind"], [])
        header, *lines = [
            line
            for line in csv.reader(io.StringIO(file["content"] or "", newline=""))
            if line
        ] or [[]]
        for row_no, line in enumerate(lines, start=1):
            values = {
                name: value
                for name, value in zip(header, line)
                if value not in PLACEHOLDERS
            }
            rows.append(
                defaultdict(
                    lambda: None, values, file_name=file["file_name"], row_no=row_no
                )
            )
    return runs


def count_violations(run: dict) -> dict[str, int]:
    """Count the violations of each validation rule in a staged run."""
    products, packages, notices, contacts = (
        run.get(kind, []) for kind in STAGED_SCHEMAS
    )
    product_counts = Counter(row["product_ndc"] for row in products)
    package_counts = Counter(row["package_ndc"] for row in packages)
    notice_codes = {row["package_ndc"] for row in notices}
    max_lengths = {
        "product_ndc": 20,
        "package_ndc": 30,
        "status": 50,
        "application_number": 50,
    }
    max_lengths |= {"marketing_category": 100, "product_type": 150}
    max_lengths |= dict.fromkeys(
        ["marketing_start_date", "initial_posting_date", "update_date"], 20
    )

    def count_length_violations(rows: list[dict]) -> int:
        return sum(
            any(len(row[name] or "") > limit for name, limit in max_lengths.items())
            for row in rows
        )

    return {
        "product_key_null": product_counts.pop(None, 0),
        "package_key_null": package_counts.pop(None, 0),
        "product_key_repeated": sum(count > 1 for count in product_counts.values()),
        "package_key_repeated": sum(count > 1 for count in package_counts.values()),
        "package_without_product": sum(
            row["product_ndc"] not in (None, *product_counts) for row in packages
        ),
        "contact_without_notice": sum(
            (row["package_ndc"] or "").strip() not in notice_codes for row in contacts
        ),
        "product_too_long": count_length_violations(products),
        "package_too_long": count_length_violations(packages),
        "shortage_too_long": count_length_violations(notices),
    }


def fold_case_and_accents(text: str) -> str:
    decomposed = unicodedata.normalize("NFD", text)
    return (
        "".join(
            char
            for char in decomposed
            if not unicodedata.category(char).startswith("M")
        )
        .lower()
        .replace("ς", "σ")
    )


def edit_distance(left: str, right: str) -> int:
    costs = list(range(len(right) + 1))
    for i, left_char in enumerate(left, start=1):
        prev_costs, costs = costs, [i]
        for j, right_char in enumerate(right):
            costs.append(
                min(
                    prev_costs[j + 1] + 1,
                    costs[j] + 1,
                    prev_costs[j] + (left_char != right_char),
                )
            )
    return costs[-1]


def near_pairs(probes, targets) -> list[tuple[str, str, int]]:
    """Return ``(probe, target, distance)`` for every pair with an edit distance of at most 2."""
    candidates = (
        (probe, target)
        for probe in probes
        for target in targets
        if abs(len(probe) - len(target)) <= 2
    )
    return [
        (*pair, distance)
        for pair in candidates
        if (distance := edit_distance(*pair)) <= 2
    ]


def shortest_path_lengths(start, edges: list[tuple]) -> dict:
    """Return the shortest path length from ``start`` to each node reachable along directed edges."""
    adjacency = defaultdict(list)
    for source, target in edges:
        adjacency[source].append(target)
    distances, queue = {start: 0}, [start]
    for node in queue:
        for target in adjacency[node]:
            if target not in distances:
                distances[target] = distances[node] + 1
                queue.append(target)
    return distances
