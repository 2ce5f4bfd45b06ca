"""Generate small, consistent input tables with frequent edge-case values and skewed keys.

All names, codes, contacts and corrupt files are synthetic.
"""

import csv
import io
import random
from datetime import UTC, date, datetime, timedelta

from rxgap.schemas import STAGED_SCHEMAS
from tests.helpers import make_export_archive, make_zip

HOT_PACKAGE_NDC = "0001-0100-01"

COMPANIES = [
    *["Zorvalith Pharma, Inc."] * 4,
    "ZORVALITH PHARMA, INC.",
    "Zörvalith Pharma, Inc.",
    "Zörvalith Pharma, Inc.",
    "Zorvalith Pharma, Inc. ",
    "Acme Remedies",
    "Ácme Remedies",
    "acme remedies",
    "Bolt 製薬 \U0001f48a Labs",
    'Quote "Q", Back\\slash\nLtd',
    "Ｚ wide",
    "\U0001d538 astral",
    "",
    " ",
    "\t",
    None,
]
TYPOS = [
    "Zorvalit Pharma, Inc",
    "Acme Remedy",
    "Acme Remediez",
    "Bolt 製薬 Labs",
    "Lone Maker",
    "N/A",
]
DRUGS = [
    "Kelmotravex Sodium",
    "KELMOTRAVEX SODIUM",
    "Kélmotravex Sodium",
    "Dalnubuvex",
    "dalnubuvex ",
    "",
    None,
]
STATUSES = [
    *["Current"] * 6,
    "CURRENT",
    "Currént",
    "Current ",
    *["Resolved"] * 3,
    "résolved",
]
STATUSES += ["To Be Discontinued", "", " ", "\t", None]
VALID_DATES = [
    "01/02/2020",
    "1/2/2020",
    "20200102",
    "1/3/2020",
    "1/4/2020",
    "2/29/2024",
    "12/29/2025",
]
VALID_DATES += [
    "01/15/2026",
    "02/08/2026",
    "02/09/2026",
    "2/7/2025",
    "2/8/2025",
    "20110301",
    "12/31/9999",
]
INVALID_DATES = [
    "20230230",
    "13/45/2020",
    "2/29/2023",
    "2020-01-02",
    " 1/2/2020",
    "20200102\n",
    "1/2/20",
]
INVALID_DATES += ["00000101", "٢٠٢٠٠١٠٢", "unknown", "", None]
DATES = VALID_DATES * 3 + INVALID_DATES
ROUTES = [
    ["ORAL"],
    ["ORAL"],
    ["oral"],
    ["INTRAVENOUS"],
    ["INTRAVENOUS", "ORAL"],
    ["CONJUNCTIVAL"],
]
ROUTES += [["TÓPICAL"], ["EPIDURAL", None], [None], [], None]
CATEGORIES = [
    ["Oncology"],
    ["ONCOLOGY"],
    ["Oncology", "óncology", "Blood"],
    ["Blood", None],
    ["", "Skin"],
]
CATEGORIES += [["Children's Health", "Skin"], [], None]
DOSAGE_FORMS = ["TABLET", "tablet", "INJECTION, SOLUTION", "Injéction, solution", None]
EDGE_CASE_STRINGS = [
    '10 mg, "oral"',
    " padded ",
    "line\nbreak",
    "cr\r\nlf",
    "lone\rreturn",
    "ends\\",
    "#1",
    "x" * 5000,
]
EDGE_CASE_STRINGS += ["NULL", "nan", "", " ", None]
CONTACTS = [
    "555-0100",
    "Desk@example.test",
    "desk@example.test",
    "désk@example.test",
    "N/A",
    "",
    " ",
    None,
]
DESCRIPTIONS = [
    "30 TABLET in 1 BOTTLE ({own})",
    "25 VÍAL in 1 CARTON ({own})  / .4 mL in 1 VIAL",
    "100 Pouch In 1 Box / 0.1 g in 1 POUCH",
    "10 CARTON in 1 CASE / 10 BLISTER PACK in 1 CARTON / 10 TABLET in 1 BLISTER PACK",
    "9.99 mL in 1 AMPULE",
    "0 mL in 1 AMPULE / 5000 mg in 1 TRAY",
    "1 KIT in 1 BOX ({own}) * 2 BAG ({other}) * 1 BAG ({other}) * 1 KIT ({another})",
    "1 KIT in 1 CARTON * (see ({other})) * (unlisted)",
    "1 KIT in 1 TRAY * 3 KIT ({another})",
    "5. mL in 1 JAR",
    "2 g in 1 TUBE / see label",
    "",
    None,
]


def tables(seed: int) -> dict[str, list[dict]]:
    """Generate all input tables, keyed by table name."""
    rng = random.Random(seed)
    products, packages = _generate_catalog(rng)
    codes = [package["package_ndc"] for package in packages]
    shortages = [_generate_shortage_row(rng, 2**40 + 3 * i, codes) for i in range(400)]
    contacts = [
        {
            "contact_id": 5 * i,
            "shortage_id": rng.choice(
                [-1, *(notice["shortage_id"] for notice in shortages[:60])]
            ),
            "contact_info": rng.choice(CONTACTS),
        }
        for i in range(120)
    ]
    product_records = _generate_product_records(rng, products, packages)
    shortage_records = [
        _generate_raw_notice(rng, 7 * i - 50, codes) for i in range(300)
    ]
    records_by_table = {
        "products": products,
        "packages": packages,
        "shortages": shortages,
        "contacts": contacts,
        "product_records": product_records,
        "shortage_records": shortage_records,
        "shortage_updates": _generate_updates(rng, codes),
        "export_files": _generate_export_files(rng, product_records, shortage_records),
        "staged_files": _generate_staged_files(rng, products, packages, shortages),
    }
    return {
        name: rng.sample(records, len(records))
        for name, records in records_by_table.items()
    }


def format_list(items: list | None) -> str | None:
    if items is None:
        return None
    return (
        "[" + ", ".join("None" if item is None else f"'{item}'" for item in items) + "]"
    )


def _generate_catalog(rng: random.Random) -> tuple[list[dict], list[dict]]:
    products = []
    for i in range(60):
        route = rng.choice(ROUTES)
        products.append(
            {
                "product_ndc": f"0001-{100 + i:04d}",
                "generic_name": rng.choice(DRUGS),
                "labeler_name": rng.choice(COMPANIES),
                "brand_name": rng.choice(["Brandé®", "", " ", "N/A", None]),
                "finished": rng.choice([True, False, None]),
                "marketing_category": rng.choice(
                    ["ANDA", "anda", "NDA", "N" * 101, None]
                ),
                "dosage_form": rng.choice(DOSAGE_FORMS),
                "route": format_list(route),
                "routes": route,
                "product_type": rng.choice(
                    ["HUMAN OTC DRUG", "Human OTC Drug", "VACCINE", "", None]
                ),
                "marketing_start_date": rng.choice(["20010101", None]),
                "application_number": rng.choice(["007", None]),
            }
        )
    product_by_package = {
        f"{product['product_ndc']}-{i:02d}": product["product_ndc"]
        for product in products[:55]
        for i in range(1, rng.randint(2, 4))
    }
    product_by_package |= {
        "001-100-1": "0001-0101",
        "0002-0001-01": None,
        "00020-001-01": None,
        "AB-1-1": "0001-0102",
    }
    codes = list(product_by_package)
    packages = []
    for package_ndc, product_ndc in product_by_package.items():
        template = rng.choice(DESCRIPTIONS)
        template_args = {
            "own": package_ndc,
            "other": rng.choice(codes),
            "another": rng.choice(codes),
        }
        packages.append(
            {
                "package_ndc": package_ndc,
                "product_ndc": product_ndc,
                "description": template and template.format(**template_args),
                "marketing_start_date": rng.choice(["20010101", "", None]),
            }
        )
    return products, packages


def _generate_package_code(rng: random.Random, codes: list[str]) -> str | None:
    unmatched_codes = [
        "00001-0100-01",
        "00001-0101-001",
        "0001010101",
        "0002000101",
        "0001-0159-77",
        "ab-1-1",
        "9-9-9",
    ]
    return rng.choice(
        [HOT_PACKAGE_NDC] * 3
        + rng.choices(codes, k=5)
        + [rng.choice([*unmatched_codes, "", " ", None])]
    )


def _generate_notice(rng: random.Random, codes: list[str]) -> dict:
    return {
        "package_ndc": _generate_package_code(rng, codes),
        "generic_name": rng.choice(DRUGS),
        "company_name": rng.choice(COMPANIES + TYPOS),
        "status": rng.choice(STATUSES),
        "initial_posting_date": rng.choice(DATES),
        "update_date": rng.choice(DATES),
    }


def _generate_shortage_row(
    rng: random.Random, shortage_id: int, codes: list[str]
) -> dict:
    # Reuse a few seeds for some notices to produce exact duplicates.
    rng = random.Random(rng.randrange(5)) if rng.random() < 0.1 else rng
    details = {
        "therapeutic_category": format_list(rng.choice(CATEGORIES)),
        "dosage_form": rng.choice(EDGE_CASE_STRINGS),
    }
    return {"shortage_id": shortage_id, **_generate_notice(rng, codes), **details}


def _make_dirty_code(rng: random.Random, code: str | None) -> str | None:
    if code is None or rng.random() < 0.7:
        return code
    return rng.choice(
        [f" {code}\t", f"\xa0{code}\n", f"{code}　", "NaN", " N/A ", "none", "", None]
    )


def _generate_raw_notice(rng: random.Random, record_no: int, codes: list[str]) -> dict:
    notice = _generate_notice(rng, codes)
    return {
        **notice,
        "record_no": record_no,
        "package_ndc": _make_dirty_code(rng, notice["package_ndc"]),
        "therapeutic_category": rng.choice(CATEGORIES),
        "shortage_reason": rng.choice(
            ["A line broke down; more soon.", "Demand rose", "the", "?", "", None]
        ),
        "dosage_form": rng.choice(DOSAGE_FORMS),
        "presentation": rng.choice(EDGE_CASE_STRINGS),
        "resolved_note": rng.choice(EDGE_CASE_STRINGS),
        "contact_info": rng.choice(CONTACTS),
    }


def _generate_product_records(
    rng: random.Random, products: list[dict], packages: list[dict]
) -> list[dict]:
    exported_products = [
        *products[:2],
        *products[5:],
        *rng.sample(products, 15),
        {**products[0], "product_ndc": "9-9"},
    ]
    records = []
    for i, product in enumerate(exported_products):
        packaging = [
            package
            for package in packages
            if package["product_ndc"] == product["product_ndc"]
        ]
        if rng.random() < 0.3:
            extra_package = rng.choice([*packages, {"package_ndc": "9-9-9"}])
            packaging += [
                None,
                {
                    **extra_package,
                    "package_ndc": _make_dirty_code(rng, extra_package["package_ndc"]),
                },
                {},
            ]
        overrides = (
            {"brand_name": rng.choice(EDGE_CASE_STRINGS)} if rng.random() < 0.3 else {}
        )
        records.append(
            {
                **product,
                **overrides,
                "record_no": 10 * i,
                "product_ndc": _make_dirty_code(rng, product["product_ndc"]),
                "route": product["routes"],
                "pharm_class": rng.choice(CATEGORIES),
                "packaging": rng.choice([packaging] * 8 + [[], None]),
            }
        )
    return records


def _generate_updates(rng: random.Random, codes: list[str]) -> list[dict]:
    """Generate updates on a coarse time grid, so ties and gaps of exactly 24 and 720 hours are common."""
    updates = []
    for i in range(500):
        published_at = datetime(2024, 12, 15, tzinfo=UTC) + timedelta(
            days=15 * rng.randrange(30)
        )
        published_at += rng.choice(
            [timedelta(0)] * 4 + [timedelta(microseconds=1), timedelta(microseconds=-1)]
        )
        delay = timedelta(hours=rng.choice([1, 1, 1, 24, 25, 1000, -5]))
        hot_key_fields = (
            {"package_ndc": HOT_PACKAGE_NDC, "initial_posting_date": "1/2/2020"}
            if i % 3 == 0
            else {}
        )
        updates.append(
            {
                **_generate_notice(rng, codes[:12]),
                "initial_posting_date": rng.choice(
                    ["1/2/2020", "1/2/2020", "01/02/2020", "", None]
                ),
                **hot_key_fields,
                "update_id": (i * 37) % 500,
                "published_at": None if rng.random() < 0.05 else published_at,
                "pulled_at": published_at + delay,
                "availability": rng.choice(["Limited", None]),
            }
        )
    return updates + rng.choices(updates, k=60)


def _generate_export_files(
    rng: random.Random, product_records: list[dict], shortage_records: list[dict]
) -> list[dict]:
    malformed_products = [
        {"product_ndc": "0007-0001", "packaging": "see label", "brand_name": "Kept"},
        {
            "product_ndc": "0007-0002",
            "packaging": {"description": "drum", "brand_name": "inner"},
            "finished": True,
        },
        {"unknown": {"product_ndc": "nested", "results": [1]}},
    ]
    malformed_notices = [
        {
            "package_ndc": HOT_PACKAGE_NDC,
            "contact_info": {"phone": "555-0100", "désk": [1, None, "a b"]},
        },
        {
            "package_ndc": HOT_PACKAGE_NDC,
            "contact_info": ["555-0100", "x"],
            "therapeutic_category": "Skin",
        },
        {
            "package_ndc": "0007-0001-01",
            "therapeutic_category": '["no list"]',
            "status": None,
        },
        {"package_ndc": "0007-0001-02", "therapeutic_category": ""},
        {},
    ]
    files = []
    datasets = {
        "ndc": product_records + malformed_products,
        "shortages": shortage_records + malformed_notices,
    }
    for dataset, records in datasets.items():
        archives = [make_export_archive(records[start::3]) for start in range(3)]
        contents = [
            *archives,
            archives[0],
            make_export_archive([]),
            make_zip(
                {
                    "readme.txt": "ignored",
                    "inner/a.json": '{"results": [{"package_ndc": "5-5-5"}]}\n',
                }
            ),
            None,
            b"",
            b"<html>503</html>",
            archives[1][:-30],
            make_zip({"a.json": '{"results": [{"package_ndc": "1-1-1"}, {"packa'}),
            make_zip({"a.json": '{"results": [{}]} trailing'}),
            make_zip({"a.json": '{"results": [{}, 3]}'}),
            make_zip({"a.json": '{"results": null}'}),
            make_zip({"a.json": '{"meta": {"results": []}}'}),
            make_zip({"a.json": '[{"results": []}]'}),
            make_zip({"a.json": b'{"results": [{"status": "\xff"}]}'}),
            make_zip({"a.json": '{"results": []}', "b.json": '{"results": []}'}),
            make_zip({"a.txt": "{}"}),
        ]
        for i, content in enumerate(contents):
            fetched_at = datetime(2026, 2, 8, tzinfo=UTC) + timedelta(
                minutes=rng.randrange(60)
            )
            name = f"{rng.choice(['', '_', '../', 'Z é/'])}{dataset}-{i}.json.zip"
            files.append(
                {
                    "file_name": name,
                    "dataset": dataset,
                    "fetched_at": fetched_at,
                    "content": content,
                }
            )
    return [*files, {**files[0], "file_name": "labels.zip", "dataset": "labels"}]


def _generate_csv_text(
    rng: random.Random, columns: list[str], records: list[dict]
) -> str:
    header = rng.sample([*columns, "surplus"], len(columns) + 1)
    if "reason" in header:
        header.remove("reason")
    line_ending = rng.choice(["\n", "\r\n"])
    buffer = io.StringIO()
    writer = csv.writer(
        buffer,
        lineterminator=line_ending,
        quoting=rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL]),
    )
    writer.writerow(header)
    for record in records:
        writer.writerow(
            [record.get(name) for name in header] + ["extra"] * rng.randrange(2)
        )
        buffer.write(line_ending * (rng.random() < 0.1))
    return buffer.getvalue().removesuffix(rng.choice(["", line_ending]))


def _generate_staged_files(
    rng: random.Random,
    products: list[dict],
    packages: list[dict],
    shortages: list[dict],
) -> list[dict]:
    contacts = [
        {
            "package_ndc": _make_dirty_code(rng, notice["package_ndc"]),
            "contact_info": rng.choice(CONTACTS),
        }
        for notice in shortages[20:90]
    ]
    valid_run = dict(
        zip(STAGED_SCHEMAS, [products, packages, shortages[:60], contacts], strict=True)
    )
    runs = [
        {
            **valid_run,
            "ndc_core": [*products, products[0], products[0], {"product_ndc": "NULL"}],
        },
        valid_run,
        {
            **valid_run,
            "ndc_packaging": [*packages, packages[1], {"product_ndc": "x" * 21}],
        },
        {kind: records for kind, records in valid_run.items() if kind != "ndc_core"},
        {
            **valid_run,
            "drug_shortages_core": [*shortages[:30], {"status": "s" * 51}],
            "shortage_contacts": [],
        },
    ]
    files = [
        {
            "file_name": "notes",
            "staged_on": date(2026, 1, 9),
            "kind": "notes",
            "content": "a\n1\n",
        }
    ]
    for day, run in enumerate(runs, start=1):
        staged_on = date(2026, 1, day)
        for kind, records in run.items():
            chunks = [records[:25], records[25:], []]
            contents = [
                *(
                    _generate_csv_text(rng, STAGED_SCHEMAS[kind].names, chunk)
                    for chunk in chunks
                ),
                "",
                None,
            ]
            files += [
                {
                    "file_name": f"{day}/{kind}-{i}",
                    "staged_on": staged_on,
                    "kind": kind,
                    "content": content,
                }
                for i, content in enumerate(contents)
            ]
    return files
