"""Tests that compare analyses of small synthetic datasets with hand-calculated results."""

from datetime import UTC, date, datetime

import pytest

from rxgap.queries import analyses, changes, monitoring, supply
from tests.helpers import assert_same_rows, collect_rows, write_tables


def records(columns: str, *rows: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


PRODUCTS = records(
    "product_ndc labeler_name brand_name route product_type marketing_category",
    ("A", "Big Labs", "Alfa", "['ORAL']", "RX", "NDA"),
    ("B", "BIG LABS", None, "['INTRAVENOUS']", "RX", "ANDA"),
    ("C", "Small Labs", "", "['ORAL']", "OTC", "anda"),
    *((code, "Big Labs", None, None, None, None) for code in "DEF"),
)
PACKAGES = records(
    "package_ndc product_ndc description",
    ("A1", "A", "30 TABLET in 1 BOTTLE"),
    ("A2", "A", "90 TABLET in 1 BOTTLE"),
    ("B1", "B", "5 mL in 1 VIAL"),
    (
        "C1",
        "C",
        "3.33333333333333333333 BAG in 1 BOX / 3.0000000000000000000 mL in 1 BAG",
    ),
)
# As of 8 February 2026, the current notices with valid posting dates are 10, 21, 100, 1 and 5 days old.
SHORTAGES = records(
    "shortage_id package_ndc generic_name company_name status initial_posting_date update_date",
    (10, "A1", "alfamide", "Acme", "Current", "1/29/2026", "20260201"),
    (20, "A2", "Alfamide", "ACME", "current", "20260118", "2026-02-02"),
    (30, "B1", "betanol", "Acme", "Current", "10/31/2025", " 2/3/2026"),
    (40, "C1", "gammol", "Bolt", "Current", "2/7/2026", "soon"),
    (50, "X9", "unlisted", "Bolt", "Current", "2/3/2026", None),
    (60, "A1", "alfamide", "Bolt", "Resolved", "1/1/2026", "1/10/2026"),
    (70, "A1", "alfamide", "Acme", "Current", "soon", None),
)

EXPECTED_RESULTS = {
    analyses.top_manufacturers: [("ACME", 3, 2), ("Bolt", 2, 1)],
    analyses.brand_vs_generic: [
        ("Generic/Unbranded", 3, 2, 35.0),
        ("Branded Drug", 2, 1, 16.0),
    ],
    analyses.top_multi_package: [("Alfamide", "ACME", 2, "A")],
    analyses.product_type_duration: [("RX", 3, 1, 44.0, 100), ("OTC", 1, 1, 1.0, 1)],
    analyses.package_type_distribution: [
        ("Bottle", 3, 1),
        ("Other/Unknown", 1, 1),
        ("Vial", 1, 1),
    ],
    analyses.route_distribution: [("Oral", 4, 2), ("Intravenous", 1, 1)],
    analyses.match_rate: [
        ("Total Shortage Records", 7, 100.0),
        ("Matched with NDC Data", 6, 85.71),
        ("Unmatched (No NDC Found)", 1, 14.29),
    ],
    analyses.marketing_category_impact: [("NDA", 3, 1, 1), ("ANDA", 2, 2, 2)],
    analyses.portfolio_risk: [("ACME", 2, 5, 40.0)],
}


@pytest.fixture(scope="module")
def worked_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("worked"),
        products=PRODUCTS,
        packages=PACKAGES,
        shortages=SHORTAGES,
    )


@pytest.mark.parametrize("query", EXPECTED_RESULTS, ids=lambda query: query.__name__)
def test_standard_analyses(spark, worked_dir, query):
    assert collect_rows(query(spark, worked_dir)) == EXPECTED_RESULTS[query]


def test_longest_shortages_exclude_unmatched_and_undated_notices(spark, worked_dir):
    longest_df = analyses.longest_current_shortages(spark, worked_dir).select(
        "generic_name", "ndc_labeler", "days_active"
    )
    oldest_first = [
        ("betanol", "BIG LABS", 100),
        ("Alfamide", "Big Labs", 21),
        ("alfamide", "Big Labs", 10),
    ]
    assert collect_rows(longest_df) == [*oldest_first, ("gammol", "Small Labs", 1)]


def test_episodes_merge_overlapping_notices_and_split_on_gaps(spark, worked_dir):
    as_of = date(2026, 2, 8)
    recurring_episodes = [
        ("A", 1, date(2026, 1, 1), date(2026, 1, 10), 1, None),
        ("A", 2, date(2026, 1, 18), as_of, 2, 7),
    ]
    single_episodes = [
        ("B", 1, date(2025, 10, 31), as_of, 1, None),
        ("C", 1, date(2026, 2, 7), as_of, 1, None),
    ]
    assert_same_rows(
        supply.shortage_episodes(spark, worked_dir),
        recurring_episodes + single_episodes,
    )


def test_package_sizes_are_exact_beyond_max_decimal_precision(spark, worked_dir):
    expected = [("TABLET", "10 to 99", 2, 2, 1.0), ("ML", "under 10", 2, 2, 1.0)]
    assert_same_rows(supply.package_size_exposure(spark, worked_dir), expected)


def test_lenient_date_parsing(spark, worked_dir):
    recovered = [
        ("update_date", "2026-02-02", 1, date(2026, 2, 2)),
        ("update_date", " 2/3/2026", 1, date(2026, 2, 3)),
    ]
    unparseable = [
        ("update_date", "soon", 1, None),
        ("initial_posting_date", "soon", 1, None),
    ]
    assert_same_rows(
        monitoring.recover_dates(spark, worked_dir), recovered + unparseable
    )


def test_month_end_status_excludes_updates_arriving_after_month_end(spark, tmp_path):
    november, december, january = (
        datetime(*year_month, 15, tzinfo=UTC)
        for year_month in [(2025, 11), (2025, 12), (2026, 1)]
    )
    updates = records(
        "update_id package_ndc initial_posting_date status published_at pulled_at",
        (1, "A1", "first", "Current", november, november),
        (2, "A1", "first", "Resolved", december, january),
        (3, "A1", "second", "CURRENT", december, december),
        (4, "B1", "first", "paused", january, january),
    )
    prior_month_rows = [
        (date(2025, 11, 1), "Current", 1, 1),
        (date(2025, 12, 1), "Current", 2, 1),
    ]
    january_rows = [
        (date(2026, 1, 1), status, 1, 1) for status in ("Current", "Resolved", "Other")
    ]
    assert_same_rows(
        changes.month_end_status(
            spark, write_tables(tmp_path, shortage_updates=updates)
        ),
        prior_month_rows + january_rows,
    )


def test_each_duplicate_id_is_counted_once(spark, tmp_path):
    input_dir = write_tables(
        tmp_path, shortages=records("shortage_id", *zip([1, 1, 1, 2, 2, 3]))
    )
    assert collect_rows(monitoring.duplicate_key_count(spark, input_dir)) == [
        ("duplicate_shortage_ids", 2)
    ]
    assert ("duplicate_shortage_ids", 2.0) in collect_rows(
        monitoring.data_quality_checks(spark, input_dir)
    )


def test_large_unmatched_sample_has_enriched_ids(spark, tmp_path):
    unmatched_shortages = [
        {"shortage_id": -code, "package_ndc": f"{code:05d}"} for code in range(21_000)
    ]
    input_dir = write_tables(tmp_path, shortages=unmatched_shortages)
    sample_df = monitoring.unmatched_sample(spark, input_dir, n=20_000).select(
        "shortage_id", "package_ndc"
    )
    assert_same_rows(
        sample_df, [(code + 1, f"{code:05d}") for code in range(1_000, 21_000)]
    )


def test_korean_names_are_compared_by_decomposed_jamo(spark, tmp_path):
    shortages = records("company_name", ("한미 pharma inc",), ("대웅제악",))
    products = records("labeler_name", ("종근 pharma inc",), ("대웅제약",))
    input_dir = write_tables(tmp_path, shortages=shortages, products=products)
    common_prefix = "대웅제ᄋ"
    assert collect_rows(supply.similar_company_names(spark, input_dir)) == [
        (f"{common_prefix}ᅡᆨ", f"{common_prefix}ᅣᆨ", 1, 1)
    ]
