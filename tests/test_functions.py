"""Test column functions against hand-computed expected values."""

from datetime import UTC, date, datetime

import pytest
from pyspark.sql.functions import col, lit

from rxgap.functions import classify, dates, packaging, ratios, text
from rxgap.operators.reshape import create_small_df
from tests import brute_force
from tests.helpers import collect_rows


@pytest.fixture
def check(spark):
    def assert_cases(column_fn, cases, data_type="string"):
        input_df = create_small_df(
            spark, [(value,) for value, _ in cases], f"value {data_type}"
        )
        assert collect_rows(input_df.select("value", column_fn("value"))) == cases

    return assert_cases


def test_fold_matches_canonical_decomposition_without_combining_marks(check):
    names = [
        "Ácme",
        "ÁCME ",
        "İstanbul",
        "Straße",
        "Việt",
        "Ёлка",
        "Άλφα",
        "製薬 ガ",
        "5 µg",
        "Øre",
        "",
    ]
    letters = "".join(map(chr, [*range(0xC0, 0x250), *range(0x1E00, 0x1F00)]))
    check(
        text.fold,
        [(name, brute_force.fold_case_and_accents(name)) for name in [*names, letters]]
        + [(None, None)],
    )


def test_fold_handles_high_code_points_final_sigma_and_optional_hangul_decomposition(
    check,
):
    check(
        text.fold,
        [
            ("ΟΔΟΣ", "οδοσ"),
            ("οδός", "οδοσ"),
            ("\uf900\ufb2a\U0002f800", "\u8c48\u05e9\u4e3d"),
        ],
    )
    syllables = "".join(map(chr, range(0xABFF, 0xD7A5))) + " 💊\n"
    check(
        text.decompose_syllables,
        [
            (syllables, brute_force.fold_case_and_accents(syllables)),
            ("plain", "plain"),
            (None, None),
        ],
    )


def test_text_comparison_ignores_case_and_accents_but_not_spaces(check):
    check(
        classify.is_current,
        [("CURRENT", True), ("Currént", True), ("Current ", False), (None, None)],
    )
    check(
        lambda value: text.same_text(value, "Santé"),
        [("SANTE", True), ("santé", True), ("sant", False)],
    )


def test_clean_code_strips_whitespace_and_nullifies_placeholders(check):
    valid_cases = [
        (" 0001-01\t", "0001-01"),
        ("\xa00001-01\n", "0001-01"),
        ("1 1", "1 1"),
        ("none", "none"),
        ("n/a", "n/a"),
    ]
    check(
        text.clean_code,
        valid_cases
        + [(code, None) for code in ["", " ", "NaN", " N/A ", "NULL", "None", None]],
    )


def test_null_placeholders_are_configurable(check):
    check(
        lambda value: text.clean_code(value, ["?", "0"]),
        [(" ?", None), ("0", None), ("N/A", "N/A"), ("00", "00")],
    )
    check(
        text.null_tokens,
        [("NA", None), ("", None), (" NA", " NA"), ("NaN", "NaN"), (" ", " ")],
    )


def test_is_blank_matches_only_null_empty_or_spaces(check):
    check(
        text.is_blank,
        [(None, True), ("", True), ("  ", True), ("\t", False), ("\xa0", False)],
    )


def test_list_serialization_and_parsing(check):
    cases = [
        (["A", "B"], "['A', 'B']"),
        ([], "[]"),
        ([None, ""], "[None, '']"),
        (["it's"], "['it's']"),
        (None, None),
    ]
    check(text.list_to_text, cases, "array<string>")
    check(
        text.list_items,
        [("['A', None, '', 'B']", ["A", "B"]), ("[]", []), (None, None)],
    )
    check(
        text.first_item,
        [("[None, 'Skin']", "skin"), ("['', 'Skin']", None), ("[]", None)],
    )


def test_parse_date_accepts_two_formats_and_rejects_invalid_dates(check):
    valid_cases = [
        (date_str, date(2020, 1, 2))
        for date_str in ["20200102", "1/2/2020", "01/02/2020"]
    ]
    invalid_dates = ["20230230", "13/45/2020", "2/29/1900", "00000101", "1/1/0000"]
    malformed = [
        "2020-01-02",
        "unknown",
        "",
        " 1/2/2020",
        "20200102\n",
        "1/2/20",
        "202001020",
    ]
    check(
        dates.parse_date,
        valid_cases
        + [(date_str, None) for date_str in [*invalid_dates, *malformed, None]],
    )
    check(
        dates.has_date_shape,
        [
            (date_str, date_str in invalid_dates)
            for date_str in invalid_dates + malformed
        ],
    )


def test_parse_date_accepts_additional_formats(check):
    cases = [
        ("2020-01-02", date(2020, 1, 2)),
        ("1/3/2020", date(2020, 1, 3)),
        ("2020-02-30", None),
    ]
    check(lambda value: dates.parse_date(value, ["yyyy-MM-dd"]), cases)


def test_ages_count_whole_days_and_may_be_negative(check):
    cases = [
        (date(2012, 1, 1), 5152),
        (date(2012, 2, 22), 5100),
        (date(2026, 2, 9), -1),
        (None, None),
    ]
    check(lambda value: dates.age_in_days(value, date(2026, 2, 8)), cases, "date")


def test_utc_day_and_add_hours_ignore_session_time_zone(check):
    end_of_day = datetime(2025, 3, 31, 23, 59, tzinfo=UTC)
    before_epoch = datetime(1969, 12, 31, 23, tzinfo=UTC)
    check(
        dates.utc_day,
        [(end_of_day, date(2025, 3, 31)), (before_epoch, date(1969, 12, 31))],
        "timestamp",
    )
    check(
        lambda value: dates.add_hours(value, 720),
        [(end_of_day, datetime(2025, 4, 30, 23, 59, tzinfo=UTC))],
        "timestamp",
    )


def test_ratios_round_half_away_from_zero(check):
    check(
        lambda value: ratios.rounded_ratio(value, lit(2), 0),
        [(5, 3.0), (-5, -3.0), (1, 1.0)],
        "bigint",
    )
    check(
        lambda value: ratios.rounded_ratio(value, lit(1000), 2),
        [(1005, 1.01), (1004, 1.0)],
        "bigint",
    )
    check(
        lambda value: ratios.safe_percent(lit(1578), value),
        [(1750, 90.17), (0, None)],
        "bigint",
    )


def test_is_branded_requires_non_empty_brand_name(check):
    check(
        classify.is_branded, [(None, False), ("", False), (" ", True), ("Brand", True)]
    )


def test_package_type_classification_follows_precedence(check):
    descriptions = [
        "25 VÍAL in 1 CARTON",
        "1 KIT in 1 CARTON",
        "1 KIT in 1 BOX",
        "10 AMPULE in 1 TRAY",
        "2 blisters",
    ]
    standard_types = ["Vial", "Carton", "Kit", "Other/Unknown", "Blister Pack"]
    check(classify.PACKAGE_TYPES.classify, list(zip(descriptions, standard_types)))
    dashboard_types = ["Vial", "Carton", "Other", "Other", "Blister"]
    check(
        classify.DASHBOARD_PACKAGE_TYPES.classify,
        list(zip(descriptions, dashboard_types)),
    )


def test_route_classification_follows_precedence_and_matches_substrings(check):
    cases = [
        ("['INTRAVENOUS', 'ORAL']", "Oral"),
        ("['CONJUNCTIVAL']", "Intravenous"),
        ("['EPIDURAL']", "Other"),
    ]
    check(classify.ROUTES.classify, [*cases, ("[]", "Other")])


def test_package_size_bands_are_exact_at_boundaries(check):
    cases = [
        (["0.1", "100"], "10 to 99"),
        (["9.99999999999999999999"], "under 10"),
        (["3", "33.333333333333333333"], "10 to 99"),
        (["125", ".8"], "100 to 999"),
        (["0010", "100.0"], "1000 or more"),
        (["0", "5000"], "under 10"),
        (["3." + "3" * 20, "3." + "0" * 19], "under 10"),
        (["3." + "3" * 400 + "4", "3"], "10 to 99"),
        (["999." + "9" * 200], "100 to 999"),
        (["9" * 50], "1000 or more"),
        (["9" * 50, "0"], "under 10"),
        ([".5"] * 60 + ["2"] * 60 + ["10"], "10 to 99"),
    ]
    check(
        lambda value: packaging.classify_size_band(col(value)), cases, "array<string>"
    )


def test_named_codes_are_extracted_from_innermost_parentheses(check):
    check(
        packaging.named_codes,
        [("KIT (a) * (see (b)) * (a) (open", ["a", "b"]), (None, None)],
    )
