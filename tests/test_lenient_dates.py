"""Test lenient date parsing of raw notices against hand-computed expected values."""

from datetime import date

import pytest

from rxgap.analytics.quality import recover_notice_dates
from tests.helpers import make_df, collect_rows

DATE_PARSE_CASES = {
    "20240229": (date(2024, 2, 29), "YYYYMMDD"),
    "\u00a0\t2/9/2024 23:59:59\n": (date(2024, 2, 9), "M/D/YYYY"),
    "0001-01-01 00:00": (date(1, 1, 1), "YYYY-MM-DD"),
    "1582-10-10": (date(1582, 10, 10), "YYYY-MM-DD"),
    "02/29/00": (date(2000, 2, 29), "M/D/YY"),
    "1/2/99": (date(2099, 1, 2), "M/D/YY"),
    **dict.fromkeys([None, "", " \u2003\r\n"], (None, "missing")),
    **dict.fromkeys(
        ["20230229", "00000101", "2/29/1900", "2024-2-9", "1/2/024", "12:30"],
        (None, "unreadable"),
    ),
    **dict.fromkeys(
        ["1/2/24 24:00", "1/2/24  09:00", "1/2/24 09:00 09:00", "\uff11/2/24"],
        (None, "unreadable"),
    ),
}


def notices(spark, *date_rows):
    fields = ("record_no", "initial_posting_date", "update_date")
    return make_df(
        spark,
        "shortage_records",
        *(
            dict(zip(fields, (record_no, *row)))
            for record_no, row in enumerate(date_rows)
        )
    )


def test_returns_parsed_date_and_detected_format(spark):
    result_df = recover_notice_dates(notices(spark, *zip(DATE_PARSE_CASES))).orderBy(
        "record_no"
    )
    assert (
        dict(
            zip(
                DATE_PARSE_CASES,
                collect_rows(result_df.select("posted_on", "posted_format")),
            )
        )
        == DATE_PARSE_CASES
    )


def test_uses_first_format_that_yields_valid_date(spark):
    records_df = notices(spark, ("1.13.2024", "2.1.2024"), ("1x2x2024", "20240101"))
    assert sorted(
        collect_rows(recover_notice_dates(records_df, ["D.M.YYYY", "M.D.YYYY"]))
    ) == [
        (0, date(2024, 1, 13), "M.D.YYYY", date(2024, 1, 2), "D.M.YYYY", -11),
        (1, None, "unreadable", None, "unreadable", None),
    ]


@pytest.mark.parametrize("date_format", ["YYYY-MM", "YYY-M-D", "D/D/YY"])
def test_format_requires_exactly_one_year_month_and_day(spark, date_format):
    with pytest.raises(ValueError, match="one year, one month and one day"):
        recover_notice_dates(notices(spark), [date_format])
