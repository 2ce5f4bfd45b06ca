"""Date parsing, age calculation, and timestamp helpers that are independent of the session time zone."""

import re
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    current_date,
    date_from_unix_date,
    datediff,
    floor,
    lit,
    regexp_replace,
    replace,
    struct,
    substring_index,
    timestamp_micros,
    try_to_date,
    unix_micros,
    unix_seconds,
    when,
)

from rxgap.functions.columns import ColumnOrName, as_column, built_once
from rxgap.functions.text import strip_text

# The two standard date formats in notices: YYYYMMDD and M/D/YYYY.
COMPACT_DATE = r"\A[0-9]{8}\z"
SLASHED_DATE = r"\A[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"

# Regex for each token in a date format such as M/D/YY.
_FORMAT_FIELDS = {
    "YYYY": "(?<year>(?!0000)[0-9]{4})",
    "YY": "(?<year>[0-9]{2})",
    "MM": "(?<month>[0-9]{2})",
    "M": "(?<month>[0-9]{1,2})",
    "DD": "(?<day>[0-9]{2})",
    "D": "(?<day>[0-9]{1,2})",
}
_TRAILING_TIME = r" (?:[01][0-9]|2[0-3]):[0-5][0-9](?::[0-5][0-9])?\z"

SECONDS_PER_DAY = 86_400
MICROSECONDS_PER_HOUR = 3_600_000_000


def has_date_shape(text: ColumnOrName) -> Column:
    """Check whether the whole string matches a standard date format. Invalid dates like ``20230230`` also match."""
    return as_column(text).rlike(f"{COMPACT_DATE}|{SLASHED_DATE}")


@built_once
def parse_date(text: ColumnOrName, fallback_formats: Sequence[str] = ()) -> Column:
    """Parse a notice date, returning null for unrecognized formats and invalid calendar dates.

    ``fallback_formats`` are Spark datetime patterns to try, in order, if the standard formats fail.
    """
    text = as_column(text)
    from_compact = concat_ws(
        "-", text.substr(1, 4), text.substr(5, 2), text.substr(7, 2)
    )
    month_and_day = replace(substring_index(text, "/", 2), lit("/"), lit("-"))
    from_slashed = concat_ws("-", substring_index(text, "/", -1), month_and_day)
    # Reject year 0, which Spark accepts but the civil calendar does not have.
    iso_date = when(
        text.rlike(SLASHED_DATE) & ~text.endswith("0000"), from_slashed
    ).when(text.rlike(COMPACT_DATE) & ~text.startswith("0000"), from_compact)
    return coalesce(
        iso_date.try_cast("date"),
        *(try_to_date(text, pattern) for pattern in fallback_formats),
    )


def strip_time_suffix(text: ColumnOrName) -> Column:
    """Strip surrounding whitespace, then remove one trailing time such as `` 09:30``."""
    return regexp_replace(strip_text(text), _TRAILING_TIME, "")


def parse_date_with_formats(text: ColumnOrName, formats: Sequence[str]) -> Column:
    """Parse the whole string into a (``day``, ``format``) struct using the first format that gives a valid date.

    Each format needs one each of ``YYYY`` or ``YY`` (2000 to 2099), ``MM`` or ``M``, and ``DD`` or ``D``; single-letter
    tokens match one or two digits. If parsing fails, ``day`` is null and ``format`` is ``missing`` for null or empty
    input, or ``unreadable`` otherwise.
    """
    text = as_column(text)

    def build_result(parsed_date: Column, fmt: Column) -> Column:
        return struct(parsed_date.alias("day"), fmt.alias("format"))

    dates_by_format = {fmt: _parse_date_in_format(text, fmt) for fmt in formats}
    failure_reason = when(text != "", "unreadable").otherwise("missing")
    candidates = (
        when(parsed_date.isNotNull(), build_result(parsed_date, lit(fmt)))
        for fmt, parsed_date in dates_by_format.items()
    )
    return coalesce(*candidates, build_result(lit(None).cast("date"), failure_reason))


def _parse_date_in_format(text: Column, date_format: str) -> Column:
    parts = re.split("(Y+|M+|D+)", date_format)
    fields = parts[1::2]
    if sorted(field[0] for field in fields) != ["D", "M", "Y"] or set(fields) - set(
        _FORMAT_FIELDS
    ):
        raise ValueError(
            f"the date format {date_format!r} must hold one year, one month and one day"
        )
    pattern = (
        r"\A"
        + "".join(_FORMAT_FIELDS.get(part) or re.escape(part) for part in parts)
        + r"\z"
    )
    century = "20" if "YY" in parts else ""
    iso_date = regexp_replace(text, pattern, century + "${year}-${month}-${day}")
    return when(text.rlike(pattern), iso_date.try_cast("date"))


def reporting_day(as_of: date | None) -> Column:
    """Return the reporting date: ``as_of`` if provided, otherwise the current date."""
    return current_date() if as_of is None else lit(as_of.isoformat()).cast("date")


def age_in_days(start: ColumnOrName, as_of: date | None) -> Column:
    """Return the number of days from ``start`` to the reporting date; negative if ``start`` is later."""
    return datediff(reporting_day(as_of), start)


def utc_day(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def add_hours(timestamp: ColumnOrName, hours: int) -> Column:
    """Add elapsed hours to a timestamp, regardless of time zone or daylight saving transitions."""
    return timestamp_micros(unix_micros(timestamp) + hours * MICROSECONDS_PER_HOUR)
