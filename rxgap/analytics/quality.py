"""Data quality checks for shortage notices."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    desc,
    isnull,
    lit,
    when,
)

from rxgap.functions.dates import (
    strip_time_suffix,
    has_date_shape,
    parse_date,
    parse_date_with_formats,
)
from rxgap.functions.ratios import safe_percent
from rxgap.functions.text import is_blank, strip_text
from rxgap.operators.grouping import count_distinct_text, group_by_text
from rxgap.operators.joins import salted_lookup_join
from rxgap.operators.reshape import explode_labelled_rows
from rxgap.schemas import NOTICE, NOTICE_KEY
from rxgap.transforms.enrich import ENRICHED_ORDER, is_matched

PASS = "PASS"
FAIL = "FAIL"

# A notice missing any of these fields is of little use to the analyses.
REQUIRED_FIELDS = ("package_ndc", "company_name", "status")
DATE_FIELDS = ("initial_posting_date", "update_date")

# Date formats known to occur in raw notices.
NOTICE_DATE_FORMATS = ("YYYYMMDD", "M/D/YYYY", "YYYY-MM-DD", "M/D/YY")


def join_coverage(enriched: DataFrame) -> DataFrame:
    """Return one row with the count and percentage of notices that matched a product."""
    return enriched.agg(
        explode_labelled_rows("metric", {"ndc_join_coverage": _coverage_aggregates()})
    )


def missing_field_counts(enriched: DataFrame) -> DataFrame:
    """Count the null, empty or space-only values in each required field."""
    return _aggregate_metric_rows(enriched, _missing_field_aggregates(), "issue_count")


def invalid_date_counts(enriched: DataFrame) -> DataFrame:
    """Count non-empty values that match neither date format, per date field. Calendar validity is not checked."""
    return _aggregate_metric_rows(enriched, _invalid_date_aggregates(), "invalid_count")


def recover_dates(shortages: DataFrame, fallback_formats: Sequence[str]) -> DataFrame:
    """Return each non-blank date string that fails to parse, with its notice count and recovered date.

    Recovery strips the string, then tries the standard formats and ``fallback_formats``; it gives null if none match.
    """
    grouped_dates = shortages.unpivot(
        [], list(DATE_FIELDS), "field", "written"
    ).groupBy("field", "written")
    invalid_dates = grouped_dates.agg(count("*").alias("notices")).filter(
        ~is_blank("written") & isnull(parse_date("written"))
    )
    return invalid_dates.withColumn(
        "recovered", parse_date(strip_text("written"), fallback_formats)
    )


def recover_notice_dates(
    shortage_records: DataFrame, formats: Sequence[str] = NOTICE_DATE_FORMATS
) -> DataFrame:
    """Return each raw notice's posting and update dates, their detected formats, and the days between them.

    Surrounding whitespace and a trailing time are ignored. A value that matches none of ``formats`` gives a null date
    and the format ``missing`` or ``unreadable``. The duration is negative if the update precedes the posting.
    """
    fields = dict(zip(("posted", "updated"), DATE_FIELDS))
    date_strings = shortage_records.select(
        "record_no",
        *(strip_time_suffix(field).alias(name) for name, field in fields.items()),
    )
    return date_strings.withColumns(
        {name: parse_date_with_formats(name, formats) for name in fields}
    ).select(
        "record_no",
        col("posted.day").alias("posted_on"),
        col("posted.format").alias("posted_format"),
        col("updated.day").alias("updated_on"),
        col("updated.format").alias("updated_format"),
        datediff("updated.day", "posted.day").alias("duration_days"),
    )


def duplicate_key_count(df: DataFrame, key: str = "shortage_id") -> DataFrame:
    """Return one row with the number of distinct ``key`` values that occur more than once."""
    aggregates = {f"duplicate_{key}s": count_if(col("count") > 1)}
    return _aggregate_metric_rows(
        df.groupBy(key).count(), aggregates, "duplicate_count"
    )


def data_quality_checks(
    enriched: DataFrame, shortages: DataFrame | None = None
) -> DataFrame:
    """Return the join coverage, missing field, invalid date and duplicate ID checks as ``metric``/``value`` rows.

    The first three share one scan. IDs are checked in ``shortages`` if provided, which avoids a second join
    when ``enriched`` is not a stored table.
    """
    aggregates = {
        **_coverage_aggregates(),
        **_missing_field_aggregates(),
        **_invalid_date_aggregates(),
    }
    metrics = _aggregate_metric_rows(
        enriched,
        {name: value.cast("double") for name, value in aggregates.items()},
        "value",
    )
    duplicate_counts = duplicate_key_count(enriched if shortages is None else shortages)
    return metrics.unionByName(
        duplicate_counts.select(
            "metric", col("duplicate_count").cast("double").alias("value")
        )
    )


def status_summary(notices: DataFrame) -> DataFrame:
    """Count notices by status. Null and blank statuses form separate groups."""
    status_counts = group_by_text(
        notices.groupBy("status").count(), ["status"], F.sum("count").alias("row_count")
    )
    return status_counts.select(lit("status_summary").alias("metric"), "*").orderBy(
        desc("row_count"), "status"
    )


def unmatched_sample(enriched: DataFrame, n: int = 15) -> DataFrame:
    """Return the last ``n`` unmatched notices in the enriched table, for debugging gaps in the catalog."""
    return (
        enriched.filter(~is_matched())
        .select(
            "shortage_id",
            "package_ndc",
            "shortage_generic_name",
            "company_name",
            "status",
        )
        .orderBy(*map(desc, ENRICHED_ORDER))
        .limit(n)
    )


def non_empty_check(df: DataFrame, check_name: str) -> DataFrame:
    """Return a one-row check result that passes if the table is not empty."""
    outcome = {
        "result": when(count("*") > 0, PASS).otherwise(FAIL),
        "row_count": count("*"),
    }
    return df.agg(explode_labelled_rows("check_name", {check_name: outcome}))


def latest_update(enriched: DataFrame) -> DataFrame:
    """Return one row with the latest update date, comparing parsed dates rather than strings."""
    return _aggregate_metric_rows(
        enriched, {"latest_update_date": F.max("update_date_dt")}, "most_recent_update"
    )


def duplicate_notices(shortages: DataFrame) -> DataFrame:
    """Summarize notices that share a package and posting date, distinguishing exact duplicates from conflicts."""
    duplicate_keys = shortages.groupBy(*NOTICE_KEY).count().filter(col("count") > 1)
    variants = (
        salted_lookup_join(
            shortages, duplicate_keys, NOTICE_KEY, "left_semi", row_id="shortage_id"
        )
        .groupBy(*NOTICE.names)
        .agg(count("*").alias("copies"), F.min("shortage_id").alias("shortage_id"))
    )
    return variants.groupBy(*NOTICE_KEY).agg(
        F.sum("copies").alias("row_count"),
        F.min("shortage_id").alias("first_shortage_id"),
        count_distinct_text("status").alias("statuses"),
        count_distinct_text("company_name").alias("companies"),
        (count("*") == 1).alias("identical"),
    )


def _coverage_aggregates() -> dict[str, Column]:
    matched_count = count_if(is_matched())
    return {
        "total_rows": count("*"),
        "joined_rows": matched_count,
        "unjoined_rows": count("*") - matched_count,
        "join_success_pct": safe_percent(matched_count, count("*")),
    }


def _missing_field_aggregates() -> dict[str, Column]:
    return {f"missing_{name}": count_if(is_blank(name)) for name in REQUIRED_FIELDS}


def _invalid_date_aggregates() -> dict[str, Column]:
    return {
        f"invalid_{name}_dt": count_if((col(name) != "") & ~has_date_shape(name))
        for name in DATE_FIELDS
    }


def _aggregate_metric_rows(
    df: DataFrame, aggregates: Mapping[str, Column], value_name: str
) -> DataFrame:
    return df.agg(
        explode_labelled_rows(
            "metric", {name: {value_name: value} for name, value in aggregates.items()}
        )
    )
