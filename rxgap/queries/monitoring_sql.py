"""DuckDB SQL equivalents of the data quality and health checks."""

from rxgap.queries import analyses_sql
from rxgap.queries.common_sql import (
    WITH_NOTICES,
    parse_date,
    fold,
    rounded_ratio,
    strip,
)
from rxgap.queries.loading_sql import ENRICH_SHORTAGES
from rxgap.schemas import BASE_TABLES, NOTICE

JOIN_COVERAGE = f"""{WITH_NOTICES}
SELECT 'ndc_join_coverage' AS metric, count(*) AS total_rows, count(product_ndc) AS joined_rows,
    total_rows - joined_rows AS unjoined_rows, {rounded_ratio("100 * joined_rows", "total_rows", 2)} AS join_success_pct
FROM notices
"""

MISSING_FIELD_COUNTS = " UNION ALL ".join(
    f"""SELECT 'missing_{column}' AS metric, count(*) FILTER (coalesce({column}, '') SIMILAR TO ' *') AS issue_count
    FROM shortages"""
    for column in ("package_ndc", "company_name", "status")
)

INVALID_DATE_COUNTS = " UNION ALL ".join(rf"""SELECT 'invalid_{column}_dt' AS metric,
        count(*) FILTER ({column} NOT SIMILAR TO '|\d{{8}}|\d\d?/\d\d?/\d{{4}}') AS invalid_count
    FROM shortages""" for column in ("initial_posting_date", "update_date"))

DUPLICATE_KEY_COUNT = """
SELECT 'duplicate_shortage_ids' AS metric, count(*) AS duplicate_count
FROM (FROM shortages QUALIFY row_number() OVER (PARTITION BY shortage_id) = 2)
"""

DATA_QUALITY_CHECKS = f"""
SELECT unnest(['total_rows', 'joined_rows', 'unjoined_rows', 'join_success_pct']) AS metric,
    unnest([total_rows, joined_rows, unjoined_rows, join_success_pct]) AS value
FROM ({JOIN_COVERAGE})
UNION ALL {MISSING_FIELD_COUNTS} UNION ALL {INVALID_DATE_COUNTS} UNION ALL {DUPLICATE_KEY_COUNT}
"""

TABLE_ROW_COUNTS = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count FROM {name}"
    for name in BASE_TABLES
)

NON_EMPTY_CHECK = """
SELECT 'shortages_status' AS check_name, if(count(*) = 0, 'FAIL', 'PASS') AS result, count(*) AS row_count
FROM shortages
"""

LATEST_UPDATE = f"""
SELECT 'latest_update_date' AS metric, max({parse_date("update_date")}) AS most_recent_update FROM shortages
"""

STATUS_SUMMARY = f"""
SELECT 'status_summary' AS metric, min(s.status) AS status, count(*) AS row_count
FROM shortages s GROUP BY {fold("s.status")}
"""

UNMATCHED_SAMPLE = f"""{WITH_NOTICES}
SELECT shortage_id, package_ndc, shortage_generic_name, company_name, status
FROM enriched WHERE product_ndc ISNULL QUALIFY rank() OVER (ORDER BY -shortage_id) <= 15
"""

DUPLICATE_NOTICES = f"""
SELECT package_ndc, initial_posting_date, count(*) AS row_count, min(shortage_id) AS first_shortage_id,
    count(DISTINCT {fold("status")}) AS statuses, count(DISTINCT {fold("company_name")}) AS companies,
    count(DISTINCT [{", ".join(NOTICE.names)}]) = 1 AS identical
FROM shortages WHERE package_ndc NOTNULL AND initial_posting_date NOTNULL GROUP BY 1, 2 HAVING row_count > 1
"""

_TABLES = {
    **{name: f"FROM {name}" for name in BASE_TABLES},
    "enriched": ENRICH_SHORTAGES,
}
_VIEWS = {
    "current_package_shortages": analyses_sql.CURRENT_PACKAGE_SHORTAGES,
    "multi_package_shortages": analyses_sql.MULTI_PACKAGE_SHORTAGES,
    "manufacturer_risk_analysis": analyses_sql.MANUFACTURER_RISK_ANALYSIS,
    "current_manufacturer_risk": analyses_sql.CURRENT_MANUFACTURER_RISK,
}
_OBJECT_ROW_COUNTS = " UNION ALL ".join(
    f"SELECT '{name}' AS object_name, '{status}' AS status, count(*) AS row_count FROM ({query})"
    for status, queries in (("exists", _TABLES), ("available", _VIEWS))
    for name, query in queries.items()
)

HEALTH_CHECKS = f"""
SELECT *, if(row_count = 0 AND status = 'exists' AND object_name <> 'contacts', 'FAIL', 'PASS') AS result,
    if(object_name = 'enriched', (SELECT most_recent_update FROM ({LATEST_UPDATE})), NULL) AS most_recent_update
FROM ({_OBJECT_ROW_COUNTS})
"""

SCHEMA_SNAPSHOT = " UNION ALL ".join(f"""
    SELECT '{name}' AS table_name, column_name, position, replace(lower(column_type), 'varchar', 'string') AS data_type,
        '{name}' = 'enriched' OR (position > 1 AND column_name <> 'shortage_id') AS is_nullable, null_count
    FROM (SELECT *, CAST(row_number() OVER () AS INTEGER) AS position FROM (DESCRIBE {query}))
    JOIN (
        UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM ({query}))
        ON COLUMNS(*) INTO NAME column_name VALUE null_count
    ) USING (column_name)
    """ for name, query in _TABLES.items())

MONITORING_REPORT = " UNION ALL ".join(
    f"""SELECT '{section}' AS section, '{check_name}' AS check_name, metric, CAST(value AS DOUBLE) AS value, result
    FROM ({metrics_query}) AS figures (metric, value, result)"""
    for section, check_name, metrics_query in [
        (
            "summary",
            "top_manufacturers",
            f"SELECT #1, #2, 'PASS' FROM ({analyses_sql.RANKED_MANUFACTURERS} LIMIT 15)",
        ),
        (
            "summary",
            "package_type_distribution",
            f"SELECT #1, #2, 'PASS' FROM ({analyses_sql.PACKAGE_TYPE_DISTRIBUTION})",
        ),
        (
            "schema",
            "schema_snapshot",
            f"SELECT table_name, count(*), 'PASS' FROM ({SCHEMA_SNAPSHOT}) GROUP BY 1",
        ),
        (
            "health",
            "health_checks",
            f"SELECT object_name, row_count, result FROM ({HEALTH_CHECKS})",
        ),
        (
            "quality",
            "data_quality_checks",
            f"SELECT metric, value, 'PASS' FROM ({DATA_QUALITY_CHECKS})",
        ),
        (
            "quality",
            "status_summary",
            f"SELECT status, row_count, 'PASS' FROM ({STATUS_SUMMARY})",
        ),
        (
            "quality",
            "unmatched_sample",
            f"SELECT 'rows', count(*), 'PASS' FROM ({UNMATCHED_SAMPLE})",
        ),
        (
            "analysis",
            "analysis_report",
            f"SELECT analysis, row_count, 'PASS' FROM ({analyses_sql.ANALYSIS_REPORT})",
        ),
    ]
)

RECOVER_DATES = rf"""WITH texts AS (
    SELECT field, written, {strip("written")} AS bare, count(*) AS notices
    FROM (UNPIVOT shortages ON initial_posting_date, update_date INTO NAME field VALUE written) GROUP BY ALL
)
SELECT field, written, notices,
    coalesce({parse_date("bare")}, CASE WHEN bare SIMILAR TO '\d{{4}}-\d\d-\d\d' THEN TRY_CAST(bare AS DATE) END) AS recovered
FROM texts WHERE trim(written, ' ') <> '' AND {parse_date("written")} IS NULL
"""

RECOVER_NOTICE_DATES = rf"""WITH texts AS (
    SELECT record_no, unnest(['posted', 'updated']) AS field, unnest([initial_posting_date, update_date]) AS written
    FROM shortage_records
), readings AS (
    SELECT record_no, field, regexp_replace({strip("written")}, ' ([01]\d|2[0-3])(:[0-5]\d){{1,2}}$', '') AS bare,
        CASE WHEN bare SIMILAR TO '\d{{4}}-\d\d-\d\d' THEN 'YYYY-MM-DD' WHEN bare LIKE '%/%/__' THEN 'M/D/YY'
            WHEN bare LIKE '%/%' THEN 'M/D/YYYY' ELSE 'YYYYMMDD' END AS shape,
        CASE shape WHEN 'YYYY-MM-DD' THEN replace(bare, '-', '')
            WHEN 'M/D/YY' THEN left(bare, -2) || '20' || right(bare, 2) ELSE bare END AS usual
    FROM texts
), days AS (
    SELECT record_no, field, {parse_date("usual")} AS found,
        CASE WHEN found NOTNULL THEN shape WHEN bare <> '' THEN 'unreadable' ELSE 'missing' END AS format
    FROM readings
)
SELECT record_no, p.found AS posted_on, p.format AS posted_format, u.found AS updated_on, u.format AS updated_format,
    CAST(u.found - p.found AS INTEGER) AS duration_days
FROM days p JOIN days u USING (record_no) WHERE p.field = 'posted' AND u.field = 'updated'
"""
