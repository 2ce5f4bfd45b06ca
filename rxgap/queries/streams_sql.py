"""Expected final output of the streaming jobs, expressed as DuckDB SQL over the full history."""

from rxgap.queries.common_sql import (
    TODAY,
    WITH_REVISIONS,
    parse_date,
    fold,
    rounded_ratio,
)

STREAM_ENRICH_UPDATES = f"""
SELECT DISTINCT update_id, published_at, package_ndc, company_name, status, {parse_date("update_date")} AS update_date_dt,
    product_ndc, description AS package_description, labeler_name AS manufacturer, brand_name, product_type
FROM shortage_updates LEFT JOIN packages USING (package_ndc) LEFT JOIN products USING (product_ndc)
"""

STREAM_LATEST_NOTICES = f"""{WITH_REVISIONS}
SELECT package_ndc, initial_posting_date, update_id, published_at, company_name, status, availability,
    min(published_at) OVER notice AS first_published_at, count(*) OVER notice AS update_count
FROM revisions WINDOW notice AS (PARTITION BY package_ndc, initial_posting_date)
QUALIFY row_number() OVER (notice ORDER BY published_at DESC, update_id DESC) = 1
"""

STREAM_MANUFACTURER_RISK = f"""
SELECT min(n.company_name) AS company_name, count(DISTINCT package_ndc) AS current_affected_packages,
    count(DISTINCT product_ndc) AS current_affected_products
FROM ({STREAM_LATEST_NOTICES}) n LEFT JOIN packages USING (package_ndc)
WHERE {fold("status")} = 'current' AND n.company_name NOTNULL GROUP BY {fold("n.company_name")}
"""

STREAM_DAILY_QUALITY = f"""
SELECT CAST(make_timestamp(epoch_us(published_at)) AS DATE) AS day, count(*) AS updates,
    count(product_ndc) AS matched,
    updates - count(*) FILTER (trim(package_ndc, ' ') <> '' AND trim(company_name, ' ') <> ''
        AND trim(status, ' ') <> '') AS missing_fields,
    count(*) FILTER (pulled_at > published_at + INTERVAL 24 HOUR) AS late,
    {rounded_ratio("100 * matched", "updates", 2)} AS join_success_pct
FROM (SELECT DISTINCT * FROM shortage_updates) LEFT JOIN packages USING (package_ndc)
WHERE published_at NOTNULL GROUP BY 1
"""

STREAM_STATUS_CHANGES = f"""{WITH_REVISIONS}, accepted AS (
    FROM revisions a WHERE NOT EXISTS (
        FROM revisions b
        WHERE b.package_ndc = a.package_ndc AND b.initial_posting_date = a.initial_posting_date
            AND (b.pulled_at, b.update_id) < (a.pulled_at, a.update_id) AND b.published_at > a.published_at
    )
)
SELECT update_id, package_ndc, initial_posting_date, published_at, lag(status) OVER arrival AS old_status,
    status AS new_status
FROM accepted WINDOW arrival AS (PARTITION BY package_ndc, initial_posting_date ORDER BY pulled_at, update_id)
QUALIFY row_number() OVER arrival > 1 AND {fold("old_status")} IS DISTINCT FROM {fold("status")}
"""

STREAM_OVERDUE_NOTICES = f"""{WITH_REVISIONS}
SELECT update_id, package_ndc, initial_posting_date, company_name, published_at + INTERVAL 720 HOUR AS due_at,
    lead(published_at) OVER (
        PARTITION BY package_ndc, initial_posting_date ORDER BY published_at, update_id
    ) AS next_published_at
FROM revisions
QUALIFY {fold("status")} = 'current' AND epoch_us(due_at) < epoch_us({TODAY})
    AND (next_published_at ISNULL OR next_published_at > due_at)
"""
