"""DuckDB reference SQL for the merge and history queries."""

from rxgap.queries.common_sql import (
    TODAY,
    WITH_CLEAN_EXPORT,
    WITH_REVISIONS,
    parse_date,
    fold,
)
from rxgap.schemas import NOTICE, PRODUCTS

_NOTICE_JOIN_CONDITION = """s.package_ndc IS NOT DISTINCT FROM n.package_ndc
    AND s.initial_posting_date IS NOT DISTINCT FROM n.initial_posting_date"""

_NEXT_ID = "(SELECT coalesce(max(shortage_id), 0) FROM shortages) + row_number() OVER (ORDER BY record_no)"


def _any_column_differs(old_alias: str, new_alias: str, columns: list[str]) -> str:
    return " OR ".join(
        f"{old_alias}.{name} IS DISTINCT FROM {new_alias}.{name}" for name in columns
    )


APPEND_SHORTAGES = f"""{WITH_CLEAN_EXPORT}
SELECT {_NEXT_ID} AS shortage_id, * EXCLUDE (record_no, contact_info)
FROM new_notices n ANTI JOIN shortages s ON {_NOTICE_JOIN_CONDITION}
"""

UPSERT_PRODUCTS = f"""{WITH_CLEAN_EXPORT}
SELECT n.*, CASE WHEN p.product_ndc IS NULL THEN 'inserted'
    WHEN {_any_column_differs("p", "n", PRODUCTS.names)} THEN 'updated' ELSE 'unchanged' END AS action
FROM new_products n LEFT JOIN products p ON p.product_ndc = n.product_ndc
UNION ALL
SELECT *, 'delisted' FROM products ANTI JOIN new_products USING (product_ndc)
"""

UPSERT_SHORTAGES = f"""{WITH_CLEAN_EXPORT}, winners AS (
    FROM new_notices
    QUALIFY row_number() OVER (
        PARTITION BY package_ndc, initial_posting_date
        ORDER BY {parse_date("update_date")} DESC NULLS LAST, record_no DESC
    ) = 1
), updated AS (
    SELECT s.shortage_id, {", ".join(f"n.{name}" for name in NOTICE.names)}
    FROM shortages s JOIN winners n ON {_NOTICE_JOIN_CONDITION}
    WHERE coalesce({parse_date("s.update_date")}, DATE '-infinity') < {parse_date("n.update_date")}
)
SELECT *, 'updated' AS action FROM updated
UNION ALL
SELECT *, 'kept' FROM shortages ANTI JOIN updated USING (shortage_id)
UNION ALL
SELECT {_NEXT_ID}, * EXCLUDE (record_no, contact_info), 'inserted'
FROM winners n ANTI JOIN shortages s ON {_NOTICE_JOIN_CONDITION}
"""

SYNC_PACKAGES = f"""{WITH_CLEAN_EXPORT}, compared AS (
    SELECT coalesce(o.package_ndc, n.package_ndc) AS code, o.product_ndc AS was, n.product_ndc AS becomes,
        CASE WHEN o.package_ndc IS NULL THEN 'added' WHEN n.package_ndc IS NULL THEN 'removed'
            ELSE 'changed' END AS change,
        concat_ws(',', if(o.product_ndc IS DISTINCT FROM n.product_ndc, 'product_ndc', NULL),
            if(o.description IS DISTINCT FROM n.description, 'description', NULL),
            if(o.marketing_start_date IS DISTINCT FROM n.marketing_start_date, 'marketing_start_date', NULL)
        ) AS differing
    FROM packages o FULL JOIN new_packages n ON o.package_ndc = n.package_ndc
)
SELECT code AS package_ndc, change, if(change = 'changed', differing, NULL) AS changed_columns,
    was AS old_product_ndc, becomes AS new_product_ndc,
    (SELECT count(*) FROM shortages s WHERE s.package_ndc = code) AS notices
FROM compared WHERE change <> 'changed' OR differing <> ''
"""

REENRICH_CHANGED_NOTICES = f"""{WITH_CLEAN_EXPORT}
SELECT s.shortage_id, s.package_ndc, ok.product_ndc AS old_product_ndc, nk.product_ndc AS new_product_ndc,
    CASE WHEN ok.product_ndc IS NOT DISTINCT FROM nk.product_ndc THEN 'details'
        WHEN ok.product_ndc IS NULL THEN 'newly_matched'
        WHEN nk.product_ndc IS NULL THEN 'lost_match' ELSE 'moved' END AS change
FROM shortages s
    LEFT JOIN packages ok ON ok.package_ndc = s.package_ndc
    LEFT JOIN products op ON op.product_ndc = ok.product_ndc
    LEFT JOIN new_packages nk ON nk.package_ndc = s.package_ndc
    LEFT JOIN new_products np ON np.product_ndc = nk.product_ndc
WHERE {_any_column_differs("ok", "nk", ["product_ndc", "description", "marketing_start_date"])}
    OR {_any_column_differs("op", "np", [name for name in PRODUCTS.names[1:] if name != "marketing_start_date"])}
"""

STATUS_HISTORY = f"""{WITH_REVISIONS}, marked AS (
    SELECT *, row_number() OVER in_order = 1
        OR lag({fold("status")}) OVER in_order IS DISTINCT FROM {fold("status")} AS begins
    FROM revisions
    WINDOW in_order AS (PARTITION BY package_ndc, initial_posting_date ORDER BY published_at, update_id)
), numbered AS (
    SELECT *, CAST(count_if(begins) OVER (
        PARTITION BY package_ndc, initial_posting_date ORDER BY published_at, update_id
    ) AS INTEGER) AS version
    FROM marked
)
SELECT package_ndc, initial_posting_date, version, max(status) FILTER (begins) AS status,
    min(published_at) AS valid_from,
    lead(min(published_at)) OVER (PARTITION BY package_ndc, initial_posting_date ORDER BY version) AS valid_to,
    count(*) AS update_count
FROM numbered GROUP BY package_ndc, initial_posting_date, version
"""

MONTH_END_STATUS = f"""{WITH_REVISIONS}, months AS (
    SELECT CAST(date_trunc('month', {TODAY}) - to_months(CAST(back AS INTEGER)) AS DATE) AS month
    FROM range(1, 13) AS steps (back)
), states AS (
    SELECT month, package_ndc, CASE {fold("status")} WHEN 'current' THEN 'Current' WHEN 'resolved' THEN 'Resolved'
        WHEN 'to be discontinued' THEN 'To Be Discontinued' ELSE 'Other' END AS status
    FROM months JOIN revisions ON epoch_us(greatest(published_at, pulled_at)) < epoch_us(month + INTERVAL 1 MONTH)
    QUALIFY row_number() OVER (
        PARTITION BY month, package_ndc, initial_posting_date ORDER BY published_at DESC, update_id DESC
    ) = 1
)
SELECT month, status, count(*) AS notices, count(DISTINCT package_ndc) AS packages FROM states GROUP BY ALL
"""
