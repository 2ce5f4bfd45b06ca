"""DuckDB SQL equivalents of the cleaning and enrichment queries."""

from rxgap.queries import analyses_sql
from rxgap.queries.common_sql import WITH_CLEAN_EXPORT, WITH_NOTICES, clean_code
from rxgap.schemas import BASE_TABLES, STAGED_SCHEMAS, TEXT

ENRICH_SHORTAGES = f"{WITH_NOTICES} SELECT * FROM enriched"

NORMALIZE_PRODUCTS = f"{WITH_CLEAN_EXPORT} SELECT * FROM new_products"

EXPLODE_PACKAGING = f"{WITH_CLEAN_EXPORT} SELECT * FROM new_packages"

NORMALIZE_SHORTAGES = f"{WITH_CLEAN_EXPORT} SELECT * FROM new_shortages"

EXTRACT_CONTACTS = f"""{WITH_CLEAN_EXPORT}
SELECT DISTINCT package_ndc, contact_info FROM new_notices WHERE contact_info IS NOT NULL
"""

RESOLVE_CONTACTS = f"""{WITH_CLEAN_EXPORT}
SELECT row_number() OVER (ORDER BY min(record_no)) AS contact_id,
    (SELECT min(shortage_id) FROM new_shortages s WHERE s.package_ndc = n.package_ndc) AS shortage_id,
    contact_info
FROM new_notices n WHERE contact_info IS NOT NULL GROUP BY package_ndc, contact_info
"""

CLEANING_AUDIT = f"""{WITH_CLEAN_EXPORT}, counted (entity, raw, usable, kept) AS (
    SELECT 'products', count(*), count({clean_code("product_ndc")}), (SELECT count(*) FROM new_products)
    FROM product_records
    UNION ALL
    SELECT 'packages', count(*), count({clean_code("element.package_ndc")}), (SELECT count(*) FROM new_packages)
    FROM elements
    UNION ALL
    SELECT 'shortages', count(*), count({clean_code("package_ndc")}), (SELECT count(*) FROM new_shortages)
    FROM shortage_records
)
SELECT entity, raw AS rows_before, raw - usable AS unusable_rows, usable - kept AS repeated_rows,
    kept AS rows_after
FROM counted
"""

REFRESH_THROUGH_CSV = f"""{WITH_CLEAN_EXPORT},
    products AS (FROM new_products), packages AS (FROM new_packages), shortages AS (FROM new_shortages)
SELECT * FROM ({ENRICH_SHORTAGES})
"""


def _column_profile_sql(
    label_column: str, table: str, column: str, include_char_count: bool = True
) -> str:
    char_count_expr = (
        f"coalesce(sum(length(CAST({column} AS VARCHAR))), 0)"
        if include_char_count
        else "NULL"
    )
    return f"""
    SELECT '{table}' AS {label_column}, '{column}' AS column_name, count(*) AS row_count,
        count({column}) AS filled_count, CAST({char_count_expr} AS BIGINT) AS char_count
    FROM {table}
    """


STAGE_CSV_FILES = f"""{WITH_CLEAN_EXPORT},
    ndc_core AS (FROM new_products), ndc_packaging AS (FROM new_packages),
    drug_shortages_core AS (FROM new_shortages), shortage_contacts AS ({EXTRACT_CONTACTS})
""" + "UNION ALL".join(
    _column_profile_sql("kind", kind, column)
    for kind, schema in STAGED_SCHEMAS.items()
    for column in schema.names
)

DATABASE_ROUND_TRIP = "UNION ALL".join(
    _column_profile_sql("table_name", table, field.name, field.dataType == TEXT)
    for table, schema in BASE_TABLES.items()
    for field in schema
)

LOAD_DECLARED_TABLES = """
SELECT contact_id, contact_info, package_ndc, product_ndc
FROM contacts JOIN shortages USING (shortage_id) LEFT JOIN packages USING (package_ndc)
"""

_VIEW_TOTALS = "UNION ALL".join(
    f"""
    SELECT '{view}' AS view_name, count(*) AS row_count, CAST(coalesce({total_expr}, 0) AS BIGINT) AS total FROM ({query})
    """
    for view, total_expr, query in [
        (
            "current_package_shortages",
            "count(product_ndc)",
            analyses_sql.CURRENT_PACKAGE_SHORTAGES,
        ),
        (
            "multi_package_shortages",
            "sum(affected_packages)",
            analyses_sql.MULTI_PACKAGE_SHORTAGES,
        ),
        (
            "manufacturer_risk_analysis",
            "sum(affected_packages)",
            analyses_sql.MANUFACTURER_RISK_ANALYSIS,
        ),
        (
            "current_manufacturer_risk",
            "sum(current_affected_packages)",
            analyses_sql.CURRENT_MANUFACTURER_RISK,
        ),
    ]
)

PUBLISH_SHARED_VIEWS = f"""
SELECT 'loaded' AS phase, * FROM ({_VIEW_TOTALS})
UNION ALL
SELECT 'refreshed', * FROM (
    {WITH_CLEAN_EXPORT},
    products AS (FROM new_products), packages AS (FROM new_packages), shortages AS (FROM new_shortages)
    SELECT * FROM ({_VIEW_TOTALS})
)
"""
