"""DuckDB reference SQL for the dashboard queries with their default parameters."""

from rxgap.queries.analyses_sql import RANKED_MANUFACTURERS, ROUTE_DISTRIBUTION
from rxgap.queries.common_sql import (
    WITH_NOTICES,
    classify_by_keyword,
    fold,
    rounded_ratio,
)

_TEXT_FACETS = (
    "company_name",
    "route",
    "shortage_dosage_form",
    "therapeutic_category",
    "ndc_generic_name",
)
_TEXT_FACET_VALUES = " UNION ALL ".join(
    f"SELECT '{name}', min({name}) FROM notices GROUP BY {fold(name)}"
    for name in _TEXT_FACETS
)

FACET_VALUES = f"""{WITH_NOTICES}, choices (facet, value) AS (
    SELECT DISTINCT 'package_ndc', package_ndc FROM notices UNION ALL {_TEXT_FACET_VALUES}
)
SELECT *, row_number() OVER (PARTITION BY facet ORDER BY {fold("value")}, value) AS position
FROM choices WHERE value NOTNULL
"""

KPI_SUMMARY = f"""{WITH_NOTICES}
SELECT count(*) AS total, count(*) FILTER (ongoing) AS current, count(DISTINCT company) AS manufacturers,
    count(DISTINCT package_ndc) AS packages, count(DISTINCT product_ndc) AS products
FROM notices
"""

SHORTAGE_OVERVIEW = f"""
SELECT total AS total_shortages, manufacturers AS affected_manufacturers, products AS affected_products,
    current AS current_shortages
FROM ({KPI_SUMMARY})
"""

APPLY_FILTERS = f"""{WITH_NOTICES}
SELECT stored_id AS shortage_id, package_ndc, company_name, status, therapeutic_category, initial_posting_date,
    shortage_dosage_form, product_ndc, package_description, brand_name, route
FROM notices WHERE ongoing AND company = 'zorvalith pharma, inc.' AND {fold("route")} = '[''intravenous'']'
"""


def _brand_duration_sql(condition: str) -> str:
    return f"""{WITH_NOTICES}
    SELECT if(branded, 'Branded', 'Generic/Unbranded') AS drug_type, count(age) AS shortage_count,
        {rounded_ratio("sum(age)", "count(age)", 1)} AS avg_days_active
    FROM notices WHERE age NOTNULL AND {condition} GROUP BY 1
    """


def _package_types_sql(condition: str) -> str:
    keywords = {
        "bottle": "Bottle",
        "vial": "Vial",
        "blister": "Blister",
        "carton": "Carton",
    }
    return f"""{WITH_NOTICES}
    SELECT {classify_by_keyword("package_description", keywords, "Other")} AS package_type, count(*) AS shortage_count
    FROM notices WHERE package_description NOTNULL AND {condition} GROUP BY 1
    """


FILTERED_BRAND_DURATION = _brand_duration_sql(
    f"ongoing AND {fold('route')} = '[''oral'']'"
)

FILTERED_PACKAGE_TYPES = _package_types_sql(
    f"{fold('therapeutic_category')} = '[''oncology'']'"
)

DRILL_DOWN = f"""{WITH_NOTICES}, found AS (
    SELECT 'company_name' AS drill_by, * FROM enriched WHERE {fold("company_name")} = 'zorvalith pharma, inc.'
    UNION ALL SELECT 'ndc_generic_name', * FROM enriched WHERE {fold("ndc_generic_name")} = 'kelmotravex sodium'
    UNION ALL SELECT 'package_ndc', * FROM enriched WHERE package_ndc = '0001-0100-01'
)
FROM found
QUALIFY row_number() OVER (PARTITION BY drill_by ORDER BY update_date_dt DESC NULLS LAST, shortage_id) <= 200
"""

BRAND_SHARE = f"""{WITH_NOTICES}, counted AS (
    SELECT count(*) AS total, count(*) FILTER (branded) AS with_brand FROM notices WHERE ongoing
)
SELECT drug_type, n AS shortage_count, coalesce({rounded_ratio("100 * n", "total", 1)}, 0) AS percentage
FROM (
    SELECT total, unnest(['Branded Drug', 'Generic/Unbranded']) AS drug_type,
        unnest([with_brand, total - with_brand]) AS n
    FROM counted
)
"""

ROUTE_COUNTS = f"SELECT * EXCLUDE (products_affected) FROM ({ROUTE_DISTRIBUTION}) ORDER BY 2 DESC, 1 LIMIT 10"

PRODUCT_TYPE_COUNTS = f"""{WITH_NOTICES}
SELECT min(n.product_type) AS product_type, count(*) AS shortage_count, count(DISTINCT company) AS manufacturers
FROM notices n WHERE ongoing AND n.product_type NOTNULL GROUP BY {fold("n.product_type")}
"""

DETAILED_SHORTAGES = f"""{WITH_NOTICES}, oldest (
    manufacturer, drug_name, brand_name, dosage_form, package_description, product_type, days_active
) AS (
    SELECT company_name, shortage_generic_name, brand_name, shortage_dosage_form, package_description,
        product_type, age
    FROM notices WHERE ongoing AND product_ndc NOTNULL ORDER BY age DESC NULLS LAST, shortage_id LIMIT 50
)
FROM oldest
"""

FILTER_TOTALS = f"""{WITH_NOTICES}, shown AS (
    SELECT package_ndc, ongoing, min(company_name) OVER (PARTITION BY company) AS a,
        min(route) OVER (PARTITION BY {fold("route")}) AS b,
        min(therapeutic_category) OVER (PARTITION BY {fold("therapeutic_category")}) AS c
    FROM notices
)
SELECT a AS company_name, b AS route, c AS therapeutic_category, count(*) AS shortage_count,
    count(*) FILTER (ongoing) AS current_count, count(DISTINCT package_ndc) AS packages
FROM shown GROUP BY CUBE (a, b, c)
HAVING count(*) > 0 AND (grouping(a) = 1 OR a NOTNULL) AND (grouping(b) = 1 OR b NOTNULL)
    AND (grouping(c) = 1 OR c NOTNULL)
"""


def _panels_sql(*panels: tuple[str, str, list[str], str]) -> str:
    return " UNION ALL ".join(
        f"""SELECT '{name}' AS panel, {label_expr} AS label, unnest({measures}) AS measure,
            CAST(unnest([{", ".join(measures)}]) AS DOUBLE) AS value
        FROM ({query})"""
        for name, label_expr, measures, query in panels
    )


_RISK_MEASURES = ["current_affected_packages", "current_affected_products"]
_OVERVIEW_MEASURES = [
    "total_shortages",
    "current_shortages",
    "affected_manufacturers",
    "affected_products",
]
_COMPANY_FILTER = "ongoing AND company = 'zorvalith pharma, inc.'"

FILTER_DASHBOARD = _panels_sql(
    ("kpi", "'all'", ["total", "current", "manufacturers", "packages"], KPI_SUMMARY),
    (
        "manufacturers",
        "company_name",
        _RISK_MEASURES,
        f"{RANKED_MANUFACTURERS} LIMIT 25",
    ),
    (
        "brand",
        "drug_type",
        ["shortage_count", "avg_days_active"],
        _brand_duration_sql(_COMPANY_FILTER),
    ),
    (
        "packages",
        "package_type",
        ["shortage_count"],
        _package_types_sql(_COMPANY_FILTER),
    ),
)

OVERVIEW_DASHBOARD = _panels_sql(
    ("overview", "'all'", _OVERVIEW_MEASURES, SHORTAGE_OVERVIEW),
    (
        "manufacturers",
        "company_name",
        _RISK_MEASURES,
        f"{RANKED_MANUFACTURERS} LIMIT 15",
    ),
    ("brand", "drug_type", ["shortage_count", "percentage"], BRAND_SHARE),
    ("routes", "administration_route", ["shortage_count"], ROUTE_DISTRIBUTION),
    (
        "product_types",
        "product_type",
        ["shortage_count", "manufacturers"],
        PRODUCT_TYPE_COUNTS,
    ),
)
