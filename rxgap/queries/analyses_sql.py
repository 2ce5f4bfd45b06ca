"""DuckDB reference SQL for the views and standard analyses."""

from rxgap.queries.common_sql import (
    DRUG_TYPE,
    PACKAGE_TYPE,
    WITH_NOTICES,
    classify_by_keyword,
    fold,
    rounded_ratio,
)

CURRENT_PACKAGE_SHORTAGES = f"""{WITH_NOTICES}
SELECT min(n.shortage_generic_name) AS generic_name, min(n.company_name) AS company_name,
    min(n.status) AS status, product_ndc, package_ndc, min(n.package_description) AS package_description,
    min(n.therapeutic_category) AS therapeutic_category, min(n.initial_posting_date) AS initial_posting_date,
    min(n.update_date) AS update_date
FROM notices n WHERE ongoing
GROUP BY {fold("n.shortage_generic_name")}, company, product_ndc, package_ndc, {fold("n.package_description")},
    {fold("n.therapeutic_category")}, {fold("n.initial_posting_date")}, {fold("n.update_date")}
"""

MULTI_PACKAGE_SHORTAGES = f"""{WITH_NOTICES}
SELECT product_ndc, min(shortage_generic_name) AS generic_name, min(company_name) AS manufacturer,
    count(DISTINCT package_ndc) AS affected_packages
FROM notices WHERE product_ndc NOTNULL
GROUP BY product_ndc, {fold("shortage_generic_name")}, company HAVING affected_packages >= 2
"""

MANUFACTURER_RISK_ANALYSIS = f"""{WITH_NOTICES}
SELECT min(company_name) AS company_name, count(DISTINCT package_ndc) AS affected_packages,
    count(DISTINCT product_ndc) AS affected_products,
    count(DISTINCT package_ndc) FILTER (ongoing) AS current_shortage_packages
FROM notices WHERE company NOTNULL GROUP BY company
"""

CURRENT_MANUFACTURER_RISK = f"""{WITH_NOTICES}
SELECT min(company_name) AS company_name, count(DISTINCT package_ndc) AS current_affected_packages,
    count(DISTINCT product_ndc) AS current_affected_products
FROM notices WHERE ongoing AND company NOTNULL GROUP BY company
"""

RANKED_MANUFACTURERS = f"{CURRENT_MANUFACTURER_RISK} ORDER BY 2 DESC, 1"

TOP_MANUFACTURERS = f"{RANKED_MANUFACTURERS} LIMIT 10"

BRAND_VS_GENERIC = f"""{WITH_NOTICES}
SELECT {DRUG_TYPE} AS drug_type, count(age) AS shortage_count, count(DISTINCT company) AS manufacturers_affected,
    {rounded_ratio("sum(age)", "count(age)", 0)} AS avg_days_in_shortage
FROM notices WHERE ongoing AND age NOTNULL GROUP BY 1
"""

TOP_MULTI_PACKAGE = f"""
SELECT generic_name, manufacturer, affected_packages, product_ndc FROM ({MULTI_PACKAGE_SHORTAGES})
ORDER BY 3 DESC, 4, 1 NULLS LAST, 2 NULLS LAST LIMIT 15
"""

PRODUCT_TYPE_DURATION = f"""{WITH_NOTICES}
SELECT min(n.product_type) AS product_type, count(age) AS current_shortages,
    count(DISTINCT company) AS manufacturers, {rounded_ratio("sum(age)", "count(age)", 0)} AS avg_days_active,
    max(age) AS longest_active_days
FROM notices n WHERE ongoing AND age NOTNULL AND n.product_type NOTNULL GROUP BY {fold("n.product_type")}
"""

PACKAGE_TYPE_DISTRIBUTION = f"""{WITH_NOTICES}
SELECT {PACKAGE_TYPE} AS package_type, count(*) AS shortage_count, count(DISTINCT company) AS manufacturers
FROM notices WHERE ongoing AND package_description NOTNULL GROUP BY 1
"""

_ROUTE = classify_by_keyword(
    "route",
    {
        "oral": "Oral",
        "intravenous": "Intravenous",
        "iv": "Intravenous",
        "injection": "Injection",
        "topical": "Topical",
        "inhalation": "Inhalation",
    },
    "Other",
)

ROUTE_DISTRIBUTION = f"""{WITH_NOTICES}
SELECT {_ROUTE} AS administration_route, count(*) AS shortage_count,
    count(DISTINCT product_ndc) AS products_affected
FROM notices WHERE ongoing AND route NOTNULL GROUP BY 1
"""

MATCH_RATE = f"""{WITH_NOTICES}, counted AS (SELECT count(*) AS total, count(product_ndc) AS matched FROM notices)
SELECT metric, n AS count, {rounded_ratio("100 * n", "total", 2)} AS percentage
FROM (
    SELECT total, unnest([total, matched, total - matched]) AS n,
        unnest(['Total Shortage Records', 'Matched with NDC Data', 'Unmatched (No NDC Found)']) AS metric
    FROM counted
)
"""

MARKETING_CATEGORY_IMPACT = f"""{WITH_NOTICES}
SELECT min(n.marketing_category) AS marketing_category, count(*) AS shortage_count,
    count(DISTINCT company) AS manufacturers, count(DISTINCT product_ndc) AS products
FROM notices n WHERE ongoing AND n.marketing_category NOTNULL GROUP BY {fold("n.marketing_category")}
"""

LONGEST_CURRENT_SHORTAGES = f"""{WITH_NOTICES}, longest (
    manufacturer, generic_name, brand_name, ndc_labeler, dosage_form, administration_route, package_description,
    product_type, posted_date, days_active
) AS (
    SELECT company_name, shortage_generic_name, brand_name, manufacturer, shortage_dosage_form, route,
        package_description, product_type, initial_posting_date, age
    FROM notices WHERE ongoing AND age NOTNULL AND product_ndc NOTNULL ORDER BY age DESC, shortage_id LIMIT 50
)
FROM longest
"""

COMPANY_PORTFOLIOS = f"""{WITH_NOTICES}, companies AS (
    SELECT min(company_name) AS name, count(DISTINCT product_ndc) AS short,
        list(DISTINCT {fold("manufacturer")}) AS labelers
    FROM notices WHERE ongoing AND company NOTNULL GROUP BY company
)
SELECT name, short, count(*) AS portfolio
FROM (SELECT name, short, unnest(labelers) AS labeler FROM companies)
    JOIN products ON labeler = {fold("labeler_name")}
GROUP BY ALL HAVING portfolio >= 5
"""

PORTFOLIO_RISK = f"""
SELECT name AS company_name, short AS products_with_shortages, portfolio AS total_ndc_portfolio,
    {rounded_ratio("100 * short", "portfolio", 2)} AS shortage_rate_percent
FROM ({COMPANY_PORTFOLIOS}) ORDER BY short DESC, name LIMIT 20
"""

ANALYSIS_REPORT = " UNION ALL ".join(
    f"""SELECT '{name}' AS analysis, count(*) AS row_count, CAST(coalesce(sum("{column}"), 0) AS BIGINT) AS total
    FROM ({query})"""
    for name, query, column in [
        ("top_manufacturers", TOP_MANUFACTURERS, "current_affected_packages"),
        ("brand_vs_generic", BRAND_VS_GENERIC, "shortage_count"),
        ("top_multi_package", TOP_MULTI_PACKAGE, "affected_packages"),
        ("product_type_duration", PRODUCT_TYPE_DURATION, "current_shortages"),
        ("package_type_distribution", PACKAGE_TYPE_DISTRIBUTION, "shortage_count"),
        ("route_distribution", ROUTE_DISTRIBUTION, "shortage_count"),
        ("match_rate", MATCH_RATE, "count"),
        ("marketing_category_impact", MARKETING_CATEGORY_IMPACT, "shortage_count"),
        ("longest_current_shortages", LONGEST_CURRENT_SHORTAGES, "days_active"),
        ("portfolio_risk", PORTFOLIO_RISK, "total_ndc_portfolio"),
    ]
)

LINGERING_SHORTAGES = f"""
SELECT * EXCLUDE (affected_products) FROM ({MANUFACTURER_RISK_ANALYSIS})
WHERE affected_packages >= 3 AND current_shortage_packages / affected_packages >= 0.75
"""
