"""Spark SQL definitions of the four standard views, which a catalog can store for sessions without this library.

Each returns the same rows as the function of the same name in ``views``. ``{enriched}`` is a placeholder for the
enriched table, and ``{fold}`` for a stored function that normalizes case and removes accents.
"""

CURRENT_PACKAGE_SHORTAGES = """
SELECT min(shortage_generic_name) AS generic_name, min(company_name) AS company_name, min(status) AS status,
    product_ndc, package_ndc, package_description, min(therapeutic_category) AS therapeutic_category,
    min(initial_posting_date) AS initial_posting_date, min(update_date) AS update_date
FROM (
    SELECT *, {fold}(shortage_generic_name) AS drug, {fold}(company_name) AS company,
        {fold}(therapeutic_category) AS category, {fold}(initial_posting_date) AS posted,
        {fold}(update_date) AS updated
    FROM {enriched} WHERE {fold}(status) = 'current'
)
GROUP BY package_ndc, product_ndc, package_description, drug, company, category, posted, updated
"""

MULTI_PACKAGE_SHORTAGES = """
SELECT product_ndc, min(shortage_generic_name) AS generic_name, min(company_name) AS manufacturer,
    count(DISTINCT package_ndc) AS affected_packages
FROM (
    SELECT *, {fold}(shortage_generic_name) AS drug, {fold}(company_name) AS company
    FROM {enriched} WHERE product_ndc IS NOT NULL
)
GROUP BY product_ndc, drug, company HAVING affected_packages > 1
"""

# Pre-aggregate by company and package. Multiple distinct counts would expand every notice once per count.
_REPORTED_PACKAGES = """
    SELECT company, package_ndc, product_ndc, min(company_name) AS company_name, bool_or(is_current) AS any_current
    FROM (
        SELECT *, {fold}(company_name) AS company, {fold}(status) = 'current' AS is_current
        FROM {enriched} WHERE company_name IS NOT NULL
    )
"""

MANUFACTURER_RISK_ANALYSIS = f"""
SELECT min(company_name) AS company_name, count(package_ndc) AS affected_packages,
    count(DISTINCT product_ndc) AS affected_products,
    count_if(any_current AND package_ndc IS NOT NULL) AS current_shortage_packages
FROM ({_REPORTED_PACKAGES} GROUP BY company, package_ndc, product_ndc)
GROUP BY company
"""

CURRENT_MANUFACTURER_RISK = f"""
SELECT min(company_name) AS company_name, count(package_ndc) AS current_affected_packages,
    count(DISTINCT product_ndc) AS current_affected_products
FROM ({_REPORTED_PACKAGES} WHERE is_current GROUP BY company, package_ndc, product_ndc)
GROUP BY company
"""

STORED_VIEWS = {
    "current_package_shortages": CURRENT_PACKAGE_SHORTAGES,
    "multi_package_shortages": MULTI_PACKAGE_SHORTAGES,
    "manufacturer_risk_analysis": MANUFACTURER_RISK_ANALYSIS,
    "current_manufacturer_risk": CURRENT_MANUFACTURER_RISK,
}
