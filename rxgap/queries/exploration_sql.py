"""The results of the exploration queries, in DuckDB's SQL. Here the exploration table is really built."""

from rxgap.queries.common_sql import parse_date, list_text
from rxgap.schemas import PRODUCT_RECORD

_WITH_EXPLORATION_TABLE = f"""
WITH listings AS (
    SELECT product_ndc, element.* FROM (SELECT product_ndc, unnest(packaging) AS element FROM product_records)
    WHERE product_ndc NOTNULL AND element NOTNULL
), pairs AS (
    SELECT n.* EXCLUDE (contact_info) REPLACE ({list_text("n.therapeutic_category")} AS therapeutic_category),
        listings.* EXCLUDE (package_ndc)
    FROM shortage_records n LEFT JOIN listings ON listings.package_ndc = n.package_ndc
)"""

EXPLORATION_TABLES = (
    f"{_WITH_EXPLORATION_TABLE} SELECT * EXCLUDE (record_no) FROM pairs"
)

NULL_FRACTIONS = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, count(*) - count({name}) AS null_count,
        avg(CAST({name} ISNULL AS INTEGER)) AS null_fraction
    FROM product_records""" for name in PRODUCT_RECORD.names if name != "packaging"
)

PACKAGES_PER_PRODUCT = f"""{_WITH_EXPLORATION_TABLE}
SELECT product_ndc, count(*) AS package_rows FROM listings GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 5
"""

UNMATCHED_SHORTAGES = f"""{_WITH_EXPLORATION_TABLE}
SELECT record_no, package_ndc, generic_name, company_name FROM pairs WHERE product_ndc ISNULL
"""

MATCH_FLAG_COUNTS = f"{_WITH_EXPLORATION_TABLE} SELECT product_ndc ISNULL AS unmatched, count(*) AS row_count FROM pairs GROUP BY 1"

SHORTAGE_FREQUENCIES = f"""{_WITH_EXPLORATION_TABLE}, cells AS (
    SELECT unnest(['unmatched', 'status', 'therapeutic_category', 'dosage_form', 'company_name']) AS field,
        unnest([if(product_ndc ISNULL, 'True', 'False'), status, therapeutic_category, dosage_form, company_name])
            AS value
    FROM pairs
)
SELECT field, value, count(*) AS row_count FROM cells WHERE value NOTNULL GROUP BY field, value
QUALIFY field = 'status' OR row_number() OVER (PARTITION BY field ORDER BY row_count DESC, value) <= 10
"""

MANUFACTURER_STATUS_MATRIX = f"""{_WITH_EXPLORATION_TABLE}, largest AS (
    SELECT company_name FROM pairs WHERE company_name NOTNULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 10
)
SELECT company_name, count(*) FILTER (status = 'Current') AS current_rows,
    count(*) FILTER (status = 'To Be Discontinued') AS discontinued_rows,
    count(*) FILTER (status = 'Resolved') AS resolved_rows,
    count(*) - current_rows - discontinued_rows - resolved_rows AS other_rows
FROM pairs SEMI JOIN largest USING (company_name) WHERE status NOTNULL GROUP BY 1
"""

DURATION_SUMMARY = f"""{_WITH_EXPLORATION_TABLE}
SELECT count(days) AS row_count, avg(days) AS mean_days, stddev_samp(days) AS std_days, min(days) AS min_days,
    quantile_cont(days, 0.25) AS p25_days, quantile_cont(days, 0.5) AS p50_days,
    quantile_cont(days, 0.75) AS p75_days, max(days) AS max_days
FROM (SELECT CAST({parse_date("update_date")} - {parse_date("initial_posting_date")} AS INTEGER) AS days FROM pairs)
"""

PACKAGE_SHORTAGE_VIEW = f"""{_WITH_EXPLORATION_TABLE}
SELECT DISTINCT generic_name, company_name, status, description, product_ndc, package_ndc,
    status IS NOT DISTINCT FROM 'Current' AS is_current
FROM pairs
"""

MULTI_PACKAGE_PRODUCTS = f"""{_WITH_EXPLORATION_TABLE}
SELECT product_ndc, generic_name, count(DISTINCT package_ndc) AS affected_packages,
    first(company_name ORDER BY record_no) FILTER (company_name NOTNULL) AS manufacturer
FROM pairs WHERE product_ndc NOTNULL AND generic_name NOTNULL GROUP BY 1, 2 HAVING affected_packages >= 2
"""

MANUFACTURER_EXPOSURE = f"""{_WITH_EXPLORATION_TABLE}
SELECT company_name, count(DISTINCT package_ndc) AS affected_packages,
    count(DISTINCT product_ndc) AS affected_products,
    count(DISTINCT package_ndc) FILTER (status = 'Current') AS current_affected_packages,
    count(DISTINCT product_ndc) FILTER (status = 'Current') AS current_affected_products
FROM pairs WHERE company_name NOTNULL GROUP BY 1
"""
