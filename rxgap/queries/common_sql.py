"""SQL expressions and CTEs shared by the DuckDB reference queries.

The queries read the input tables through views of the same names. They favor readability and omit the
optimizations used in the Spark implementation.
"""

from rxgap.queries.common import AS_OF

TODAY = f"DATE '{AS_OF}'"

_NULL_PLACEHOLDERS = "('', 'nan', 'None', 'N/A', 'NA', 'NULL')"
_WHITESPACE_PATTERN = r"[\t-\r\x{85}\p{Z}]+"


def fold(expr: str) -> str:
    """Return SQL that normalizes a string for case- and accent-insensitive comparison."""
    return f"replace(lower(strip_accents({expr})), 'ς', 'σ')"


def parse_date(expr: str) -> str:
    """Return SQL that parses a ``yyyyMMdd`` or ``M/d/yyyy`` notice date, yielding null if invalid."""
    return f"""CAST(CASE
        WHEN {expr} SIMILAR TO '\\d{{8}}' AND left({expr}, 4) <> '0000' THEN try_strptime({expr}, '%Y%m%d')
        WHEN {expr} SIMILAR TO '\\d\\d?/\\d\\d?/\\d{{4}}' AND right({expr}, 4) <> '0000'
            THEN try_strptime({expr}, '%m/%d/%Y')
    END AS DATE)"""


def rounded_ratio(numerator: str, denominator: str, digits: int) -> str:
    """Return SQL that rounds a ratio of integers half away from zero, using integer arithmetic."""
    num = f"CAST({numerator} AS HUGEINT)"
    denom = f"nullif({denominator}, 0)"
    scale = 10**digits
    return f"CAST(sign({num}) * ((2 * {scale} * abs({num}) + {denom}) // (2 * {denom})) AS DOUBLE) / {scale}"


def value(expr: str) -> str:
    """Return SQL that replaces missing-value placeholders with null."""
    return f"CASE WHEN {expr} NOT IN {_NULL_PLACEHOLDERS} THEN {expr} END"


def strip(expr: str) -> str:
    """Return SQL that trims leading and trailing whitespace."""
    return f"regexp_replace({expr}, '^{_WHITESPACE_PATTERN}|{_WHITESPACE_PATTERN}$', '', 'g')"


def clean_code(expr: str) -> str:
    """Return SQL that trims a code and replaces blanks and placeholders with null."""
    stripped = strip(expr)
    return f"CASE WHEN lower({stripped}) <> 'nan' THEN {value(stripped)} END"


def list_text(expr: str) -> str:
    """Return SQL that serializes a list to the ``['a', 'b']`` string format used in the flat tables."""
    quoted = (
        f"list_transform({expr}, lambda item: coalesce('''' || item || '''', 'None'))"
    )
    return f"CASE WHEN {expr} IS NOT NULL THEN '[' || coalesce(array_to_string({quoted}, ', '), '') || ']' END"


def classify_by_keyword(expr: str, keywords: dict[str, str], default: str) -> str:
    """Return SQL that maps a string to the label of the first matching keyword, or ``default`` if none match."""
    branches = " ".join(
        f"WHEN contains({fold(expr)}, '{word}') THEN '{label}'"
        for word, label in keywords.items()
    )
    return f"CASE {branches} ELSE '{default}' END"


PACKAGE_TYPE = classify_by_keyword(
    "package_description",
    {
        "bottle": "Bottle",
        "vial": "Vial",
        "blister": "Blister Pack",
        "carton": "Carton",
        "kit": "Kit",
    },
    "Other/Unknown",
)

DRUG_TYPE = "if(branded, 'Branded Drug', 'Generic/Unbranded')"

# The ``enriched`` CTE reproduces the enriched table. ``notices`` adds the stored ID and derived columns.
WITH_NOTICES = f"""
WITH joined AS (
    SELECT row_number() OVER (ORDER BY package_ndc NULLS FIRST, shortages.shortage_id) AS shortage_id,
        package_ndc, shortages.generic_name AS shortage_generic_name, company_name, status,
        therapeutic_category, initial_posting_date, update_date,
        {parse_date("initial_posting_date")} AS initial_posting_date_dt, {parse_date("update_date")} AS update_date_dt,
        shortages.dosage_form AS shortage_dosage_form, reason, product_ndc, description AS package_description,
        packages.marketing_start_date AS package_marketing_start_date, products.generic_name AS ndc_generic_name,
        labeler_name AS manufacturer, brand_name, finished, marketing_category,
        products.dosage_form AS ndc_dosage_form, route, product_type, application_number,
        shortages.shortage_id AS stored_id
    FROM shortages LEFT JOIN packages USING (package_ndc) LEFT JOIN products USING (product_ndc)
), enriched AS (
    SELECT * EXCLUDE (stored_id) FROM joined
), notices AS (
    SELECT *, {fold("company_name")} AS company, coalesce({fold("status")} = 'current', false) AS ongoing,
        coalesce({fold("status")} = 'resolved', false) AS ended, coalesce(length(brand_name) > 0, false) AS branded,
        CAST({TODAY} - initial_posting_date_dt AS INTEGER) AS age
    FROM joined
)"""

# CTEs for the base tables derived from the new export, plus its cleaned notices with contact info.
WITH_CLEAN_EXPORT = f"""
WITH elements AS (
    SELECT * FROM (
        SELECT record_no, product_ndc, unnest(packaging) AS element, generate_subscripts(packaging, 1) AS place
        FROM product_records
    ) WHERE element IS NOT NULL
), new_products AS (
    SELECT {clean_code("r.product_ndc")} AS product_ndc, {value("r.generic_name")} AS generic_name,
        {value("r.labeler_name")} AS labeler_name, {value("r.brand_name")} AS brand_name, finished,
        {value("r.marketing_category")} AS marketing_category, {value("r.dosage_form")} AS dosage_form,
        {list_text("r.route")} AS route, {value("r.product_type")} AS product_type,
        {value("r.marketing_start_date")} AS marketing_start_date,
        {value("r.application_number")} AS application_number
    FROM product_records r WHERE {clean_code("r.product_ndc")} IS NOT NULL
    QUALIFY record_no = min(record_no) OVER (PARTITION BY {clean_code("r.product_ndc")})
), new_packages AS (
    SELECT {clean_code("e.element.package_ndc")} AS package_ndc, {clean_code("e.product_ndc")} AS product_ndc,
        {value("e.element.description")} AS description,
        {value("e.element.marketing_start_date")} AS marketing_start_date
    FROM elements e WHERE {clean_code("e.element.package_ndc")} IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY {clean_code("e.element.package_ndc")} ORDER BY record_no, place) = 1
), new_notices AS (
    SELECT record_no, {value("r.contact_info")} AS contact_info, {clean_code("r.package_ndc")} AS package_ndc,
        {value("r.generic_name")} AS generic_name, {value("r.company_name")} AS company_name,
        {value("r.status")} AS status, {list_text("r.therapeutic_category")} AS therapeutic_category,
        {value("r.initial_posting_date")} AS initial_posting_date, {value("r.update_date")} AS update_date,
        {value("r.presentation")} AS dosage_form, CAST(NULL AS VARCHAR) AS reason
    FROM shortage_records r WHERE {clean_code("r.package_ndc")} IS NOT NULL
), new_shortages AS (
    SELECT row_number() OVER (ORDER BY record_no) AS shortage_id, * EXCLUDE (record_no, contact_info)
    FROM new_notices
)"""

# Deduplicate updates and drop rows with a null notice key or publication timestamp.
WITH_REVISIONS = """
WITH revisions AS (
    SELECT DISTINCT * FROM shortage_updates
    WHERE package_ndc IS NOT NULL AND initial_posting_date IS NOT NULL AND published_at IS NOT NULL
)"""
