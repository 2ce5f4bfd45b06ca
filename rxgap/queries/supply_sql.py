"""DuckDB SQL equivalents of the supply, company and timeline queries."""

from rxgap.queries.analyses_sql import COMPANY_PORTFOLIOS
from rxgap.queries.common_sql import DRUG_TYPE, PACKAGE_TYPE, TODAY, WITH_NOTICES, fold

_STOCK_CTE = f"""stock AS (
    SELECT *, EXISTS (
        FROM shortages s WHERE s.package_ndc = packages.package_ndc AND {fold("s.status")} = 'current'
    ) AS short
    FROM packages
)"""

DRUG_SUPPLY_EXPOSURE = f"""WITH {_STOCK_CTE}
SELECT min(p.generic_name) AS generic_name, min(p.dosage_form) AS dosage_form, count(*) AS packages,
    count(*) FILTER (short) AS short_packages, short_packages / count(*) AS short_share,
    count(DISTINCT {fold("labeler_name")}) AS labelers,
    labelers - count(DISTINCT {fold("labeler_name")}) FILTER (short) AS unaffected_labelers
FROM products p JOIN stock USING (product_ndc) WHERE p.generic_name NOTNULL AND p.dosage_form NOTNULL
GROUP BY {fold("p.generic_name")}, {fold("p.dosage_form")} HAVING bool_or(short)
"""

SUBSTITUTE_PRODUCTS = f"""WITH {_STOCK_CTE}, offers AS (
    SELECT product_ndc, {fold("generic_name")} AS drug, {fold("dosage_form")} AS form, {fold("route")} AS way,
        {fold("labeler_name")} AS labeler, bool_or(short) AS short
    FROM products JOIN stock USING (product_ndc) GROUP BY ALL
)
SELECT a.product_ndc, count(b.product_ndc) AS substitutes, count(DISTINCT b.labeler) AS substitute_labelers,
    min(b.product_ndc) AS first_substitute
FROM offers a LEFT JOIN offers b
    ON a.drug = b.drug AND a.form = b.form AND a.way = b.way AND a.labeler <> b.labeler AND NOT b.short
WHERE a.short GROUP BY 1
"""

PACKAGE_SIZE_EXPOSURE = rf"""WITH {_STOCK_CTE}, levels AS (
    SELECT package_ndc, short, generate_subscripts(parts, 1) AS depth,
        regexp_extract(trim(unnest(parts), ' '), '(?is)^(\d+(?:\.\d+)?|\.\d+) (.+?) in 1 ', ['amount', 'unit']) AS level
    FROM (SELECT *, string_split(split_part(coalesce(description, ''), '*', 1), ' / ') AS parts FROM stock)
), sizes AS (
    SELECT short, bool_and(level.amount <> '') AS fits, upper(arg_max(level.unit, depth)) AS last_unit,
        round(product(TRY_CAST(level.amount AS DOUBLE)), 9) AS size
    FROM levels GROUP BY package_ndc, short
)
SELECT if(fits, last_unit, 'unknown') AS unit,
    CASE WHEN NOT fits THEN 'unknown' WHEN size < 10 THEN 'under 10' WHEN size < 100 THEN '10 to 99'
        WHEN size < 1000 THEN '100 to 999' ELSE '1000 or more' END AS size_band,
    count(*) AS packages, count(*) FILTER (short) AS short_packages, short_packages / count(*) AS short_share
FROM sizes GROUP BY 1, 2
"""

KIT_SHORTAGE_REACH = rf"""WITH RECURSIVE {_STOCK_CTE}, holds AS (
    SELECT DISTINCT kit, content
    FROM (
        SELECT package_ndc AS kit, unnest(regexp_extract_all(description, '\(([^()]*)\)', 1)) AS content FROM packages
    )
    WHERE kit <> content AND content IN (SELECT package_ndc FROM packages)
), paths (kit, content, visited) AS (
    SELECT kit, content, [kit, content] FROM holds
    UNION ALL
    SELECT paths.kit, holds.content, list_append(visited, holds.content)
    FROM paths JOIN holds ON holds.kit = paths.content WHERE NOT list_contains(visited, holds.content)
)
SELECT kit AS package_ndc, count(DISTINCT content) AS short_contents, CAST(min(len(visited)) - 1 AS INTEGER) AS depth,
    first(content ORDER BY len(visited), content) AS nearest_short_ndc, own.short AS itself_short
FROM paths JOIN stock inside ON inside.package_ndc = content JOIN stock own ON own.package_ndc = kit
WHERE inside.short GROUP BY kit, own.short
"""

CATEGORY_EXPOSURE = f"""{WITH_NOTICES}, listed AS (
    SELECT *, {fold("item")} AS category_key
    FROM (SELECT *, unnest(regexp_extract_all(therapeutic_category, '''([^'']*)''', 1)) AS item FROM notices)
    WHERE ongoing AND item <> ''
), leaders AS (
    SELECT category_key, min(company_name) AS top_company, count(DISTINCT shortage_id) AS reported
    FROM listed WHERE company NOTNULL GROUP BY category_key, company
    QUALIFY row_number() OVER (PARTITION BY category_key ORDER BY reported DESC, top_company) = 1
)
SELECT min(item) AS category, count(DISTINCT shortage_id) AS notices, count(DISTINCT package_ndc) AS packages,
    count(DISTINCT company) AS companies, top_company, coalesce(reported, 0) AS top_company_notices
FROM listed LEFT JOIN leaders USING (category_key) GROUP BY category_key, top_company, reported
"""

CURRENT_SHORTAGE_CONTACTS = f"""WITH short AS (
    SELECT package_ndc, count(*) AS current_notices FROM shortages WHERE {fold("status")} = 'current' GROUP BY 1
)
SELECT package_ndc, min(c.contact_info) AS contact_info, min(contact_id) AS first_contact_id,
    count(*) AS mentions, current_notices
FROM contacts c JOIN shortages USING (shortage_id) JOIN short USING (package_ndc)
WHERE trim(package_ndc, ' ') <> '' AND trim(c.contact_info, ' ') <> ''
GROUP BY package_ndc, {fold("c.contact_info")}, current_notices
"""


def _unpadded_segments(ndc_column: str) -> str:
    return f"list_transform(string_split({ndc_column}, '-'), lambda segment: ltrim(segment, '0'))"


RECOVER_UNMATCHED_CODES = f"""WITH unknown AS (
    SELECT package_ndc AS code, count(*) AS notices
    FROM shortages ANTI JOIN packages USING (package_ndc) WHERE package_ndc NOTNULL GROUP BY 1
), finds (code, notices, rule, method, package, product) AS (
    SELECT code, notices, 1, 'padding', package_ndc, product_ndc
    FROM unknown JOIN packages ON {_unpadded_segments("code")} = {_unpadded_segments("package_ndc")}
    UNION ALL
    SELECT code, notices, 2, 'hyphens', package_ndc, product_ndc
    FROM unknown JOIN packages ON replace(code, '-', '') = replace(package_ndc, '-', '')
    UNION ALL
    SELECT code, notices, 3, 'product', NULL, product_ndc
    FROM unknown JOIN products ON product_ndc = array_to_string(string_split(code, '-')[:-2], '-')
    WHERE contains(code, '-')
    UNION ALL
    SELECT code, notices, 4, 'none', NULL, NULL FROM unknown
)
SELECT code AS package_ndc, notices, method, count(*) FILTER (method <> 'none') AS candidates,
    if(candidates = 1, min(package), NULL) AS found_package_ndc,
    if(candidates = 1, min(product), NULL) AS found_product_ndc
FROM finds GROUP BY code, notices, rule, method QUALIFY rule = min(rule) OVER (PARTITION BY code)
"""

MANUFACTURER_SCORECARD = f"""{WITH_NOTICES}, containers AS (
    SELECT company, {PACKAGE_TYPE} AS top_package_type
    FROM notices WHERE ongoing AND package_description NOTNULL GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY company ORDER BY count(*) DESC, top_package_type) = 1
)
SELECT min(company_name) AS company_name, count(*) AS notices, count(DISTINCT package_ndc) AS packages,
    count(DISTINCT product_ndc) AS products, rank() OVER (ORDER BY count(DISTINCT package_ndc) DESC) AS risk_rank,
    median(age) FILTER (branded) AS branded_median_days, median(age) FILTER (NOT branded) AS generic_median_days,
    top_package_type
FROM notices LEFT JOIN containers USING (company)
WHERE ongoing AND company NOTNULL GROUP BY company, top_package_type
"""

COMPANY_GROUPS = f"""{WITH_NOTICES.replace("WITH", "WITH RECURSIVE", 1)}, names AS (
    SELECT {fold("spelling")} AS node, min(spelling) AS name
    FROM (SELECT unnest([company_name, manufacturer]) AS spelling FROM notices)
    WHERE trim(spelling, ' ') <> '' GROUP BY 1
), links AS (
    SELECT DISTINCT unnest([company, {fold("manufacturer")}]) AS here,
        unnest([{fold("manufacturer")}, company]) AS there
    FROM notices WHERE trim(company_name, ' ') <> '' AND trim(manufacturer, ' ') <> ''
), relatives (node, relative) AS (
    SELECT node, node FROM names UNION SELECT node, there FROM relatives JOIN links ON here = relative
), members AS (
    SELECT relatives.node, min(name) AS group_name, count(*) AS group_size
    FROM relatives JOIN names ON names.node = relative GROUP BY 1
), reported AS (
    SELECT group_name, count(DISTINCT package_ndc) AS group_packages
    FROM members LEFT JOIN notices ON company = node AND trim(company_name, ' ') <> '' GROUP BY 1
)
SELECT name, group_name, group_size, group_packages
FROM names JOIN members USING (node) JOIN reported USING (group_name)
"""

PORTFOLIO_SIZE_EFFECT = f"""
SELECT count(*) AS companies, if(count(DISTINCT x) > 1, regr_slope(y, x), NULL) AS slope,
    if(count(DISTINCT x) > 1, regr_intercept(y, x), NULL) AS intercept,
    if(count(DISTINCT x) > 1 AND count(DISTINCT y) > 1, corr(y, x), NULL) AS correlation
FROM (SELECT ln(portfolio) AS x, 100 * short / portfolio AS y FROM ({COMPANY_PORTFOLIOS}))
"""

MONTHLY_SHORTAGE_TREND = f"""{WITH_NOTICES}, lives AS (
    SELECT date_trunc('month', initial_posting_date_dt) AS opens,
        if(ended AND update_date_dt BETWEEN initial_posting_date_dt AND {TODAY},
            date_trunc('month', update_date_dt), NULL) AS closes
    FROM notices WHERE age >= 0
), months AS (
    SELECT unnest(generate_series(min(opens), {TODAY}, INTERVAL 1 MONTH)) AS first_day FROM lives
)
SELECT CAST(first_day AS DATE) AS month, count(*) FILTER (opens = first_day) AS opened,
    count(*) FILTER (closes = first_day) AS closed,
    count(*) FILTER (closes ISNULL OR closes > first_day) AS open_at_end,
    count(*) FILTER (opens > first_day - INTERVAL 12 MONTH) AS opened_12_months
FROM months JOIN lives ON opens <= first_day GROUP BY first_day
"""

_WITH_SHORTAGE_INTERVALS = f"""{WITH_NOTICES}, spans AS (
    SELECT *, initial_posting_date_dt AS first_day,
        CASE WHEN ongoing THEN {TODAY} WHEN ended THEN update_date_dt END AS last_day
    FROM notices WHERE first_day <= last_day
)"""

SHORTAGE_EPISODES = f"""{_WITH_SHORTAGE_INTERVALS}, beginnings AS (
    SELECT DISTINCT product_ndc, first_day AS start_date FROM spans a
    WHERE product_ndc NOTNULL AND NOT EXISTS (
        FROM spans b WHERE b.product_ndc = a.product_ndc AND a.first_day - 1 BETWEEN b.first_day AND b.last_day
    )
)
SELECT spans.product_ndc, CAST(row_number() OVER in_time AS INTEGER) AS episode, start_date,
    max(last_day) AS end_date, count(*) AS notices,
    CAST(start_date - lag(max(last_day)) OVER in_time - 1 AS INTEGER) AS gap_days
FROM spans ASOF JOIN beginnings ON spans.product_ndc = beginnings.product_ndc AND first_day >= start_date
GROUP BY spans.product_ndc, start_date WINDOW in_time AS (PARTITION BY spans.product_ndc ORDER BY start_date)
"""

BRAND_SURVIVAL_CURVES = f"""{_WITH_SHORTAGE_INTERVALS}, lasting AS (
    SELECT {DRUG_TYPE} AS drug_type, CAST(last_day - first_day AS INTEGER) AS days, ended FROM spans
), steps AS (
    SELECT drug_type, days,
        (SELECT count(*) FROM lasting b WHERE b.drug_type = a.drug_type AND b.days >= a.days) AS at_risk,
        count(*) AS resolved
    FROM lasting a WHERE ended GROUP BY drug_type, days
)
SELECT *, product(1 - resolved / at_risk) OVER (PARTITION BY drug_type ORDER BY days) AS still_short FROM steps
"""
