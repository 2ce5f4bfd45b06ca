"""Exploratory analysis of the raw exports. No cleaning is applied, and string comparisons are exact.

The *exploration table* joins each raw notice to every packaging element with the same package code, so a
package listed twice duplicates its notices. Analyses of that table avoid this join fan-out by weighting
each notice by its listing count or by pre-aggregating both sides.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    bool_and,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    datediff,
    desc,
    explode,
    explode_outer,
    greatest,
    initcap,
    isnotnull,
    isnull,
    least,
    lit,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from rxgap.functions.classify import CURRENT, DISCONTINUED, RESOLVED
from rxgap.functions.dates import parse_date
from rxgap.operators.grouping import top_k
from rxgap.operators.joins import lookup_join, salted_lookup_join
from rxgap.operators.profile import describe_numeric, pivot_counts, value_counts
from rxgap.operators.reshape import add_missing_columns, serialize_string_arrays
from rxgap.schemas import PRODUCT_RECORD, SHORTAGE_RECORD
from rxgap.sources.scratch import materialize
from rxgap.transforms.normalize import extract_packaging_elements

PRODUCT_FIELDS = [name for name in PRODUCT_RECORD.names if name != "packaging"]
NOTICE_FIELDS = [name for name in SHORTAGE_RECORD.names if name != "contact_info"]

# A package code is a hot key if both its listing and notice counts exceed SKEW_ROW_THRESHOLD. A product's
# *main codes* are its top MAIN_CODES hot keys by listing count. Both settings affect only performance.
SKEW_ROW_THRESHOLD = 16
MAIN_CODES = 8


def flatten_products(product_records: DataFrame) -> DataFrame:
    """Select the raw product fields, excluding packaging."""
    return add_missing_columns(product_records, PRODUCT_RECORD).select(*PRODUCT_FIELDS)


def flatten_packaging(product_records: DataFrame) -> DataFrame:
    """Return one row per packaging element, skipping records without a product code."""
    listings = extract_packaging_elements(product_records).filter(
        isnotnull("product_ndc")
    )
    return listings.drop("record_no", "element_no")


def flatten_notices(shortage_records: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the raw notice fields (except contacts) and ``extra_cols``, serializing category arrays to strings."""
    return serialize_string_arrays(
        add_missing_columns(shortage_records, SHORTAGE_RECORD).select(
            *NOTICE_FIELDS, *extra_cols
        )
    )


def extract_contacts(shortage_records: DataFrame) -> DataFrame:
    """Return the distinct (package code, contact) pairs."""
    notices = add_missing_columns(shortage_records, SHORTAGE_RECORD)
    return notices.select("package_ndc", "contact_info").dropna().distinct()


def exploration_table(
    product_records: DataFrame, shortage_records: DataFrame
) -> DataFrame:
    """Left join notices to all listings of their package. Unmatched notices appear once."""
    return _join_listings(
        shortage_records, flatten_packaging(product_records), many_to_many=True
    )


def packages_per_product(product_records: DataFrame, n: int = 5) -> DataFrame:
    """Return the ``n`` raw product codes with the most packaging elements."""
    counts = (
        flatten_packaging(product_records)
        .groupBy("product_ndc")
        .agg(count("*").alias("package_rows"))
    )
    return top_k(counts, n, "package_rows", ["product_ndc"])


def unmatched_shortages(
    product_records: DataFrame, shortage_records: DataFrame
) -> DataFrame:
    """Return the raw notices whose package code is missing from the raw catalog."""
    notices = shortage_records.select(
        "record_no", "package_ndc", "generic_name", "company_name"
    )
    catalog_codes = (
        _explode_listing_codes(product_records).select("package_ndc").distinct()
    )
    return salted_lookup_join(
        notices, catalog_codes, "package_ndc", "left_anti", row_id="record_no"
    )


def match_flag_counts(
    product_records: DataFrame, shortage_records: DataFrame
) -> DataFrame:
    """Count exploration table rows with and without a matching product."""
    notices = _with_notice_weights(product_records, shortage_records)
    return notices.groupBy("unmatched").agg(F.sum("rows").alias("row_count"))


def shortage_frequencies(
    product_records: DataFrame,
    shortage_records: DataFrame,
    ranked_fields: Sequence[str] = (
        "therapeutic_category",
        "dosage_form",
        "company_name",
    ),
    n: int = 10,
) -> DataFrame:
    """Compute value counts in one pass: all match flags and statuses, and the top ``n`` for ``ranked_fields``."""
    notices = _with_notice_weights(product_records, shortage_records)
    notices = notices.withColumn("unmatched", initcap(col("unmatched").cast("string")))
    counts = value_counts(
        notices, ["unmatched", "status", *ranked_fields], weight="rows"
    )
    # Each value of an unranked field gets its own window partition, so all of them pass the rank filter.
    # Spark keeps only each task's top n before the shuffle.
    partition_key = when(~col("field").isin(*ranked_fields), col("value"))
    rank_window = Window.partitionBy("field", partition_key).orderBy(
        desc("row_count"), "value"
    )
    return (
        counts.withColumn("rank", row_number().over(rank_window))
        .filter(col("rank") <= n)
        .drop("rank")
    )


def manufacturer_status_matrix(
    product_records: DataFrame, shortage_records: DataFrame, n: int = 10
) -> DataFrame:
    """Pivot row counts by status for the ``n`` companies with the most rows."""
    status = col("status")
    conditions = {
        "current_rows": status == CURRENT,
        "discontinued_rows": status == DISCONTINUED,
        "resolved_rows": status == RESOLVED,
        "other_rows": ~status.isin(CURRENT, DISCONTINUED, RESOLVED),
    }
    notices = _with_notice_weights(product_records, shortage_records)
    companies = pivot_counts(
        notices, "company_name", {"all_rows": lit(True), **conditions}, weight="rows"
    )
    return (
        top_k(companies, n, "all_rows", ["company_name"])
        .filter(greatest(*conditions) > 0)
        .drop("all_rows")
    )


def duration_summary(
    product_records: DataFrame, shortage_records: DataFrame
) -> DataFrame:
    """Summarize the days from initial posting to last update, including negative durations."""
    days = datediff(parse_date("update_date"), parse_date("initial_posting_date"))
    notices = _with_notice_weights(product_records, shortage_records).withColumn(
        "days", days
    )
    return describe_numeric(notices, "days", weight="rows")


def package_shortage_view(
    product_records: DataFrame, shortage_records: DataFrame
) -> DataFrame:
    """Return the distinct combinations of drug, company, status and package, with an ``is_current`` flag."""
    notices = shortage_records.select(
        "generic_name", "company_name", "status", "package_ndc"
    ).distinct()
    listings = (
        flatten_packaging(product_records)
        .select("package_ndc", "description", "product_ndc")
        .distinct()
    )
    notices = notices.withColumn("variant", xxhash64(*notices.columns))
    return salted_lookup_join(
        notices, listings, "package_ndc", row_id="variant", many_to_many=True
    ).select(
        "generic_name",
        "company_name",
        "status",
        "description",
        "product_ndc",
        "package_ndc",
        col("status").eqNullSafe(CURRENT).alias("is_current"),
    )


def multi_package_products(
    product_records: DataFrame, shortage_records: DataFrame
) -> DataFrame:
    """Return products with notices for multiple packages, attributed to the first reporting company."""
    reporter = when(isnotnull("company_name"), struct("record_no", "company_name"))
    reports = (
        shortage_records.filter(isnotnull("generic_name"))
        .groupBy("package_ndc", "generic_name")
        .agg(F.min(reporter).alias("mark"))
    )
    listings = _build_listings(product_records, shortage_records)
    units = _aggregate_reported_units(reports, listings, "generic_name").select(
        "generic_name",
        "unit",
        (col("codes") + col("earlier_codes")).alias("codes"),
        least("mark", "earlier_mark").alias("reporter"),
    )
    # Counts are cumulative, so a product's last matched unit covers all of its reported codes.
    unit_products = listings.filter(isnotnull("unit.main_code")).select(
        "unit", "product_ndc"
    )
    return (
        lookup_join(units.filter(col("codes") > 1), unit_products, "unit")
        .groupBy(
            coalesce("product_ndc", "unit.product").alias("product_ndc"), "generic_name"
        )
        .agg(
            F.max("codes").alias("affected_packages"),
            F.min("reporter")["company_name"].alias("manufacturer"),
        )
    )


def manufacturer_exposure(
    product_records: DataFrame, shortage_records: DataFrame
) -> DataFrame:
    """Count affected packages and products per raw company name, overall and for current shortages."""
    reports = (
        shortage_records.filter(isnotnull("company_name"))
        .groupBy("company_name", "package_ndc")
        .agg(bool_and(~col("status").eqNullSafe(CURRENT)).alias("mark"))
    )
    has_current = ~col("mark")
    has_earlier_current = col("earlier_mark").eqNullSafe(False)
    # Count each product only at its first matched unit to avoid double counting.
    product_counts = (
        _aggregate_reported_units(
            reports, _build_listings(product_records, shortage_records), "company_name"
        )
        .groupBy("company_name")
        .agg(
            F.sum(when(col("earlier_codes") == 0, col("products"))).alias("products"),
            F.sum(when(has_current & ~has_earlier_current, col("products"))).alias(
                "current_products"
            ),
        )
    )
    package_counts = reports.groupBy("company_name").agg(
        count("package_ndc").alias("affected_packages"),
        count_if(has_current & isnotnull("package_ndc")).alias(
            "current_affected_packages"
        ),
    )
    return package_counts.join(product_counts, "company_name", "left").select(
        "company_name",
        "affected_packages",
        zeroifnull("products").alias("affected_products"),
        "current_affected_packages",
        zeroifnull("current_products").alias("current_affected_products"),
    )


def _build_listings(
    product_records: DataFrame, shortage_records: DataFrame
) -> DataFrame:
    """Return the distinct (product code, package code) pairs, with a ``unit`` key for pre-aggregating products.

    Raw data can list hot keys, such as placeholder codes, under very many products, so joining notices directly
    would cause a large fan-out. Products with the same ``main_code`` and the same higher-ranked main codes
    (``earlier``) therefore share one unit. A product's remaining codes form a separate unit, keyed by ``product``
    and ordered after all of its main codes.
    """
    catalog_codes = _explode_listing_codes(product_records).dropna()
    null_string = lit(None).cast("string")
    catalog_hot_keys, notice_hot_keys = (
        df.groupBy("package_ndc").count().filter(col("count") > SKEW_ROW_THRESHOLD)
        for df in (catalog_codes, shortage_records)
    )
    hot_keys = catalog_hot_keys.join(notice_hot_keys, "package_ndc", "left_semi")
    if hot_keys.isEmpty():
        listings = catalog_codes.distinct().withColumn(
            "main_codes", lit(None).cast("array<string>")
        )
    else:
        pairs = materialize(catalog_codes.distinct())
        rank = row_number().over(
            Window.partitionBy("product_ndc").orderBy(desc("count"), "package_ndc")
        )
        main_codes = materialize(
            salted_lookup_join(
                pairs, hot_keys, "package_ndc", "inner", row_id="product_ndc"
            )
            .withColumn("rank", rank)
            .filter(col("rank") <= MAIN_CODES)
            .groupBy("product_ndc")
            .agg(
                sort_array(collect_list(struct("rank", "package_ndc")))[
                    "package_ndc"
                ].alias("main_codes")
            )
        )
        listings = salted_lookup_join(
            pairs, main_codes, "product_ndc", row_id="package_ndc"
        )
    position = array_position("main_codes", col("package_ndc")).cast("int")
    unit = struct(
        when(position > 0, col("package_ndc")).alias("main_code"),
        when(position > 0, null_string).otherwise(col("product_ndc")).alias("product"),
        when(position > 0, F.slice("main_codes", 1, position - 1))
        .otherwise(col("main_codes"))
        .alias("earlier"),
    )
    return listings.select("product_ndc", "package_ndc", unit.alias("unit"))


def _aggregate_reported_units(
    reports: DataFrame, listings: DataFrame, by: str
) -> DataFrame:
    """Aggregate reports by the ``by`` column and matched unit, with the unit's product count in ``products``.

    ``codes`` is the number of reported codes in the unit, and ``mark`` is the minimum ``mark`` of those reports.
    ``earlier_codes`` and ``earlier_mark`` are the same aggregates over the unit's preceding main codes.
    """
    units = listings.groupBy("package_ndc", "unit").agg(count("*").alias("products"))
    matched = (
        lookup_join(reports, units, "package_ndc", "inner")
        .groupBy(by, "unit", "products")
        .agg(count("*").alias("codes"), F.min("mark").alias("mark"))
    )
    report_lookup = reports.select(by, "package_ndc", struct("mark").alias("report"))
    return (
        lookup_join(
            matched.withColumn("package_ndc", explode_outer("unit.earlier")),
            report_lookup,
            [by, "package_ndc"],
        )
        .groupBy(*matched.columns)
        .agg(
            count("report").alias("earlier_codes"),
            F.min("report.mark").alias("earlier_mark"),
        )
    )


def _explode_listing_codes(product_records: DataFrame) -> DataFrame:
    """Return the product and package code of each listing.

    Selecting the nested field before the explode lets Spark prune descriptions from the scan.
    """
    records = add_missing_columns(product_records, PRODUCT_RECORD).filter(
        isnotnull("product_ndc")
    )
    return records.select(
        "product_ndc", explode("packaging.package_ndc").alias("package_ndc")
    )


def _join_listings(
    shortage_records: DataFrame, listings: DataFrame, many_to_many: bool = False
) -> DataFrame:
    notices = flatten_notices(shortage_records, "record_no")
    joined = salted_lookup_join(
        notices, listings, "package_ndc", row_id="record_no", many_to_many=many_to_many
    )
    return joined.drop("record_no")


def _with_notice_weights(
    product_records: DataFrame, shortage_records: DataFrame
) -> DataFrame:
    """Return one row per notice, with its exploration table row count as the ``rows`` weight."""
    listing_counts = (
        _explode_listing_codes(product_records)
        .groupBy("package_ndc")
        .agg(count("*").alias("listings"))
    )
    return _join_listings(shortage_records, listing_counts).withColumns(
        {"unmatched": isnull("listings"), "rows": coalesce("listings", lit(1))}
    )
