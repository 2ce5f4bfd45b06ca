"""Supply exposure of the product catalog to current shortages, and the contacts for those shortages.

A package is *in shortage* if its code exactly matches that of a current notice.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    array_size,
    col,
    count,
    count_if,
    element_at,
    explode,
    forall,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    row_number,
    sort_array,
    struct,
    transform,
    upper,
    when,
    zeroifnull,
)

from rxgap.functions.classify import is_current
from rxgap.functions.columns import all_of
from rxgap.functions.packaging import (
    named_codes,
    parse_package_levels,
    classify_size_band,
)
from rxgap.functions.text import fold, is_blank, list_items
from rxgap.operators.grouping import group_by_text
from rxgap.operators.joins import lookup_join
from rxgap.operators.reachability import find_reachable_goals
from rxgap.sources.scratch import materialize

UNKNOWN = "unknown"

# Products that match on these columns form an equivalence class and can substitute for each other.
_EQUIVALENCE_KEYS = ["generic_name", "dosage_form", "route"]
_LABELER_EQUIVALENCE_KEYS = [*_EQUIVALENCE_KEYS, "labeler_name"]


def get_packages_in_shortage(shortages: DataFrame) -> DataFrame:
    """Return each package code in shortage with its ``current_notices`` count."""
    return (
        shortages.filter(is_current())
        .groupBy("package_ndc")
        .agg(count("*").alias("current_notices"))
    )


def drug_supply_exposure(
    shortages: DataFrame, packages: DataFrame, products: DataFrame
) -> DataFrame:
    """Count affected packages and unaffected labelers for each drug and dosage form in shortage."""
    drug_keys = ["generic_name", "dosage_form"]
    product_supply = _aggregate_product_supply(shortages, packages, products).dropna(
        subset=drug_keys
    )
    totals = F.sum("packages").alias("packages"), F.sum("short_packages").alias(
        "short_packages"
    )
    per_labeler = group_by_text(
        product_supply.withColumn("labeler", fold("labeler_name")),
        drug_keys,
        *totals,
        exact=["labeler"],
    )
    return group_by_text(
        per_labeler,
        drug_keys,
        *totals,
        (F.sum("short_packages") / F.sum("packages")).alias("short_share"),
        count("labeler").alias("labelers"),
        count(when(col("short_packages") == 0, col("labeler"))).alias(
            "unaffected_labelers"
        ),
    ).filter(col("short_packages") > 0)


def substitute_products(
    shortages: DataFrame, packages: DataFrame, products: DataFrame
) -> DataFrame:
    """For each product in shortage, count other labelers' unaffected products with the same drug, form and route.

    Avoids a pairwise self-join by subtracting the counts for the product's own labeler from the totals for its
    equivalence class.
    """
    # A product missing any of the four values has no equivalence class, so all its keys are set to null.
    keys = [
        when(all_of(map(isnotnull, _LABELER_EQUIVALENCE_KEYS)), fold(name)).alias(name)
        for name in _LABELER_EQUIVALENCE_KEYS
    ]
    affected_ndc = when(col("short_packages") > 0, col("product_ndc")).alias(
        "short_product"
    )
    # Keep one row per product in shortage, and aggregate the rest to one row per labeler and equivalence class.
    product_groups = materialize(
        _aggregate_product_supply(shortages, packages, products)
        .groupBy(*keys, affected_ndc)
        .agg(count("*").alias("own_products"), F.min("product_ndc").alias("own_first"))
    )
    available_supply = product_groups.filter(isnull("short_product")).dropna(
        subset=_LABELER_EQUIVALENCE_KEYS
    )
    affected = product_groups.filter(isnotnull("short_product")).select(
        col("short_product").alias("product_ndc"), *_LABELER_EQUIVALENCE_KEYS
    )
    affected = lookup_join(
        lookup_join(affected, available_supply, _LABELER_EQUIVALENCE_KEYS),
        _aggregate_equivalence_classes(available_supply),
        _EQUIVALENCE_KEYS,
    )
    substitute_ndcs = F.filter(
        "leaders", lambda code: ~code.eqNullSafe(col("own_first"))
    )
    return affected.select(
        "product_ndc",
        (zeroifnull("products") - zeroifnull("own_products")).alias("substitutes"),
        (zeroifnull("labelers") - isnotnull("own_products").cast("int")).alias(
            "substitute_labelers"
        ),
        get(substitute_ndcs, 0).alias("first_substitute"),
    )


def _aggregate_equivalence_classes(available_supply: DataFrame) -> DataFrame:
    """Return each class's available product and labeler counts, and its two lowest codes from distinct labelers.

    The second code is the fallback when the first belongs to the same labeler as the product in shortage.
    """
    totals = available_supply.groupBy(*_EQUIVALENCE_KEYS).agg(
        F.sum("own_products").alias("products"), count("*").alias("labelers")
    )
    lowest_ndcs = (
        available_supply.withColumn(
            "place",
            row_number().over(
                Window.partitionBy(*_EQUIVALENCE_KEYS).orderBy("own_first")
            ),
        )
        .filter(col("place") <= 2)
        .groupBy(*_EQUIVALENCE_KEYS)
        .agg(array(F.min("own_first"), F.max("own_first")).alias("leaders"))
    )
    return totals.join(lowest_ndcs, _EQUIVALENCE_KEYS)


def package_size_exposure(shortages: DataFrame, packages: DataFrame) -> DataFrame:
    """Return the package count and the share in shortage for each unit and size band."""
    levels = col("levels")
    has_amounts = forall(levels, lambda level: level["amount"] != "")
    sizes = packages.withColumn("levels", parse_package_levels("description")).select(
        "package_ndc",
        when(has_amounts, upper(element_at(levels, -1)["unit"]))
        .otherwise(UNKNOWN)
        .alias("unit"),
        when(has_amounts, classify_size_band(levels["amount"]))
        .otherwise(UNKNOWN)
        .alias("size_band"),
    )
    return (
        sizes.join(get_packages_in_shortage(shortages), "package_ndc", "left")
        .groupBy("unit", "size_band")
        .agg(
            count("*").alias("packages"),
            count("current_notices").alias("short_packages"),
        )
        .withColumn("short_share", col("short_packages") / col("packages"))
    )


def kit_shortage_exposure(shortages: DataFrame, packages: DataFrame) -> DataFrame:
    """Find kits and outer packages that contain a package in shortage at any depth, and the nearest such package."""
    nodes = packages.join(
        get_packages_in_shortage(shortages), "package_ndc", "left"
    ).select(
        "package_ndc",
        isnotnull("current_notices").alias("itself_short"),
        array_except(named_codes("description"), array("package_ndc")).alias(
            "contents"
        ),
    )
    nodes = materialize(
        nodes.filter(col("itself_short") | (array_size("contents") > 0))
    )
    # A component missing from the catalog is not in shortage and has no outgoing edges, so traversal stops there.
    edges = nodes.select(
        col("package_ndc").alias("source"), explode("contents").alias("target")
    )
    kits = find_reachable_goals(
        edges, nodes.filter("itself_short").select("package_ndc")
    ).select(
        col("node").alias("package_ndc"),
        col("goals").alias("short_contents"),
        "depth",
        col("nearest").alias("nearest_short_ndc"),
    )
    return kits.join(nodes.drop("contents"), "package_ndc")


def category_exposure(shortages: DataFrame) -> DataFrame:
    """Summarize current shortages by individual therapeutic category, including the company with the most notices."""
    notice_counts = (
        shortages.filter(is_current())
        .groupBy("therapeutic_category", "company_name", "package_ndc")
        .agg(count("*").alias("notices"))
        .withColumn("listed", sort_array(list_items("therapeutic_category")))
        .withColumn("category", explode(_deduplicate_spellings(col("listed"))))
    )
    # Explode into a package row and a company row so that one aggregation can count both.
    dimensions = array(
        struct(lit(True).alias("is_package"), col("package_ndc").alias("member")),
        struct(lit(False).alias("is_package"), fold("company_name").alias("member")),
    )
    member_counts = group_by_text(
        notice_counts.select("*", inline(dimensions)),
        ["category"],
        F.sum("notices").alias("reported"),
        F.min("company_name").alias("company_name"),
        exact=["is_package", "member"],
    )
    is_package = col("is_package")
    has_member = isnotnull("member")
    top_company = F.min(
        when(
            ~is_package & has_member,
            struct((-col("reported")).alias("lead"), "company_name"),
        )
    )
    return group_by_text(
        member_counts,
        ["category"],
        F.sum(when(is_package, col("reported"))).alias("notices"),
        count_if(is_package & has_member).alias("packages"),
        count_if(~is_package & has_member).alias("companies"),
        top_company["company_name"].alias("top_company"),
        zeroifnull(-top_company["lead"]).alias("top_company_notices"),
    )


def current_shortage_contacts(contacts: DataFrame, shortages: DataFrame) -> DataFrame:
    """Return the distinct contacts for each package in shortage. ``shortages`` must include the stored IDs."""
    mentions = (
        contacts.filter(~is_blank("contact_info"))
        .groupBy("shortage_id", "contact_info")
        .agg(F.min("contact_id").alias("contact_id"), count("*").alias("copies"))
    )
    package_lookup = shortages.filter(~is_blank("package_ndc")).select(
        "shortage_id", "package_ndc"
    )
    per_package = group_by_text(
        lookup_join(mentions, package_lookup, "shortage_id", "inner"),
        ["contact_info"],
        F.min("contact_id").alias("first_contact_id"),
        F.sum("copies").alias("mentions"),
        exact=["package_ndc"],
    )
    return lookup_join(
        per_package, get_packages_in_shortage(shortages), "package_ndc", "inner"
    )


def _aggregate_product_supply(
    shortages: DataFrame, packages: DataFrame, products: DataFrame
) -> DataFrame:
    """Return products that have packages, with their total and in-shortage package counts."""
    package_counts = (
        packages.join(get_packages_in_shortage(shortages), "package_ndc", "left")
        .groupBy("product_ndc")
        .agg(
            count("*").alias("packages"),
            count("current_notices").alias("short_packages"),
        )
    )
    return products.join(package_counts, "product_ndc")


def _deduplicate_spellings(values: Column) -> Column:
    """Deduplicate a string array, ignoring case and accents and keeping the first occurrence."""
    keys = transform(values, lambda value: fold(value))
    return F.filter(
        values, lambda value, index: array_position(keys, fold(value)) == index + 1
    )
