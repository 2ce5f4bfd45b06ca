"""Enrich shortage notices with package details, product details and parsed dates.

Both joins are on primary keys, so there is exactly one row per notice. A notice is *matched* if it
has a ``product_ndc``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, count, isnotnull, lit

from rxgap.functions.dates import parse_date
from rxgap.operators.joins import fits_broadcast, lookup_join, salted_lookup_join
from rxgap.operators.numbering import add_subset_row_numbers, add_row_numbers_and_join
from rxgap.schemas import PACKAGES, PRODUCTS
from rxgap.sources.scratch import materialize

# Enriched rows get a new ``shortage_id``, ordered by package NDC and then source ID. Contacts reference the
# source ID and must never be joined on the new one.
ENRICHED_ORDER = ("package_ndc", "shortage_id")

# Renames that identify the source table of each ambiguous column in the enriched table.
_NOTICE_RENAMES = {
    "generic_name": "shortage_generic_name",
    "dosage_form": "shortage_dosage_form",
}
_PACKAGE_RENAMES = {
    "description": "package_description",
    "marketing_start_date": "package_marketing_start_date",
}
_PRODUCT_RENAMES = {
    "generic_name": "ndc_generic_name",
    "labeler_name": "manufacturer",
    "dosage_form": "ndc_dosage_form",
}


def is_matched() -> Column:
    """Return whether an enriched notice has a matching product."""
    return isnotnull("product_ndc")


def select_notice_details(shortages: DataFrame) -> DataFrame:
    """Select the notice columns for the enriched table, keeping the source ``shortage_id``."""
    return shortages.select(
        "shortage_id",
        "package_ndc",
        "generic_name",
        "company_name",
        "status",
        "therapeutic_category",
        "initial_posting_date",
        "update_date",
        parse_date("initial_posting_date").alias("initial_posting_date_dt"),
        parse_date("update_date").alias("update_date_dt"),
        "dosage_form",
        "reason",
    ).withColumnsRenamed(_NOTICE_RENAMES)


def build_catalog_details(
    packages: DataFrame, products: DataFrame | None = None
) -> DataFrame:
    """Build the catalog lookup table, one row per package. Omit ``products`` if product columns are not needed."""
    package_details = packages.select(*PACKAGES.names).withColumnsRenamed(
        _PACKAGE_RENAMES
    )
    if products is None:
        return package_details
    product_details = (
        products.select(*PRODUCTS.names)
        .drop("marketing_start_date")
        .withColumnsRenamed(_PRODUCT_RENAMES)
    )
    return salted_lookup_join(
        package_details, product_details, "product_ndc", row_id="package_ndc"
    )


def join_catalog(
    shortages: DataFrame, packages: DataFrame, products: DataFrame | None = None
) -> DataFrame:
    """Join notices to the catalog, keeping their source IDs. This is sufficient for most analyses.

    Packages are joined to products first, so notices are shuffled at most once and unmatched notices
    cannot cause skew on a null ``product_ndc``.
    """
    catalog = build_catalog_details(packages, products)
    return salted_lookup_join(
        select_notice_details(shortages), catalog, "package_ndc", row_id="shortage_id"
    )


def join_catalog_preaggregated(
    shortages: DataFrame,
    columns: Sequence[str],
    packages: DataFrame,
    products: DataFrame | None = None,
) -> DataFrame:
    """Join only the given notice ``columns`` to the catalog, with each row's notice count in ``notices``.

    Notices are pre-aggregated by package and those columns before the shuffle, which also reduces key skew.
    If the catalog can be broadcast, no shuffle is needed and the result has one row per notice.
    """
    catalog = build_catalog_details(packages, products)
    notices = select_notice_details(shortages).select("package_ndc", *columns)
    if fits_broadcast(catalog):
        return lookup_join(
            notices.withColumn("notices", lit(1)), broadcast(catalog), "package_ndc"
        )
    return lookup_join(
        notices.groupBy(*notices.columns).agg(count("*").alias("notices")),
        catalog,
        "package_ndc",
    )


def enrich_shortages(
    shortages: DataFrame, packages: DataFrame, products: DataFrame
) -> DataFrame:
    """Build the enriched table, sorted by its new IDs. ID assignment and the join share one shuffle of the notices."""
    catalog = build_catalog_details(packages, products)
    return add_row_numbers_and_join(
        select_notice_details(shortages),
        ENRICHED_ORDER,
        "shortage_id",
        catalog,
        packages,
    )


def with_enriched_ids(subset: DataFrame, shortages: DataFrame) -> DataFrame:
    """Replace the source IDs in a subset of ``join_catalog`` rows with their IDs in the enriched table."""
    return add_subset_row_numbers(
        materialize(subset), shortages, ENRICHED_ORDER, "shortage_id"
    )
