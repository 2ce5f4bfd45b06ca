"""Normalize raw export records into the four base tables.

Records require a ``record_no`` of any sortable type that gives their order in the export; it determines
which duplicate is kept and the order in which IDs are assigned. All other fields are optional.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, isnotnull, lit, posexplode
from pyspark.sql.types import StringType, StructType

from rxgap.functions.text import NULL_TOKENS, clean_code, list_to_text, null_tokens
from rxgap.operators.grouping import keep_first
from rxgap.operators.joins import lookup_join
from rxgap.operators.numbering import add_row_numbers
from rxgap.operators.reshape import add_missing_columns, union_with_label
from rxgap.schemas import (
    CONTACTS,
    NOTICE,
    PACKAGES,
    PRODUCT_RECORD,
    PRODUCTS,
    SHORTAGE_RECORD,
    SHORTAGES,
)
from rxgap.sources.scratch import materialize


def normalize_products(
    product_records: DataFrame, placeholders: Sequence[str] = NULL_TOKENS
) -> DataFrame:
    """Build the product table, keeping the entire first record per valid code and nullifying placeholders."""
    records = add_missing_columns(product_records, PRODUCT_RECORD).select(
        "record_no", *PRODUCTS.names
    )
    deduped = keep_first(
        _clean_and_filter_codes(records, "product_ndc", placeholders),
        ["product_ndc"],
        ["record_no"],
    )
    return deduped.withColumn("route", list_to_text("route")).select(
        *_nullify_placeholders(PRODUCTS, placeholders)
    )


def extract_packaging_elements(product_records: DataFrame) -> DataFrame:
    """Return one raw row per non-null packaging element, with its record number and product code."""
    return (
        add_missing_columns(product_records, PRODUCT_RECORD)
        .select(
            "record_no",
            "product_ndc",
            posexplode("packaging").alias("element_no", "element"),
        )
        .filter(isnotnull("element"))
        .select("record_no", "element_no", "product_ndc", "element.*")
    )


def explode_packaging(
    product_records: DataFrame, placeholders: Sequence[str] = NULL_TOKENS
) -> DataFrame:
    """Build the package table, keeping the first packaging element per valid package code.

    Elements come from all records, so a duplicate product still contributes packages missing from its
    first record, and a record without a valid product code contributes packages with no product.
    """
    elements = extract_packaging_elements(product_records).select(
        "record_no", "element_no", *PACKAGES.names
    )
    valid_elements = _clean_and_filter_codes(elements, "package_ndc", placeholders)
    deduped = keep_first(valid_elements, ["package_ndc"], ["record_no", "element_no"])
    deduped = deduped.withColumn("product_ndc", clean_code("product_ndc", placeholders))
    return deduped.select(*_nullify_placeholders(PACKAGES, placeholders))


def clean_notices(
    shortage_records: DataFrame, placeholders: Sequence[str] = NULL_TOKENS
) -> DataFrame:
    """Convert records with a valid package code to notices with their ``record_no``. Duplicates are kept.

    The output ``dosage_form`` holds the record's ``presentation``, and ``reason`` is always null.
    """
    records = _clean_and_filter_codes(
        add_missing_columns(shortage_records, SHORTAGE_RECORD),
        "package_ndc",
        placeholders,
    )
    derived_cols = {
        "therapeutic_category": list_to_text("therapeutic_category"),
        "dosage_form": col("presentation"),
        "reason": lit(None).cast("string"),
    }
    return records.withColumns(derived_cols).select(
        "record_no", *_nullify_placeholders(NOTICE, placeholders)
    )


def assign_shortage_ids(notices: DataFrame, after: int = 0) -> DataFrame:
    """Convert notices to shortage rows, assigning sequential IDs from ``after + 1`` in ``record_no`` order."""
    return add_row_numbers(notices, ["record_no"], "shortage_id", after).select(
        *SHORTAGES.names
    )


def normalize_shortages(
    shortage_records: DataFrame, placeholders: Sequence[str] = NULL_TOKENS
) -> DataFrame:
    """Build the shortage table from the cleaned notices, numbered from 1 in export order."""
    return assign_shortage_ids(clean_notices(shortage_records, placeholders))


def extract_contacts(
    shortage_records: DataFrame, placeholders: Sequence[str] = NULL_TOKENS
) -> DataFrame:
    """Return the distinct contacts per valid package code, each with its earliest ``record_no``."""
    records = _clean_and_filter_codes(
        add_missing_columns(shortage_records, SHORTAGE_RECORD),
        "package_ndc",
        placeholders,
    )
    return (
        records.filter(null_tokens("contact_info", placeholders).isNotNull())
        .groupBy("package_ndc", "contact_info")
        .agg(F.min("record_no").alias("record_no"))
    )


def resolve_contacts(contacts: DataFrame, shortages: DataFrame) -> DataFrame:
    """Build the contact table by joining each contact to the first notice for its package.

    IDs are assigned in ``record_no`` order. Contacts whose package has no notice are dropped.
    """
    first_notices = shortages.groupBy("package_ndc").agg(
        F.min("shortage_id").alias("shortage_id")
    )
    matched_contacts = materialize(
        lookup_join(contacts, first_notices, "package_ndc", "inner")
    )
    return add_row_numbers(matched_contacts, ["record_no"], "contact_id").select(
        *CONTACTS.names
    )


def build_cleaning_audit(
    product_records: DataFrame, shortage_records: DataFrame
) -> DataFrame:
    """Count input rows, dropped rows by reason, and output rows for products, packages and shortages."""

    def count_rows(df: DataFrame, key: str, retained_count: Column) -> DataFrame:
        return df.select(clean_code(key).alias("code")).agg(
            count("*").alias("rows_before"),
            (count("*") - count("code")).alias("unusable_rows"),
            (count("code") - retained_count).alias("repeated_rows"),
            retained_count.alias("rows_after"),
        )

    products = add_missing_columns(product_records, PRODUCT_RECORD)
    notices = add_missing_columns(shortage_records, SHORTAGE_RECORD)
    audits = {
        "products": count_rows(products, "product_ndc", count_distinct("code")),
        "packages": count_rows(
            extract_packaging_elements(products), "package_ndc", count_distinct("code")
        ),
        "shortages": count_rows(notices, "package_ndc", count("code")),
    }
    return union_with_label(audits, "entity")


def _clean_and_filter_codes(
    records: DataFrame, key: str, placeholders: Sequence[str]
) -> DataFrame:
    return records.withColumn(key, clean_code(key, placeholders)).filter(isnotnull(key))


def _nullify_placeholders(
    schema: StructType, placeholders: Sequence[str]
) -> list[Column]:
    return [
        (
            null_tokens(f.name, placeholders).alias(f.name)
            if isinstance(f.dataType, StringType)
            else col(f.name)
        )
        for f in schema
    ]
