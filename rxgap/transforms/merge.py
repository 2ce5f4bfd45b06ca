"""Incrementally merge a new export into the loaded tables, without a full reload.

Incoming rows are already cleaned. Comparisons are exact and null-safe.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    coalesce,
    col,
    count,
    isnotnull,
    lit,
    size,
    struct,
    when,
    zeroifnull,
)

from rxgap.functions.dates import parse_date
from rxgap.operators.grouping import keep_last
from rxgap.operators.joins import salted_lookup_join
from rxgap.schemas import NOTICE, NOTICE_KEY, SHORTAGES
from rxgap.sources.scratch import materialize
from rxgap.transforms.normalize import assign_shortage_ids


def full_join_old_and_new(old_df: DataFrame, new_df: DataFrame, key: str) -> DataFrame:
    """Full outer join on a primary key, packing each side's other columns into ``old`` and ``new`` structs."""
    values = struct(*(name for name in old_df.columns if name != key))
    return old_df.select(key, values.alias("old")).join(
        new_df.select(key, values.alias("new")), key, "full"
    )


def merge_products(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert products and label each row with its ``action``. Delisted products are retained for older notices."""
    old, new = col("old"), col("new")
    action = (
        when(old.isNull(), "inserted")
        .when(new.isNull(), "delisted")
        .when(old == new, "unchanged")
        .otherwise("updated")
    )
    merged = full_join_old_and_new(existing, incoming, "product_ndc").withColumn(
        "merged", coalesce(new, old)
    )
    return merged.select("product_ndc", "merged.*", action.alias("action"))


def get_new_notices(existing: DataFrame, notices: DataFrame) -> DataFrame:
    """Return notices with new keys as shortage rows, assigning IDs after the highest existing ID."""
    existing_keys = existing.select(*NOTICE_KEY).distinct()
    new_notices = materialize(
        salted_lookup_join(
            notices,
            existing_keys,
            NOTICE_KEY,
            "left_anti",
            match_nulls=True,
            row_id="record_no",
        )
    )
    return assign_shortage_ids(
        new_notices, after=existing.agg(F.max("shortage_id")).first()[0] or 0
    )


def merge_shortages(existing: DataFrame, notices: DataFrame) -> DataFrame:
    """Upsert notices into the shortage table and label each row with its ``action``.

    The latest revision of each notice replaces existing rows that are strictly older. Updated rows keep
    their IDs, so contact references stay valid. A missing update date is treated as the earliest.
    """
    latest = materialize(
        keep_last(notices, NOTICE_KEY, [parse_date("update_date"), "record_no"])
    )
    value_cols = [name for name in NOTICE.names if name not in NOTICE_KEY]
    revisions = latest.select(
        *NOTICE_KEY,
        struct(*value_cols).alias("new"),
        parse_date("update_date").alias("new_date")
    )
    is_newer = coalesce(
        col("new_date") > parse_date("update_date"), isnotnull("new_date")
    )
    revised = (
        salted_lookup_join(
            existing, revisions, NOTICE_KEY, match_nulls=True, row_id="shortage_id"
        )
        .withColumn("action", when(is_newer, "updated").otherwise("kept"))
        .withColumns(
            {
                name: when(col("action") == "kept", col(name)).otherwise(
                    col("new")[name]
                )
                for name in value_cols
            }
        )
    )
    inserted = get_new_notices(existing, latest).withColumn("action", lit("inserted"))
    return revised.select(*SHORTAGES.names, "action").unionByName(inserted)


def package_changes(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the ``old`` and ``new`` values of each package that was added, removed or changed."""
    return full_join_old_and_new(existing, incoming, "package_ndc").filter(
        ~col("old").eqNullSafe(col("new"))
    )


def build_package_change_log(changes: DataFrame, shortages: DataFrame) -> DataFrame:
    """Classify each change from ``package_changes`` and count the notices that reference the package."""
    old, new = col("old"), col("new")
    notice_counts = shortages.groupBy("package_ndc").agg(count("*").alias("notices"))
    changed_columns = array_join(
        _changed_field_names(changes.select("old.*").columns), ","
    )
    return changes.join(notice_counts, "package_ndc", "left").select(
        "package_ndc",
        when(old.isNull(), "added")
        .when(new.isNull(), "removed")
        .otherwise("changed")
        .alias("change"),
        when(old.isNotNull() & new.isNotNull(), changed_columns).alias(
            "changed_columns"
        ),
        old["product_ndc"].alias("old_product_ndc"),
        new["product_ndc"].alias("new_product_ndc"),
        zeroifnull("notices").alias("notices"),
    )


def diff_catalog(old_details: DataFrame, new_details: DataFrame) -> DataFrame:
    """Return the ``old`` and ``new`` catalog details of each package whose enrichment values changed."""
    joined = full_join_old_and_new(old_details, new_details, "package_ndc")
    return joined.filter(size(_changed_field_names(joined.select("old.*").columns)) > 0)


def reenrich(enriched: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the enriched rows affected by the changes from ``diff_catalog``, with their new values."""
    details = changes.select("package_ndc", "new.*")
    notices = enriched.drop(*details.columns[1:])
    return salted_lookup_join(
        notices, details, "package_ndc", "inner", row_id="shortage_id"
    ).select(*enriched.columns)


def get_affected_notices(shortages: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the notices affected by the changes from ``diff_catalog``, with the type of change."""
    old_ndc = col("old.product_ndc")
    new_ndc = col("new.product_ndc")
    change_type = (
        when(old_ndc.isNull() & new_ndc.isNotNull(), "newly_matched")
        .when(old_ndc.isNotNull() & new_ndc.isNull(), "lost_match")
        .when(old_ndc != new_ndc, "moved")
        .otherwise("details")
    )
    classified_changes = changes.select(
        "package_ndc",
        old_ndc.alias("old_product_ndc"),
        new_ndc.alias("new_product_ndc"),
        change_type.alias("change"),
    )
    notices = shortages.select("shortage_id", "package_ndc")
    return salted_lookup_join(
        notices, classified_changes, "package_ndc", "inner", row_id="shortage_id"
    )


def _changed_field_names(fields: Sequence[str]) -> Column:
    """Return an array of the field names whose values differ between the ``old`` and ``new`` structs."""
    old, new = col("old"), col("new")
    return array_compact(
        array(*(when(~old[name].eqNullSafe(new[name]), name) for name in fields))
    )
