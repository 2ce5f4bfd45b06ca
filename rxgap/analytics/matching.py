"""Improve the notice-to-catalog match rate with package code normalization and fuzzy company name matching."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    first,
    length,
    lit,
    regexp_replace,
    replace,
    struct,
    when,
)

from rxgap.functions.text import decompose_syllables, fold
from rxgap.operators.edit_distance import find_fuzzy_matches
from rxgap.operators.joins import lookup_join
from rxgap.sources.scratch import materialize

# For shorter names, an edit distance of two is too large to indicate a misspelling.
MIN_NAME_LENGTH = 8


def recover_unmatched_codes(
    shortages: DataFrame, packages: DataFrame, products: DataFrame
) -> DataFrame:
    """Return the first successful fallback match for each notice package code missing from the catalog.

    ``padding`` ignores leading zeros in every segment, ``hyphens`` ignores hyphens, and ``product`` looks
    up the code's product prefix. Matched codes are only populated when the match is unique.
    """
    code = col("package_ndc")
    notice_counts = (
        shortages.filter(code.isNotNull())
        .groupBy("package_ndc")
        .agg(count("*").alias("notices"))
    )
    unmatched = notice_counts.join(packages, "package_ndc", "left_anti")

    join_keys = {
        "padding": regexp_replace(code, r"(\A|-)0+", "$1"),
        "hyphens": replace(code, lit("-")),
    }
    for method, join_key in join_keys.items():
        unique_match = when(
            count("*") == 1, first(struct("package_ndc", "product_ndc"))
        )
        match = _build_match_struct(
            method, count("*"), unique_match["package_ndc"], unique_match["product_ndc"]
        )
        package_lookup = packages.groupBy(join_key.alias("form")).agg(
            match.alias(method)
        )
        unmatched = lookup_join(
            unmatched.withColumn("form", join_key), package_lookup, "form"
        )

    null_string = lit(None).cast("string")
    product_lookup = products.select(
        col("product_ndc").alias("form"),
        _build_match_struct("product", lit(1), null_string, col("product_ndc")).alias(
            "product"
        ),
    )
    product_code = when(code.contains("-"), regexp_replace(code, r"-[^-]*\z", ""))
    unmatched = lookup_join(
        unmatched.withColumn("form", product_code), product_lookup, "form"
    )

    first_match = coalesce(
        *join_keys,
        "product",
        _build_match_struct("none", lit(0), null_string, null_string)
    )
    return unmatched.withColumn("find", first_match).select(
        "package_ndc", "notices", "find.*"
    )


def _build_match_struct(
    method: str, candidate_count: Column, package_ndc: Column, product_ndc: Column
) -> Column:
    return struct(
        lit(method).alias("method"),
        candidate_count.cast("bigint").alias("candidates"),
        package_ndc.alias("found_package_ndc"),
        product_ndc.alias("found_product_ndc"),
    )


def similar_company_names(shortages: DataFrame, products: DataFrame) -> DataFrame:
    """Find labelers within an edit distance of two of each reporting company that is not itself a labeler.

    Names are case- and accent-folded.
    """
    raw_names = shortages.select(
        col("company_name").alias("name"), lit(True).alias("reports")
    ).unionByName(
        products.select(col("labeler_name").alias("name"), lit(False).alias("reports"))
    )
    names = materialize(
        raw_names.groupBy(fold("name").alias("name"))
        .agg(
            count_if("reports").alias("notices"),
            bool_or(~col("reports")).alias("is_labeler"),
        )
        .groupBy(decompose_syllables("name").alias("name"))
        .agg(
            F.sum("notices").alias("notices"), bool_or("is_labeler").alias("is_labeler")
        )
        .filter(length("name") >= MIN_NAME_LENGTH)
    )
    companies = names.filter(~col("is_labeler")).select(
        col("name").alias("company"), "notices"
    )
    pairs = find_fuzzy_matches(
        companies.select("company"), names.filter("is_labeler").select("name")
    )
    return lookup_join(
        pairs.toDF("company", "labeler", "distance"), companies, "company", "inner"
    )
