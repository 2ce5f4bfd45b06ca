"""Exact deduplication using two-pass Bloom filtering.

The first pass builds a filter of possibly duplicated texts. The second probes it: rows that do not match
are unique and skip the shuffle, so only duplicate candidates are shuffled and compared by SHA-256.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    equal_null,
    lit,
    max_by,
    sha2,
    struct,
    to_json,
    unhex,
    xxhash64,
)

from rxgap.llm.bloom import MAX_WORDS, BloomFilter
from rxgap.llm.documents import doc_id, row_struct, text_or_empty
from rxgap.operators.joins import salted_lookup_join
from rxgap.sources.scratch import materialize


def find_exact_duplicates(docs: DataFrame, filter_words: int = MAX_WORDS) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each row.

    Among rows with identical text, the largest id is kept. Null text is treated as empty, and null ids rank
    lowest. Duplicate rows are each returned and counted, and ``kept`` is true for every row whose id equals the
    group's ``keep_id``. Other columns are ignored, and empty input produces empty output.
    """
    digests_df = materialize(
        docs.select(doc_id(), sha2(text_or_empty(), 256).alias("text_sha256"))
    )
    marked_df = mark_duplicates(digests_df, col("text_sha256"), "doc_id", filter_words)
    is_kept = equal_null("doc_id", "keep_id").alias("kept")
    return marked_df.select("doc_id", "keep_id", "group_size", is_kept, "text_sha256")


def drop_exact_duplicates(docs: DataFrame, filter_words: int = MAX_WORDS) -> DataFrame:
    """Deduplicate by text, returning all columns of the row that ``find_exact_duplicates`` keeps.

    Ties on the largest id are broken by a hash of the whole row, so the result is independent of row order.
    """
    df = docs.select(doc_id(), text_or_empty(), row_struct())
    candidates_df, unique_df = BloomFilter.of_repeated_keys(
        df, col("text"), filter_words
    ).split(df, col("text"))
    row_to_keep = max_by("row", struct("doc_id", xxhash64(to_json("row")))).alias("row")
    return unique_df.select("row.*").union(
        candidates_df.groupBy(sha2("text", 256)).agg(row_to_keep).select("row.*")
    )


def mark_duplicates(
    df: DataFrame, content: Column, id_col: str, filter_words: int = MAX_WORDS
) -> DataFrame:
    """Add ``keep_id`` (largest ``id_col``) and ``group_size`` (row count) for each group of equal ``content``.

    ``content`` must not be null. ``filter_words`` caps the broadcast filter size and does not affect the result.
    """
    candidates_df, unique_df = BloomFilter.of_repeated_keys(
        df, content, filter_words
    ).split(df, content)
    candidates_df = materialize(
        candidates_df.withColumn("_digest", unhex(sha2(content, 256)))
    )
    groups_df = candidates_df.groupBy("_digest").agg(
        F.max(id_col).alias("keep_id"), count("*").alias("group_size")
    )
    marked_df = salted_lookup_join(
        candidates_df, groups_df, "_digest", row_id=id_col
    ).drop("_digest")
    return unique_df.withColumns(
        {"keep_id": col(id_col), "group_size": lit(1).cast("bigint")}
    ).unionByName(marked_df)
