"""Corpus queries that run each operator with production settings, given a Spark session and a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    equal_null,
    format_string,
    isnull,
    length,
    lit,
    raise_error,
    sha2,
    size,
    when,
)

from rxgap.llm import (
    bpe,
    exact_dedup,
    mixing,
    near_dedup,
    neighbours,
    quality,
    substring_dedup,
    warc,
)
from rxgap.llm.documents import read_corpus_table
from rxgap.sources.scratch import new_scratch_path

QUALITY_THRESHOLD = 0.3
HOLDOUT_MODULUS = 5

SOURCE_WEIGHTS = (3, 1, 2)
MIX_BUDGET_SHARE = 1.5
MIX_MAX_EPOCHS = 2

QUERY_SAMPLE_MODULUS = 100


def bpe_round_trip(
    spark: SparkSession, data_dir: str, rank_file: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the ids and decoded bytes."""
    return tokenize(read_corpus_table(spark, data_dir, "documents"), rank_file).drop(
        "token_ids"
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index all embeddings and find the 10 nearest neighbours of each vector whose id is a multiple of 100."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    query_vectors = embeddings.filter(col("vec_id") % QUERY_SAMPLE_MODULUS == 0)
    return neighbours.search_index(neighbours.build_index(embeddings), query_vectors)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings seen in earlier documents, returning removal counts and a digest of each result."""
    return substring_dedup.remove_repeated_passages(
        read_corpus_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("removed").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to the training mix, with its source's size and target."""
    return mixing.build_mix_report(
        plan_training_mix(read_corpus_table(spark, data_dir, "documents"))
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and prediction, and whether its label was held out from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    scored = quality.score_quality(
        docs, fit_quality_model(spark, data_dir), QUALITY_THRESHOLD
    )
    return scored.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def warc_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC, deduplicating large payloads, then read them back and return one row per record.

    The query fails if any record fails validation. Without ``output_dir`` the archives are temporary.
    """
    warc_dir = output_dir or new_scratch_path(spark)
    warc.write_warc(read_corpus_table(spark, data_dir, "pages"), warc_dir)
    validation_error = raise_error(
        format_string("%s at %d: %s", "path", "offset", "problem")
    )
    return warc.read_warc(spark, warc_dir, payloads=False).select(
        col("headers")[warc.PAGE_ID_FIELD.lower()].cast("bigint").alias("page_id"),
        "payload_bytes",
        when(isnull("problem"), col("payload_sha1"))
        .otherwise(validation_error)
        .alias("payload_digest"),
        "record_type",
        col("headers")[warc.REFERS_TO_PAGE_FIELD.lower()]
        .cast("bigint")
        .alias("refers_to"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents, linking those with Jaccard similarity >= 0.75 over five-word shingles."""
    return near_dedup.find_near_duplicates(
        read_corpus_table(spark, data_dir, "documents")
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with identical text and flag the one to keep in each group."""
    return exact_dedup.find_exact_duplicates(
        read_corpus_table(spark, data_dir, "documents")
    )


def fit_quality_model(spark: SparkSession, data_dir: str) -> quality.QualityModel:
    """Train the classifier on the documents and labels in ``data_dir``, holding out 20% of ids for evaluation."""
    labels = read_corpus_table(spark, data_dir, "labels").filter(~_is_held_out())
    return quality.train_quality_model(
        read_corpus_table(spark, data_dir, "documents"), labels
    )


def plan_training_mix(docs: DataFrame) -> mixing.MixPlan:
    """Plan the training mix for ``docs`` using the production weights, budget and epoch limit."""
    return mixing.plan_mix(
        docs,
        mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS),
        MIX_BUDGET_SHARE,
        MIX_MAX_EPOCHS,
    )


def tokenize(docs: DataFrame, rank_file: str | None = None) -> DataFrame:
    """Return each row's ``token_ids``, with a token count and digests for auditing the encoding."""
    return bpe.encode_documents(
        docs, bpe.Vocabulary.load(rank_file), decode=True
    ).select(
        "doc_id",
        size("token_ids").cast("bigint").alias("n_tokens"),
        sha2(array_join(col("token_ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
        "token_ids",
    )


def _is_held_out() -> Column:
    return equal_null(crc32(col("doc_id").cast("string")) % HOLDOUT_MODULUS, lit(0))
