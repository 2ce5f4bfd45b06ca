"""Build a tokenized training mix from raw documents: quality filtering, exact and near dedup, mixing and encoding.

Each stage takes a SparkSession, the previous stage's output and the input table directory. Every stage except
the last preserves the input columns. Null text is treated as empty, ids may be null or duplicated, and empty
input produces empty output. See the operators in ``rxgap.llm`` for details.
"""

from pyspark.sql import DataFrame, SparkSession

from rxgap.llm import exact_dedup, mixing, near_dedup, quality, queries
from rxgap.llm.documents import read_corpus_table
from rxgap.sources.scratch import new_scratch_path, scratch_scope


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labelled documents in ``sf_dir``."""
    return quality.filter_quality_documents(
        docs, queries.fit_quality_model(spark, sf_dir), queries.QUALITY_THRESHOLD
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, keeping the row with the largest id."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near duplicates, keeping the document with the smallest id in each cluster."""
    return near_dedup.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return documents in training order, each sampled zero, one or two times according to the mix."""
    return mixing.apply_mix(docs, queries.plan_training_mix(docs))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids, token count, and digests of the ids and the decoded text."""
    return queries.tokenize(docs)


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("exact_dedup", drop_exact_copies),
    ("minhash_near_dedup", drop_near_copies),
    ("mix_sources", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the final stage's output.

    Each stage's output is written as Parquet to a directory named after the stage and read back for the next one.
    A stage's scratch tables are deleted as soon as its output is written. Without ``output_dir``, the stage
    directories are deleted when the application exits.
    """
    base_dir = output_dir or new_scratch_path(spark)
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with scratch_scope(spark):
            result = stage(spark, docs, sf_dir)
            result.write.parquet(f"{base_dir}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{base_dir}/{name}")
    return docs
