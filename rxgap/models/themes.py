"""Find recurring shortage causes by clustering the free-text reasons in notices.

A reason usually starts with the cause and ends with boilerplate, such as an expected resupply date. Terms are
extracted from the full text but weighted by how often they appear in opening clauses, so reasons do not cluster
together just because they share the same ending.
"""

import numpy as np
from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import (
    ElementwiseProduct,
    HashingTF,
    Normalizer,
    StopWordsRemover,
)
from pyspark.ml.linalg import DenseVector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    col,
    collect_list,
    count_distinct,
    desc,
    explode,
    isnotnull,
    length,
    lit,
    regexp_extract,
    row_number,
    size,
    sort_array,
    split,
    struct,
    when,
)

from rxgap.functions.text import fold, null_tokens, words
from rxgap.operators.joins import lookup_join
from rxgap.sources.scratch import materialize, materialize_counting

# Terms are hashed to this many dimensions, regardless of vocabulary size.
NUM_FEATURES = 4096

KEYWORDS_PER_THEME = 3

_FIRST_CLAUSE_PATTERN = r"(?s)\A(.*?)(?:;|[.!?]\s|\z)"


def extract_reason_themes(
    shortage_records: DataFrame, max_themes: int = 25, seed: int = 1
) -> DataFrame:
    """Return one row per theme, largest first, with its keywords, most common reason, and notice and company counts.

    Every notice whose reason has a term left after stop word removal is assigned to exactly one theme.
    """
    counts = materialize(
        shortage_records.groupBy(
            null_tokens("shortage_reason").alias("reason"),
            fold("company_name").alias("company"),
        )
        .agg(F.count("*").alias("notices"))
        .filter(isnotnull("reason"))
    )
    reasons = _cluster_reasons(
        counts.groupBy("reason").agg(F.sum("notices").alias("notices")),
        max_themes,
        seed,
    )

    top_reason = F.min(struct(-col("notices"), "reason"))["reason"]
    cluster_sizes = reasons.groupBy("cluster").agg(
        top_reason.alias("example"), F.sum("notices").alias("notices")
    )
    company_counts = (
        lookup_join(counts, reasons.select("reason", "cluster"), "reason", "inner")
        .groupBy("cluster")
        .agg(count_distinct("company").alias("companies"))
    )
    # The unpartitioned window is safe because at most ``max_themes`` rows remain.
    theme_id = row_number().over(Window.orderBy(desc("notices"), "example"))
    themes = cluster_sizes.join(company_counts, "cluster").join(
        _extract_keywords(reasons), "cluster"
    )
    return themes.select(
        theme_id.alias("theme"), "keywords", "example", "notices", "companies"
    )


def _cluster_reasons(reasons: DataFrame, max_themes: int, seed: int) -> DataFrame:
    """Cluster distinct reasons, adding their ``terms``, ``opening`` clause terms and ``cluster``."""
    opening_terms = _extract_terms(regexp_extract("reason", _FIRST_CLAUSE_PATTERN, 1))
    reasons, count = materialize_counting(
        reasons.withColumns(
            {"terms": _extract_terms(col("reason")), "opening": opening_terms}
        )
        .filter(size("terms") > 0)
        .withColumn(
            "opening", when(size("opening") > 0, col("opening")).otherwise(col("terms"))
        )
    )
    if not count:
        return reasons.withColumn("cluster", lit(0))
    stages = [
        _build_hashing_tf("terms"),
        ElementwiseProduct(
            inputCol="terms_seen",
            outputCol="weighted",
            scalingVec=_compute_term_weights(reasons),
        ),
        Normalizer(inputCol="weighted", outputCol="features"),
        # Only the row solver handles fewer distinct points than clusters.
        KMeans(
            k=max_themes,
            seed=seed,
            solver="row",
            initSteps=4,
            weightCol="notices",
            predictionCol="cluster",
        ),
    ]
    clustered = Pipeline(stages=stages).fit(reasons).transform(reasons)
    return materialize(clustered.select(*reasons.columns, "cluster"))


def _compute_term_weights(reasons: DataFrame) -> DenseVector:
    """Weight each hashed term by its IDF times the share of its occurrences that are in an opening clause."""
    hashed = _build_hashing_tf("opening").transform(
        _build_hashing_tf("terms").transform(reasons)
    )
    means = (
        Summarizer.mean(col(name), col("notices").cast("double"))
        for name in ("terms_seen", "opening_seen")
    )
    doc_freq, opening_freq = (vector.toArray() for vector in hashed.agg(*means).first())
    doc_freq = np.where(doc_freq > 0, doc_freq, 1.0)
    return DenseVector(opening_freq / doc_freq * (1 - np.log(doc_freq)))


def _extract_keywords(reasons: DataFrame) -> DataFrame:
    term_counts = reasons.withColumn("term", explode("opening"))
    term_counts = term_counts.groupBy("cluster", "term").agg(
        F.sum("notices").alias("uses")
    )
    rank_window = Window.partitionBy("cluster").orderBy(
        desc("uses"), desc(length("term")), "term"
    )
    ranked_terms = sort_array(collect_list(struct("rank", "term")))
    return (
        term_counts.withColumn("rank", row_number().over(rank_window))
        .filter(col("rank") <= KEYWORDS_PER_THEME)
        .groupBy("cluster")
        .agg(array_join(ranked_terms["term"], ", ").alias("keywords"))
    )


def _extract_terms(text: Column) -> Column:
    stop_words = " ".join(StopWordsRemover.loadDefaultStopWords("english"))
    return array_except(words(text), split(lit(stop_words), " "))


def _build_hashing_tf(column: str) -> HashingTF:
    return HashingTF(
        inputCol=column,
        outputCol=f"{column}_seen",
        numFeatures=NUM_FEATURES,
        binary=True,
    )
