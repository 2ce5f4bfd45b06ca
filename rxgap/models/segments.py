"""Segment companies by shortage profile using k-means."""

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnotnull, lit, log

from rxgap.functions.classify import is_branded, is_current
from rxgap.functions.text import fold
from rxgap.operators.grouping import group_by_text
from rxgap.sources.scratch import materialize_counting

SHARE_COLUMNS = ("current_share", "branded_share", "injection_share")


def build_company_profiles(enriched: DataFrame, min_notices: int = 5) -> DataFrame:
    """Return the notice count and current, branded and injection shares per company with at least ``min_notices``."""
    conditions = (
        is_current(),
        is_branded(),
        fold("ndc_dosage_form").contains("injection"),
    )
    counts_by_raw_name = (
        enriched.filter(isnotnull("company_name"))
        .groupBy("company_name")
        .agg(
            F.count("*").alias("rows"),
            *(
                count_if(condition).alias(name)
                for name, condition in zip(SHARE_COLUMNS, conditions, strict=True)
            ),
        )
    )
    shares = ((F.sum(name) / F.sum("rows")).alias(name) for name in SHARE_COLUMNS)
    profiles = group_by_text(
        counts_by_raw_name, ["company_name"], F.sum("rows").alias("notices"), *shares
    )
    return profiles.filter(col("notices") >= min_notices)


def segment_companies(
    profiles: DataFrame, num_segments: int = 5, seed: int = 1
) -> DataFrame:
    """Add a zero-based ``segment`` to ``build_company_profiles`` output.

    Companies are clustered on their standardized log notice count and shares.
    """
    features, count = materialize_counting(
        profiles.withColumn("log_notices", log("notices"))
    )
    if not count:
        return profiles.withColumn("segment", lit(0))
    stages = [
        VectorAssembler(inputCols=["log_notices", *SHARE_COLUMNS], outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True),
        # Only the row solver handles fewer distinct points than clusters.
        KMeans(
            k=num_segments, seed=seed, solver="row", tol=0.01, predictionCol="segment"
        ),
    ]
    return (
        Pipeline(stages=stages)
        .fit(features)
        .transform(features)
        .select(*profiles.columns, "segment")
    )
