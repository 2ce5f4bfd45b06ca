"""Predict the risk that a product gets a new shortage notice within a year.

The model is a logistic regression on the shortage history of the product and its peers. Training labels come
from the year before the cutoff and features are computed as of that year's start, so notices posted on or after
the cutoff cannot leak into a score.
"""

from datetime import date, timedelta

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    count_if,
    exp,
    lit,
    log,
    log1p,
    when,
)

from rxgap.functions.dates import age_in_days, reporting_day
from rxgap.functions.text import fold
from rxgap.operators.joins import salted_lookup_join
from rxgap.sources.scratch import materialize

YEAR_DAYS = 365

# Products with the same value in one of these columns tend to have correlated shortages.
PEER_COLUMNS = ("labeler_name", "generic_name", "dosage_form")

_OWN_FEATURES = ("packages", "last_year", "last_three_years", "ever")
FEATURES = (*_OWN_FEATURES, *(f"{name}_rate" for name in PEER_COLUMNS))

# Round weights to keep scores reproducible: further digits depend on floating-point summation order.
_WEIGHT_DIGITS = 5


def build_product_features(
    notices: DataFrame, packages: DataFrame, products: DataFrame, as_of: date
) -> DataFrame:
    """Build per-product ``FEATURES`` from history before ``as_of``, plus the ``next_posting`` on or after it."""
    age = age_in_days("initial_posting_date_dt", as_of)
    lookback_conditions = {
        "last_year": age.between(1, YEAR_DAYS),
        "last_three_years": age.between(1, 3 * YEAR_DAYS),
        "ever": age > 0,
    }
    package_history = notices.groupBy("package_ndc").agg(
        *(
            count_if(condition).alias(name)
            for name, condition in lookback_conditions.items()
        ),
        F.min(when(age <= 0, col("initial_posting_date_dt"))).alias("next_posting"),
    )
    product_history = (
        packages.join(package_history, "package_ndc", "left")
        .groupBy("product_ndc")
        .agg(
            count("*").alias("packages"),
            *(F.sum(name).alias(name) for name in lookback_conditions),
            F.min("next_posting").alias("next_posting"),
        )
    )
    peer_keys = products.select(
        "product_ndc", *(fold(name).alias(name) for name in PEER_COLUMNS)
    )
    stats = materialize(
        peer_keys.join(product_history, "product_ndc", "left").fillna(
            0, list(_OWN_FEATURES)
        )
    )
    features = stats.select(
        "product_ndc",
        "next_posting",
        *(log1p(name).alias(name) for name in _OWN_FEATURES),
    )
    for name in PEER_COLUMNS:
        features = features.join(_compute_peer_rates(stats, name), "product_ndc")
    return features


def train(
    notices: DataFrame, packages: DataFrame, products: DataFrame, cutoff: date
) -> PipelineModel | None:
    """Train the model on the year before ``cutoff``, or return None if there are no products."""
    examples = build_product_features(
        notices, packages, products, cutoff - timedelta(days=YEAR_DAYS)
    )
    label = coalesce(col("next_posting") < reporting_day(cutoff), lit(False)).cast(
        "double"
    )
    examples = materialize(examples.withColumn("label", label))
    if examples.isEmpty():
        return None
    stages = [
        VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
        LogisticRegression(family="binomial", regParam=0.01, maxIter=25, tol=1e-4),
    ]
    return Pipeline(stages=stages).fit(examples)


def score(model: PipelineModel | None, features: DataFrame) -> DataFrame:
    """Add a ``risk`` score from 0 to 1 to ``build_product_features`` output, computed as a column expression."""
    if model is None:
        return features.withColumn("risk", lit(0.0))
    regression = model.stages[-1]
    weights = regression.coefficients.toArray().round(_WEIGHT_DIGITS).tolist()
    terms = (col(name) * weight for name, weight in zip(FEATURES, weights, strict=True))
    log_odds = sum(terms, lit(round(regression.intercept, _WEIGHT_DIGITS)))
    return features.withColumn("risk", 1 / (1 + exp(-log_odds)))


def backtest(scored: DataFrame, cutoff: date) -> DataFrame:
    """Pair scores as of ``cutoff`` with actual outcomes over the next 12 months, including both endpoints."""
    had_notice = coalesce(
        col("next_posting") <= add_months(reporting_day(cutoff), 12), lit(False)
    )
    return scored.select("product_ndc", had_notice.alias("had_notice"), "risk")


def _compute_peer_rates(stats: DataFrame, peer_column: str) -> DataFrame:
    """Compute, per product, the log of the leave-one-out share of peers with a notice in the last year.

    The share is smoothed so that small peer groups do not produce extreme rates.
    """
    had_notice = (col("last_year") > 0).cast("int")
    peer_counts = stats.groupBy(peer_column).agg(
        count("*").alias("peers"), F.sum(had_notice).alias("short_peers")
    )
    positives = col("short_peers") - had_notice
    trials = col("peers") - 1
    with_peers = salted_lookup_join(
        stats, peer_counts, peer_column, match_nulls=True, row_id="product_ndc"
    )
    return with_peers.select(
        "product_ndc", log((positives + 1) / (trials + 5)).alias(f"{peer_column}_rate")
    )
