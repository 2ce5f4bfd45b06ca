"""Predict shortage duration with a model trained on resolved shortages.

Durations are skewed and their drivers are multiplicative, so a ridge regression is fitted to log duration.
Converted back to days, the prediction estimates the median, which minimizes absolute error. Features come from
the product, package and category, never from a notice's dates or ID.
"""

import math
from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, expm1, greatest, least, lit, log1p

from rxgap.functions.classify import PACKAGE_TYPES, classify_brand, is_resolved
from rxgap.functions.dates import reporting_day
from rxgap.functions.text import first_item, fold
from rxgap.sources.scratch import materialize_counting

# Small enough for the normal equation solver, which needs only one pass over the data.
HASHED_FEATURES = 512

# Upper bound on predictions, from the longest span between two dates with four-digit years.
_MAX_LOG_DAYS = math.log1p((date.max - date.min).days)


def get_resolved_durations(enriched: DataFrame) -> DataFrame:
    """Return resolved notices with a non-negative duration, added as ``actual_days``."""
    days = datediff("update_date_dt", "initial_posting_date_dt")
    return (
        enriched.filter(is_resolved())
        .withColumn("actual_days", days)
        .filter(col("actual_days") >= 0)
    )


def ended_before(cutoff: date) -> Column:
    """Return whether a resolved notice ended before ``cutoff`` and is therefore eligible for training."""
    return col("update_date_dt") < reporting_day(cutoff)


def train(durations: DataFrame) -> PipelineModel | None:
    """Train the model on ``get_resolved_durations`` output, or return None if it is empty."""
    features = _feature_columns()
    examples, count = materialize_counting(
        durations.select(
            *(expr.alias(name) for name, expr in features.items()),
            log1p("actual_days").alias("label"),
        )
    )
    if not count:
        return None
    stages = [
        FeatureHasher(
            inputCols=list(features), outputCol="features", numFeatures=HASHED_FEATURES
        ),
        LinearRegression(solver="normal", regParam=0.01),
    ]
    return Pipeline(stages=stages).fit(examples)


def predict(model: PipelineModel | None, enriched: DataFrame) -> DataFrame:
    """Add ``predicted_days`` to enriched notices of any status, defaulting to 0 if ``model`` is None."""
    if model is None:
        return enriched.withColumn("predicted_days", lit(0.0))
    log_days = least(greatest("prediction", lit(0.0)), lit(_MAX_LOG_DAYS))
    scored = model.transform(enriched.withColumns(_feature_columns()))
    return scored.select(
        *enriched.columns, F.round(expm1(log_days), 1).alias("predicted_days")
    )


def _feature_columns() -> dict[str, Column]:
    text_columns = ("ndc_dosage_form", "route", "product_type", "marketing_category")
    return {
        **{f"trait_{name}": fold(name) for name in text_columns},
        "trait_drug_type": classify_brand(),
        "trait_package_type": PACKAGE_TYPES.classify("package_description"),
        "trait_category": first_item("therapeutic_category"),
    }
