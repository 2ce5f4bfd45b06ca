"""Jobs for model training, persistence and batch scoring.

Each training job fits on data before a cutoff date and returns predictions for the holdout set.
"""

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, lit

from rxgap.functions.classify import is_current
from rxgap.functions.dates import reporting_day
from rxgap.models import category, duration, product_risk
from rxgap.sources.warehouse import Warehouse

PRODUCT_RISK_MODEL = "product_risk_model"
DURATION_MODEL = "duration_model"
CATEGORY_RULES = "category_rules"


def train_product_risk(
    warehouse: Warehouse,
    notices: DataFrame,
    packages: DataFrame,
    products: DataFrame,
    cutoff: date,
) -> DataFrame:
    """Train and save the product risk model, and return each product's score at the cutoff with its actual outcome."""
    model = product_risk.train(notices, packages, products, cutoff)
    _save_model(warehouse, PRODUCT_RISK_MODEL, model)
    features = product_risk.build_product_features(notices, packages, products, cutoff)
    return product_risk.backtest(product_risk.score(model, features), cutoff)


def score_products(
    warehouse: Warehouse,
    notices: DataFrame,
    packages: DataFrame,
    products: DataFrame,
    as_of: date,
) -> DataFrame:
    """Score each product's risk of a notice in the year starting at ``as_of``, using the saved model."""
    features = product_risk.build_product_features(notices, packages, products, as_of)
    return product_risk.score(
        _load_model(warehouse, PRODUCT_RISK_MODEL), features
    ).select("product_ndc", "risk")


def train_duration(
    warehouse: Warehouse, enriched: DataFrame, cutoff: date
) -> DataFrame:
    """Train and save the duration model, and return predictions for shortages resolved since the cutoff."""
    resolved = duration.get_resolved_durations(enriched)
    model = duration.train(resolved.filter(duration.ended_before(cutoff)))
    _save_model(warehouse, DURATION_MODEL, model)
    holdout = resolved.filter(~duration.ended_before(cutoff))
    return duration.predict(model, holdout).select(
        "shortage_id", "actual_days", "predicted_days"
    )


def score_current_notices(warehouse: Warehouse, enriched: DataFrame) -> DataFrame:
    """Predict the total duration of each current shortage using the saved model."""
    predictions = duration.predict(
        _load_model(warehouse, DURATION_MODEL), enriched.filter(is_current())
    )
    return predictions.select("shortage_id", "predicted_days")


def train_category(
    warehouse: Warehouse, enriched: DataFrame, cutoff: date
) -> DataFrame:
    """Train and save the category rules, and return predictions for all notices outside the training set."""
    labelled_names = category.extract_labelled_names(enriched)
    is_before_cutoff = coalesce(
        col("initial_posting_date_dt") < reporting_day(cutoff), lit(False)
    )
    is_training_row = is_before_cutoff & isnotnull("known_category")
    with warehouse.release() as release:
        rules = release.replace(
            CATEGORY_RULES, category.train(labelled_names.filter(is_training_row))
        )
    predictions = category.predict(rules, labelled_names.filter(~is_training_row))
    return predictions.select("shortage_id", "known_category", "predicted_category")


def _save_model(warehouse: Warehouse, name: str, model: PipelineModel | None) -> None:
    """Save the model. If it is ``None`` (no training data), any previously saved model remains active."""
    if model is not None:
        with warehouse.release() as release:
            release.attachments[name] = release.new_folder(name)
            model.save(release.attachments[name])


def _load_model(warehouse: Warehouse, name: str) -> PipelineModel:
    attachments = warehouse.snapshot().attachments
    if name not in attachments:
        raise LookupError(f"no {name} has been trained in this warehouse")
    return PipelineModel.load(attachments[name])
