"""Predict a drug's therapeutic category from its name.

Generic names contain stems, usually suffixes, that identify the drug class. The model is a decision list
(Yarowsky, 1994): each word and suffix maps to its most frequent category, and the most reliable feature in a
name determines the prediction. The model is stored as a DataFrame, so neither the vocabulary nor the set of
categories has to fit on one machine.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    col,
    concat,
    explode,
    flatten,
    isnotnull,
    lit,
    lower,
    right,
    struct,
    transform,
)

from rxgap.functions.text import first_item, words
from rxgap.operators.joins import lookup_join, salted_lookup_join

SUFFIX_LENGTHS = (3, 4, 5, 6)

# Pseudocount of negative examples per feature, which prevents overconfidence in rare features.
SMOOTHING = 2


def extract_labelled_names(enriched: DataFrame) -> DataFrame:
    """Return notices that have a generic name, adding a lowercase ``name`` and a nullable ``known_category``."""
    return enriched.filter(isnotnull("shortage_generic_name")).withColumns(
        {
            "name": lower("shortage_generic_name"),
            "known_category": first_item("therapeutic_category"),
        }
    )


def train(examples: DataFrame) -> DataFrame:
    """Learn a ``category`` and ``reliability`` per feature (``clue``) from ``extract_labelled_names`` output."""
    feature_counts = (
        examples.filter(isnotnull("known_category"))
        .groupBy("name", col("known_category").alias("category"))
        .count()
        .select(
            explode(_extract_name_features("name")).alias("clue"), "category", "count"
        )
        .groupBy("clue", "category")
        .agg(F.sum("count").alias("votes"))
    )
    top_class = F.max(struct("votes", "category"))
    return feature_counts.groupBy("clue").agg(
        top_class["category"].alias("category"),
        (top_class["votes"] / (F.sum("votes") + SMOOTHING)).alias("reliability"),
    )


def predict(rules: DataFrame, notices: DataFrame) -> DataFrame:
    """Add ``predicted_category`` to ``extract_labelled_names`` output. It is null only if there are no rules."""
    features = (
        notices.select("name")
        .distinct()
        .withColumn("clue", explode(_extract_name_features("name")))
    )
    best = F.max(struct("reliability", "category"))["category"]
    predictions = (
        lookup_join(features, rules, "clue", "inner")
        .groupBy("name")
        .agg(best.alias("predicted_category"))
    )
    return salted_lookup_join(notices, predictions, "name", row_id="shortage_id")


def _extract_name_features(column: str) -> Column:
    """Extract a name's words and suffixes, plus an empty-string feature shared by all names as a fallback."""
    word_features = transform(
        words(column),
        lambda word: array(
            word, *(concat(lit("-"), right(word, lit(size))) for size in SUFFIX_LENGTHS)
        ),
    )
    return array_union(flatten(word_features), array(lit("")))
