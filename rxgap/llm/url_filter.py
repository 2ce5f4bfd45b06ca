"""URL filtering with allow/block rules and a fallback classifier, using only built-in DataFrame functions.

The classifier is a logistic regression on hashed character n-grams of the host and path. Its weights are embedded
in the query plan as one fixed-size literal, so scoring is a projection with no join or shuffle.
"""

import json
import math
import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    avg,
    coalesce,
    col,
    concat,
    exp,
    explode,
    from_json,
    get,
    greatest,
    lit,
    pmod,
    regexp_extract,
    regexp_extract_all,
    sqrt,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from rxgap.sources.scratch import materialize_counting, scratch_scope

ALLOW, BLOCK = "allow", "block"
NGRAM_SIZES = (3, 4, 5)

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_EXAMPLES_PER_TASK = 20_000


class Rule(NamedTuple):
    """A rule that applies ``verdict`` to ``host`` and its subdomains, for paths with the prefix ``path``."""

    verdict: str
    host: str
    path: str = ""


@dataclass(frozen=True)
class UrlModel:
    """Logistic regression with one weight per n-gram hash bucket and a bias. Higher scores favor blocking."""

    weights: Sequence[float]
    bias: float

    def block_probability(self, features: Column) -> Column:
        """Return the block probability for an array of n feature indices, dividing their weight sum by sqrt(n)."""

        def sum_weights(weights: Column) -> Column:
            return aggregate(
                features, lit(0.0), lambda acc, index: acc + get(weights, index)
            )

        # Bind the weights outside the aggregate loop: Spark evaluates small local relations before constant folding.
        total = transform(
            from_json(lit(json.dumps([self.weights])), "array<array<double>>"),
            sum_weights,
        )[0]
        return 1 / (1 + exp(-(self.bias + total / _feature_norm(features))))


def with_host_and_path(urls: DataFrame) -> DataFrame:
    """Add ``host`` and ``path`` columns parsed from ``url``; both are empty if it is null or has no ``://``.

    The host extends from the first ``://`` to the next ``/``, ``?``, ``#`` or end of string, with ASCII letters
    lowercased. The path extends from there to the next ``?``, ``#`` or end of string.
    """
    url = coalesce(col("url").cast("string"), lit(""))
    host = translate(
        regexp_extract(url, _HOST_AND_PATH, 1),
        string.ascii_uppercase,
        string.ascii_lowercase,
    )
    return urls.withColumns(
        {"host": host, "path": regexp_extract(url, _HOST_AND_PATH, 2)}
    )


def match_longest_rule(rules: Sequence[Rule]) -> Column:
    """Return the ``name`` and ``verdict`` of the longest rule matching ``host`` and ``path``, or null.

    Ties are broken by longer host, then by block over allow.
    """
    if any(rule.verdict not in (ALLOW, BLOCK) for rule in rules):
        raise ValueError(f"a rule's verdict is {ALLOW!r} or {BLOCK!r}")
    case_expr = when(
        lit(False), lit(None).cast("struct<name: string, verdict: string>")
    )
    for rule in sorted(
        rules,
        key=lambda rule: (len(rule.host + rule.path), len(rule.host), rule),
        reverse=True,
    ):
        host_matches = (col("host") == rule.host) | col("host").endswith(
            f".{rule.host}"
        )
        rule_struct = struct(
            lit(rule.host + rule.path).alias("name"), lit(rule.verdict).alias("verdict")
        )
        case_expr = case_expr.when(
            host_matches & col("path").startswith(rule.path), rule_struct
        )
    return case_expr


def train_url_model(
    labelled: DataFrame,
    max_examples: int = 2_000,
    num_features: int = 1 << 14,
    steps: int = 16,
    lr: float = 0.3,
) -> UrlModel:
    """Train a model on ``url`` and the boolean label ``blocked``, using full-batch gradient descent with AdaGrad.

    At most ``max_examples`` distinct URLs are sampled by hash. Null labels are ignored and conflicting labels are
    averaged. With no training examples, every URL scores 0.5. Each step runs one aggregation and collects only the
    gradient to the driver: at most ``num_features`` values, plus one for the bias.
    """
    labels = (
        labelled.groupBy("url")
        .agg(avg(col("blocked").cast("int")).alias("label"))
        .dropna(subset="label")
    )
    df = with_host_and_path(labels.orderBy(xxhash64("url"), "url").limit(max_examples))
    # The bias is the last parameter. A small initial accumulator value damps updates for rare n-grams.
    parameters = [0.0] * (num_features + 1)
    squared_grad_sums = [1e-5] * (num_features + 1)
    with scratch_scope(labelled.sparkSession):
        examples, count = materialize_counting(
            df.select(_hash_ngram_features(num_features).alias("features"), "label")
        )
        examples = examples.coalesce(count // _EXAMPLES_PER_TASK + 1)
        for _ in range(steps if count else 0):
            for index, grad_sum in _compute_gradient(
                examples, UrlModel(parameters[:-1], parameters[-1])
            ).collect():
                squared_grad_sums[index] += (grad_sum / count) ** 2
                parameters[index] -= (
                    lr * grad_sum / count / math.sqrt(squared_grad_sums[index])
                )
    return UrlModel(parameters[:-1], parameters[-1])


def classify_urls(
    urls: DataFrame, rules: Sequence[Rule], model: UrlModel, threshold: float = 0.5
) -> DataFrame:
    """Add or replace the ``host``, ``path``, ``rule``, ``verdict`` and ``block_score`` columns.

    The longest matching rule sets the verdict. If none matches, ``rule`` is null and the URL is blocked when its
    score exceeds ``threshold``. A null or malformed URL is scored as an empty host and path. Rows are classified
    independently, including duplicates.
    """
    # Store the features in an intermediate column so they are computed only once.
    parsed = with_host_and_path(urls).withColumn(
        "block_score", _hash_ngram_features(len(model.weights))
    )
    score = model.block_probability(col("block_score"))
    scored = parsed.withColumns(
        {"rule": match_longest_rule(rules), "block_score": score}
    )
    model_verdict = when(col("block_score") > threshold, BLOCK).otherwise(ALLOW)
    return scored.withColumns(
        {"rule": col("rule.name"), "verdict": coalesce("rule.verdict", model_verdict)}
    )


def _hash_ngram_features(num_features: int) -> Column:
    """Hash each n-gram of ``host`` and ``path`` to a feature index, after adding start and end markers to both."""

    def ngram_indices(column: str, size: int) -> Column:
        ngrams = regexp_extract_all(
            concat(lit("^"), column, lit("$")), lit(f"(?s)(?=(.{{{size}}}))."), 1
        )
        return transform(
            ngrams, lambda ngram: pmod(F.hash(lit(column), ngram), lit(num_features))
        )

    return concat(
        *(
            ngram_indices(column, size)
            for column in ("host", "path")
            for size in NGRAM_SIZES
        )
    )


def _feature_norm(features: Column) -> Column:
    return sqrt(greatest(F.size(features), lit(1)))


def _compute_gradient(examples: DataFrame, model: UrlModel) -> DataFrame:
    """Sum the log loss gradient per feature index. The bias uses the index after the last weight."""
    features = col("features")
    bias_index = len(model.weights)
    error = model.block_probability(features) - col("label")
    errors = examples.withColumns({"error": error, "scale": _feature_norm(features)})
    terms = errors.select(
        "error", "scale", explode(array_append(features, bias_index)).alias("slot")
    )
    feature_value = when(col("slot") == bias_index, 1).otherwise(1 / col("scale"))
    return terms.groupBy("slot").agg(F.sum(col("error") * feature_value))
