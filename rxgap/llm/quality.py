"""Text quality classifier: logistic regression on hashed word n-grams, trained with FTRL.

The optimiser is FTRL-Proximal (McMahan et al., "Ad Click Prediction: a View from the Trenches", 2013). Each task
trains on its own shard of the examples, and the per-shard weights are averaged. Scoring is a sparse dot product
with a fixed-size weight vector, so it needs no shuffle.

N-grams are extracted from both words and word shapes. A shape encodes the classes of a word's first and last
characters, and whether it repeats the previous word. Shape features help the model generalise to unseen words.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    broadcast,
    col,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from rxgap.llm.arrays import (
    byte_lengths,
    byte_view,
    get_parent_indices,
    find_run_offsets,
    mix64,
    slices_by_size,
)
from rxgap.llm.batches import limit_arrow_batch_size
from rxgap.llm.documents import doc_id, text_or_empty
from rxgap.llm.words import WordSpans, find_words, hash_ngrams, hash_words
from rxgap.sources.scratch import materialize, scratch_scope

# Bytes of text per training shard and per feature extraction block.
SHARD_BYTES = 8 << 20
_BLOCK_BYTES = 256 << 10


@dataclass(frozen=True)
class TrainingSettings:
    """Training hyperparameters. At most ``max_examples`` labelled ids are used, sampled by hash."""

    max_examples: int = 20_000
    slot_bits: int = 20
    max_ngram: int = 2
    epochs: int = 5
    alpha: float = 1.0
    beta: float = 0.1
    l1: float = 0.01
    l2: float = 0.01


@dataclass(frozen=True)
class QualityModel:
    """A trained model: one weight per hash slot (slot 0 is the bias) and the maximum n-gram length."""

    weights: np.ndarray
    max_ngram: int


class _Features(NamedTuple):
    """A sparse feature matrix in CSR layout, with one row per text."""

    slots: np.ndarray
    values: np.ndarray
    bounds: np.ndarray


def train_quality_model(
    docs: DataFrame, labels: DataFrame, settings: TrainingSettings = TrainingSettings()
) -> QualityModel:
    """Train a model on the texts in ``docs``, using ``labels`` with columns ``doc_id`` and ``quality`` (0 or 1).

    Null labels, null ids and labels without a matching document are skipped. Conflicting labels for an id are
    averaged, and duplicate rows count once. With no training examples, every text scores 0.5.
    """
    labels = labels.select(doc_id(), col("quality").cast("double")).dropna()
    doc_labels = labels.groupBy("doc_id").agg(avg("quality").alias("label"))
    doc_labels = doc_labels.join(
        docs.select(doc_id()).distinct(), "doc_id", "left_semi"
    )
    sampled_labels = broadcast(
        doc_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(settings.max_examples)
    )
    examples = docs.select(doc_id(), text_or_empty()).join(sampled_labels, "doc_id")
    weights = np.zeros(1 << settings.slot_bits, np.float32)
    with scratch_scope(docs.sparkSession):
        examples = materialize(
            examples.select(
                xxhash64("doc_id", "text").alias("turn"), "text", "label"
            ).distinct()
        )
        n_shards = (
            examples.agg(F.sum(octet_length("text"))).first()[0] or 0
        ) // SHARD_BYTES + 1
        shard_weights = examples.groupBy(pmod("turn", lit(n_shards))).applyInArrow(
            lambda shard: _fit_shard(shard, settings),
            "slot int, weight double, examples bigint",
        )
        slot_totals = (
            shard_weights.groupBy("slot")
            .agg(F.sum(col("weight") * col("examples")), F.sum("examples"))
            .toArrow()
        )
    slots, weighted_sums, example_counts = map(np.asarray, slot_totals.columns)
    weights[slots] = weighted_sums / example_counts.max(initial=1)
    return QualityModel(weights, settings.max_ngram)


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Return each row's ``doc_id``, ``score`` and ``predicted`` (1 if the score is at least ``threshold``).

    The score depends only on the full text. A null or empty text is scored using only the bias.
    """
    scored = docs.select(
        doc_id(), _build_score_column(docs.sparkSession, model).alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def filter_quality_documents(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep the rows that ``score_quality`` classifies as high quality, preserving all columns."""
    return docs.filter(_build_score_column(docs.sparkSession, model) >= threshold)


def _build_score_column(spark: SparkSession, model: QualityModel) -> Column:
    broadcast_weights = spark.sparkContext.broadcast(model.weights)
    max_ngram = model.max_ngram

    @arrow_udf("double")
    def quality_score(texts: pa.Array) -> pa.Array:
        weights = broadcast_weights.value
        margins = [
            np.add.reduceat(
                weights[block.slots] * block.values, block.bounds[:-1], dtype=np.float64
            )
            for block in _iter_feature_blocks(
                texts, len(weights).bit_length() - 1, max_ngram
            )
        ]
        return pa.array(_sigmoid(np.concatenate([np.empty(0), *margins])))

    limit_arrow_batch_size(spark)
    return quality_score(text_or_empty())


def _fit_shard(shard: pa.Table, settings: TrainingSettings) -> pa.Table:
    """Train on one shard with per-example FTRL updates, and return the bias and the non-zero weights."""
    shard = shard.sort_by("turn")
    feature_rows = [
        (block.slots[start:stop], block.values[start:stop])
        for block in _iter_feature_blocks(
            shard["text"], settings.slot_bits, settings.max_ngram
        )
        for start, stop in zip(block.bounds, block.bounds[1:])
    ]
    linear_accum, squared_accum = np.zeros((2, 1 << settings.slot_bits))

    def compute_weights(linear: np.ndarray, squared: np.ndarray) -> np.ndarray:
        thresholded = np.sign(linear) * np.maximum(np.abs(linear) - settings.l1, 0)
        return -thresholded / (
            (settings.beta + np.sqrt(squared)) / settings.alpha + settings.l2
        )

    for _ in range(settings.epochs):
        for (slots, values), label in zip(feature_rows, shard["label"].to_pylist()):
            linear, squared = linear_accum[slots], squared_accum[slots]
            weights = compute_weights(linear, squared)
            gradient = (_sigmoid((weights * values).sum()) - label) * values
            squared_accum[slots] = new_squared = squared + gradient**2
            linear_accum[slots] = (
                linear
                + gradient
                - (np.sqrt(new_squared) - np.sqrt(squared)) / settings.alpha * weights
            )
    weights = compute_weights(linear_accum, squared_accum)
    active_slots = np.append(0, 1 + np.flatnonzero(weights[1:])).astype(np.int32)
    return pa.table(
        {
            "slot": active_slots,
            "weight": weights[active_slots],
            "examples": np.full(len(active_slots), len(feature_rows)),
        }
    )


def _iter_feature_blocks(
    texts: pa.Array | pa.ChunkedArray, slot_bits: int, max_ngram: int
) -> Iterator[_Features]:
    """Yield hashed n-gram features for one block of texts at a time.

    A slot's value is the square root of its relative n-gram frequency, so short and long texts have the same norm.
    """
    for block_slice in slices_by_size(byte_lengths(texts), _BLOCK_BYTES):
        data, offsets = byte_view(texts[block_slice])
        words = find_words(data, offsets)
        word_hashes = hash_words(data, words)
        flat_indices = [np.arange(len(offsets) - 1) << slot_bits]
        for tokens in (word_hashes, _hash_word_shapes(data, words, word_hashes)):
            for ngram_size in range(1, max_ngram + 1):
                ngrams, ngram_offsets = hash_ngrams(tokens, words.bounds, ngram_size)
                flat_indices.append(
                    get_parent_indices(ngram_offsets) << slot_bits
                    | np.maximum(ngrams >> (64 - slot_bits), 1).view(np.int64)
                )
        flat_indices = np.sort(np.concatenate(flat_indices))
        run_offsets = find_run_offsets(flat_indices)
        slots = (flat_indices[run_offsets[:-1]] & ((1 << slot_bits) - 1)).astype(
            np.int32
        )
        row_offsets = np.append(np.flatnonzero(slots == 0), len(slots))
        values = np.sqrt(
            np.diff(run_offsets)
            / np.repeat(np.diff(run_offsets[row_offsets]), np.diff(row_offsets)),
            dtype=np.float32,
        )
        values[row_offsets[:-1]] = 1
        yield _Features(slots, values, row_offsets)


def _hash_word_shapes(
    data: np.ndarray, words: WordSpans, word_hashes: np.ndarray
) -> np.ndarray:
    char_classes = np.arange(256, dtype=np.uint64)
    for first, last in ("az", "AZ", "09"):
        char_classes[ord(first) : ord(last) + 1] = ord(first)
    char_classes[0x80:] = ord("a")
    is_repeat = np.zeros(len(word_hashes) + 1, np.uint64)
    is_repeat[1:-1] = word_hashes[1:] == word_hashes[:-1]
    is_repeat[words.bounds] = 0
    return mix64(
        is_repeat[:-1] << 16
        | char_classes[data[words.starts]] << 8
        | char_classes[data[words.ends - 1]]
    )


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margin / 2)
