"""Mix sources to target weights with weighted fair queueing, using only built-in DataFrame functions.

Each source is a queue of its documents, reshuffled for every epoch. A document's virtual finish time is the
queue's cumulative word count, including that document, divided by the source's target. All queues are sorted together
by finish time and truncated at the budget, so any contiguous range approximately matches the target proportions.

Planning uses only ids and sizes. Document text is not shuffled until ``apply_mix``.
"""

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    floor,
    from_json,
    get,
    isnull,
    least,
    lit,
    regexp_count,
    sequence,
    shiftright,
    struct,
    when,
    xxhash64,
)

from rxgap.llm.documents import doc_id, text_hash, row_struct, text_or_empty
from rxgap.llm.words import WORD_PATTERN
from rxgap.operators.joins import lookup_join, salted_lookup_join
from rxgap.operators.numbering import add_row_numbers
from rxgap.operators.slices import SLICE_COLUMN, find_ranges, with_slice
from rxgap.session import get_shuffle_partitions
from rxgap.sources.scratch import materialize

_DOCUMENT_KEYS = ["source", "doc_id", "text_hash"]


@dataclass(frozen=True)
class MixPlan:
    """A planned mix of at most ``budget`` words.

    ``documents`` holds each document's ``size``, ``source_size`` and ``target``. ``schedule`` has a row for each
    time a document is sampled, with its ``epoch`` and its ``position`` (word offset in the mix).
    """

    documents: DataFrame
    schedule: DataFrame
    budget: float


def assign_cyclic_weights(docs: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Return ``source`` and ``weight``, assigning ``weight_cycle`` round-robin in code point order, nulls last."""
    sources = materialize(
        docs.select(
            isnull("source").alias("missing"), col("source").cast("string")
        ).distinct()
    )
    weight_idx = (col("number") - 1) % len(weight_cycle)
    weight = get(
        array(*(lit(float(weight)) for weight in weight_cycle)), weight_idx.cast("int")
    )
    return add_row_numbers(sources, ["missing", "source"], "number").select(
        "source", weight.alias("weight")
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget_share: float = 1.0,
    max_epochs: int = 1,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``budget_share`` times the word count of ``docs``, using ``weights`` (``source``, ``weight``).

    A document is sampled at most ``max_epochs`` times; a source's shortfall is redistributed to the other sources by
    weight. Each source ends within one document of its target. The plan is deterministic given ``seed`` and the rows.

    Null is treated as a regular source. Sources without a positive weight and documents without words (including
    null text) are never sampled. Ids may be null or duplicated; rows with the same id, source and text are each
    counted and are sampled together. Other columns are ignored, and empty input produces an empty mix.
    """
    if budget_share < 0 or max_epochs < 1:
        raise ValueError(
            "budget_share must not be negative, and max_epochs must be at least 1"
        )
    word_count = (
        regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("bigint").alias("size")
    )
    doc_sizes = docs.select(
        col("source").cast("string"), doc_id(), text_hash(), word_count
    )
    doc_sizes = materialize(
        doc_sizes.groupBy(*_DOCUMENT_KEYS, "size").agg(count("*").alias("rows"))
    )
    sources, budget = _compute_source_targets(
        doc_sizes, weights, budget_share, max_epochs
    )
    documents = salted_lookup_join(
        doc_sizes, sources, "source", match_nulls=True, row_id="doc_id"
    )
    queues = materialize(_compute_finish_times(documents, max_epochs, seed))
    schedule = _with_positions(queues, ["finish", "ticket", *_DOCUMENT_KEYS, "epoch"])
    schedule = schedule.filter(col("position") + col("words") <= budget)
    return MixPlan(
        documents, schedule.select(*_DOCUMENT_KEYS, "epoch", "position"), budget
    )


def build_mix_report(mix: MixPlan) -> DataFrame:
    """Return ``doc_id``, ``size``, ``source_size``, ``target``, ``taken`` (words sampled) and ``source`` per input row."""
    with_counts = lookup_join(
        mix.documents,
        mix.schedule.groupBy(*_DOCUMENT_KEYS).count(),
        _DOCUMENT_KEYS,
        match_nulls=True,
    )
    sampled_words = (coalesce("count", lit(0)) * col("size")).alias("taken")
    exploded = with_counts.withColumn("rows", explode(sequence(lit(1), "rows")))
    return exploded.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source"
    )


def apply_mix(docs: DataFrame, mix: MixPlan) -> DataFrame:
    """Return the rows of ``docs`` with all columns, repeated and ordered according to the mix schedule."""
    keyed_docs = docs.select(
        col("source").cast("string"), doc_id(), text_hash(), row_struct()
    )
    sampled_docs = lookup_join(
        keyed_docs, mix.schedule, _DOCUMENT_KEYS, "inner", match_nulls=True
    )
    # Positions are evenly distributed over the budget, so partition bounds are known without sampling the texts.
    num_partitions = get_shuffle_partitions(docs.sparkSession)
    partition_id = floor(col("position") / (mix.budget // num_partitions + 1)).cast(
        "int"
    )
    return (
        sampled_docs.repartitionById(num_partitions, partition_id)
        .sortWithinPartitions("position")
        .select("row.*")
    )


def _compute_source_targets(
    doc_sizes: DataFrame, weights: DataFrame, budget_share: float, max_epochs: int
) -> tuple[DataFrame, float]:
    """Return each source's ``source_size`` and ``target``, along with the total word budget."""
    source_sizes = doc_sizes.groupBy("source").agg(
        F.sum(col("size") * col("rows")).alias("source_size")
    )
    weights = (
        weights.filter(col("weight") > 0)
        .groupBy("source")
        .agg(F.max("weight").cast("double").alias("weight"))
    )
    sources = materialize(
        lookup_join(source_sizes, weights, "source", match_nulls=True).fillna(
            0.0, "weight"
        )
    )
    capacity = (col("source_size") * max_epochs).cast("double")
    # Water-filling: redistribute the shortfall of exhausted sources until no further source is exhausted.
    words_per_weight = 0.0
    while True:
        is_exhausted = (col("weight") > 0) & (
            capacity <= col("weight") * words_per_weight
        )
        total_words, exhausted_words, remaining_weight = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_exhausted, capacity)),
            F.sum(when(~is_exhausted, col("weight"))),
        ).first()
        budget = budget_share * (total_words or 0)
        next_estimate = (
            (budget - (exhausted_words or 0)) / remaining_weight
            if remaining_weight
            else words_per_weight
        )
        if next_estimate <= words_per_weight or math.isclose(
            next_estimate, words_per_weight, rel_tol=1e-14
        ):
            break
        words_per_weight = next_estimate
    return (
        sources.select(
            "source",
            "source_size",
            least(capacity, col("weight") * words_per_weight).alias("target"),
        ),
        budget,
    )


def _compute_finish_times(
    documents: DataFrame, max_epochs: int, seed: int
) -> DataFrame:
    """Return the queue entries that start before their source's target, with ``words`` and ``finish`` time.

    Each queue is ordered by a random sort key (``ticket``) whose leading bits define evenly sized buckets. This spreads
    a large source's running total over many tasks, and the per-source window sees only one subtotal per bucket.
    """
    bucket_bits = (4 * get_shuffle_partitions(documents.sparkSession)).bit_length()
    entries = (
        documents.filter(col("size") > 0)
        .withColumn("epoch", explode(sequence(lit(0), lit(max_epochs - 1))))
        .filter(col("epoch") * col("source_size") < col("target"))
        .withColumns(
            {
                "words": col("size") * col("rows"),
                "ticket": xxhash64(lit(seed), "epoch", *_DOCUMENT_KEYS),
            }
        )
        .withColumn(
            "stretch",
            struct(
                "source", "epoch", shiftright("ticket", 64 - bucket_bits).alias("part")
            ),
        )
    )
    source_window = Window.partitionBy("stretch.source").orderBy("stretch")
    bucket_window = Window.partitionBy("stretch").orderBy(
        "ticket", "doc_id", "text_hash"
    )
    totals = entries.groupBy("stretch").agg(F.sum("words").alias("total"))
    offsets = totals.select(
        "stretch", (F.sum("total").over(source_window) - col("total")).alias("offset")
    )
    return (
        entries.join(offsets, "stretch")
        .withColumn("served", col("offset") + F.sum("words").over(bucket_window))
        .filter(col("served") - col("words") < col("target"))
        .select(
            *_DOCUMENT_KEYS,
            "epoch",
            "ticket",
            "words",
            (col("served") / col("target")).alias("finish")
        )
    )


def _with_positions(entries: DataFrame, sort_cols: Sequence[str]) -> DataFrame:
    """Range-partition the entries and add ``position``, offsetting each partition by the words in all earlier ones."""
    ranges = find_ranges(
        entries,
        sort_cols,
        get_shuffle_partitions(entries.sparkSession),
        F.sum("words").alias("words"),
    )
    offsets = list(accumulate((r.words for r in ranges[:-1]), initial=0))
    partition_offset = get(
        from_json(lit(json.dumps(offsets)), "array<bigint>"), SLICE_COLUMN
    )
    local_offset = F.sum("words").over(
        Window.partitionBy(SLICE_COLUMN).orderBy(*sort_cols)
    ) - col("words")
    partitioned = with_slice(
        entries, sort_cols, [r.start for r in ranges[1:]]
    ).repartitionById(len(offsets), SLICE_COLUMN)
    return partitioned.withColumn("position", partition_offset + local_offset)
