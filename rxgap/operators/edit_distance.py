"""An exact edit-distance join that avoids all-pairs comparison within large blocks.

If two strings are at most two edits apart and one is split into three segments, at least one segment appears
unchanged in the other string at nearly the same position (Li et al., "Pass-Join", 2011). Strings that share
such a segment form a block. Many names share a suffix such as "Pharmaceuticals, Inc.", so blocks can be huge.
However, the remainders after removing the shared segment are still at most two edits apart, so an oversized
block is split again on those remainders. Before that, the common prefix and suffix of its targets are stripped
in one step, since stripping the same number of characters from two strings never increases their distance.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    col,
    concat,
    count,
    count_if,
    explode,
    floor,
    greatest,
    inline,
    least,
    levenshtein,
    lit,
    reverse,
    sequence,
    struct,
    substr,
    when,
    xxhash64,
)

from rxgap.operators.joins import lookup_join
from rxgap.operators.reshape import union_all
from rxgap.sources.scratch import materialize_counting

MAX_EDITS = 2
_PARTS = MAX_EDITS + 1


def find_fuzzy_matches(
    probes: DataFrame, targets: DataFrame, block_limit: int = 64
) -> DataFrame:
    """Return all ``probe`` and ``target`` pairs at most two edits apart, with their ``distance``.

    Each input has one column of distinct strings. A block is compared pairwise once either side has at most
    ``block_limit`` strings, which keeps the number of comparisons linear in the block size. The limit affects
    only performance, never the result.
    """
    rows = _block_by_length(probes, targets)
    candidates, oversized_count = [], 1
    while oversized_count:
        rows, oversized_count = materialize_counting(
            _flag_oversized_blocks(_split_blocks(rows), block_limit), col("crowded")
        )
        candidates.append(_pairs(rows.filter(~col("crowded"))))
        rows = rows.filter("crowded")
    pairs = union_all(candidates).distinct()
    for role, texts in {"probe": probes, "target": targets}.items():
        pairs = lookup_join(
            pairs,
            texts.toDF(role).withColumn(f"{role}_id", xxhash64(role)),
            f"{role}_id",
            "inner",
        )
    distances = pairs.select(
        "probe", "target", levenshtein("probe", "target", MAX_EDITS).alias("distance")
    )
    return distances.filter(col("distance") >= 0)


def _block_by_length(probes: DataFrame, targets: DataFrame) -> DataFrame:
    """Build the initial blocks, one per target length, stored as the block's ``width``.

    A string's ``id`` is its hash. Hash collisions only add extra candidate pairs.
    """

    def explode_widths(texts: DataFrame, is_probe: bool) -> DataFrame:
        tolerance = MAX_EDITS if is_probe else 0
        widths = sequence(
            greatest(F.length("text") - tolerance, lit(0)), F.length("text") + tolerance
        )
        return texts.toDF("text").select(
            lit(is_probe).alias("is_probe"), "text", explode(widths).alias("width")
        )

    rows = explode_widths(probes, True).unionByName(explode_widths(targets, False))
    return rows.withColumns(
        {"id": xxhash64("text"), "block": xxhash64("width")}
    ).withColumnRenamed("text", "rest")


def _split_blocks(rows: DataFrame) -> DataFrame:
    """Assign each string to one sub-block per candidate segment, removing that segment from ``rest``."""
    length_diff = F.length("rest") - col("width")

    def build_segment(index: int, shift: Column) -> Column:
        start, end = (
            floor(col("width") * boundary / _PARTS).cast("int")
            for boundary in (index, index + 1)
        )
        return struct(
            lit(index).alias("part"),
            (start + shift).alias("start"),
            (end - start).alias("size"),
        )

    # The first segment is anchored to the start of the string and the last to its end. The middle segment
    # only matters when there is one edit on each side of it.
    middle_segments = (
        when(
            (col("is_probe") | lit(shift == 0)) & (F.abs(length_diff - shift) <= 1),
            build_segment(1, lit(shift)),
        )
        for shift in (-1, 0, 1)
    )
    segments = array_compact(
        array(build_segment(0, lit(0)), *middle_segments, build_segment(2, length_diff))
    )
    start, size = col("start"), col("size")
    return (
        rows.select("*", inline(segments))
        .filter((start >= 0) & (start + size <= F.length("rest")))
        .select(
            "is_probe",
            "id",
            (col("width") - size).alias("width"),
            concat(F.left("rest", start), substr("rest", start + size + 1)).alias(
                "rest"
            ),
            xxhash64("block", "part", substr("rest", start + 1, size)).alias("block"),
        )
    )


def _flag_oversized_blocks(rows: DataFrame, block_limit: int) -> DataFrame:
    """Drop blocks with no probes or no targets. Flag those to split again and strip their common prefix and suffix."""
    target_text = when(~col("is_probe"), col("rest"))
    smaller_side = least(count_if("is_probe"), count(target_text))
    is_oversized = smaller_side > block_limit
    blocks = rows.groupBy("block").agg(
        smaller_side.alias("smaller_side"),
        when(is_oversized, _common_prefix(target_text)).otherwise("").alias("head"),
        when(is_oversized, reverse(_common_prefix(reverse(target_text))))
        .otherwise("")
        .alias("tail"),
    )
    prefix_len = F.length("head")
    suffix_len = F.length("tail")
    affixes_match = _is_within_edit_distance(
        F.left("rest", prefix_len), col("head")
    ) & _is_within_edit_distance(F.right("rest", suffix_len), col("tail"))
    width = greatest(col("width") - prefix_len - suffix_len, lit(0))
    return (
        lookup_join(rows, blocks.filter(col("smaller_side") > 0), "block", "inner")
        .filter(affixes_match)
        .select(
            "is_probe",
            "id",
            "block",
            width.alias("width"),
            substr(
                "rest", prefix_len + 1, F.length("rest") - prefix_len - suffix_len
            ).alias("rest"),
            # Once the remainder is no longer than MAX_EDITS, splitting further does little to prune candidates.
            ((col("smaller_side") > block_limit) & (width > MAX_EDITS)).alias(
                "crowded"
            ),
        )
    )


def _is_within_edit_distance(left: Column, right: Column) -> Column:
    return levenshtein(left, right, MAX_EDITS) >= 0


def _common_prefix(texts: Column) -> Column:
    """Aggregate strings to their longest common prefix, found by binary search on the minimum and maximum."""
    first, last = F.min(texts), F.max(texts)

    def extend_prefix(length: Column, step: Column) -> Column:
        return when(
            F.left(first, length + step) == F.left(last, length + step), length + step
        ).otherwise(length)

    return F.left(
        first,
        aggregate(
            lit([1 << bit for bit in reversed(range(30))]), lit(0), extend_prefix
        ),
    )


def _pairs(rows: DataFrame) -> DataFrame:
    probes = rows.filter("is_probe").select("block", col("id").alias("probe_id"))
    targets = rows.filter(~col("is_probe")).select(
        "block", col("id").alias("target_id")
    )
    return lookup_join(probes, targets, "block", "inner").drop("block")
