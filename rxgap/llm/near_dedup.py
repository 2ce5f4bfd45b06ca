"""Near-duplicate detection and removal with HyperMinHash and locality-sensitive hashing (LSH).

1. Sketch each text. Texts with identical shingle sets collapse into one *node*.
2. Split the registers into bands. Nodes that match on a band share a *bucket*.
3. Compare each bucket member with one *pivot*, first by estimated similarity and then on the full shingle sets.
   This takes one comparison per member and resolves nearly all of the connectivity.
4. If a bucket still spans several components, compare its members in *tiles* of bounded size, again by estimated
   and then exact similarity. A tile returns only the edges that merge components, never all pairs.
   Near duplicates share most of their buckets, so all buckets with the same pivot are tiled as one *pivot group*.
   Each sketch or text is then shuffled once per group instead of once per band.

Bucket sizes are not capped, so the result is the connected components of all verified pairs that share a band.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    equal_null,
    explode,
    greatest,
    isnull,
    least,
    length,
    lit,
    max_by,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    shiftleft,
    struct,
    substring,
    when,
    xxhash64,
)

from rxgap.llm.arrays import split_batches
from rxgap.llm.batches import limit_arrow_batch_size
from rxgap.llm.bloom import BloomFilter
from rxgap.llm.documents import doc_id, text_hash, row_struct, text_or_empty
from rxgap.llm.hyperminhash import BUCKET_BITS, BUCKETS
from rxgap.llm.similarity import BLOCK_BYTES, Similarity, to_sketch_matrix
from rxgap.operators.graph import connected_components
from rxgap.operators.joins import lookup_join, salted_lookup_join
from rxgap.sources.scratch import materialize, materialize_counting

# A tile is a pair of blocks from one pivot group. These are the approximate block sizes, in sketches or text bytes.
BLOCK_SKETCHES = 1_000
BLOCK_TEXT_BYTES = 4 << 20

_IDENTITY = ["doc_id", "text_hash"]


def find_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    ``component_id`` is the smallest id in the row's connected component, and ``kept`` is true when that is the row's
    own id. Text that is null or has no words never matches. Non-null ids take precedence over null, and rows with
    the same id are each evaluated on their own text. Other columns are ignored, and empty input gives empty output.
    """
    return _assign_components(docs, similarity).select(
        "doc_id", "n_shingles", "component_id", "kept"
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return the rows that ``find_near_duplicates`` marks as ``kept``, with all columns. Most are never shuffled."""
    duplicate_keys = materialize(
        _assign_components(docs, similarity)
        .filter(~col("kept"))
        .select(*_IDENTITY)
        .distinct()
    )
    keyed_docs = docs.select(doc_id(), text_hash(), row_struct())
    bloom_hits, bloom_misses = BloomFilter.of_keys(duplicate_keys, col("doc_id")).split(
        keyed_docs, col("doc_id")
    )
    return bloom_misses.union(
        lookup_join(
            bloom_hits, duplicate_keys, _IDENTITY, "left_anti", match_nulls=True
        )
    ).select("row.*")


def _assign_components(docs: DataFrame, similarity: Similarity) -> DataFrame:
    limit_arrow_batch_size(docs.sparkSession)
    sketches = materialize(_sketch_documents(docs, similarity))
    representative = F.min(
        struct(isnull("doc_id").alias("unnamed"), *_IDENTITY, "n_shingles", "registers")
    ).alias("first")
    nodes = sketches.filter(col("n_shingles") > 0).groupBy("digest").agg(representative)
    nodes = materialize(
        nodes.select(monotonically_increasing_id().alias("node"), "digest", "first.*")
    )

    members = _get_bucket_members(nodes, similarity)
    candidates = materialize(
        _with_texts(
            nodes.join(members.select("node").distinct(), "node", "left_semi"), docs
        )
    )
    components = connected_components(
        _find_pivot_edges(members, candidates, similarity)
    )
    if (
        remaining_edges := _find_remaining_edges(
            members, components, candidates, similarity
        )
    ) is not None:
        components = connected_components(remaining_edges.union(components))

    labelled_nodes = materialize(
        _with_component(nodes.select("node", "digest", "doc_id"), components)
    )
    component_ids = labelled_nodes.groupBy("component").agg(
        F.min("doc_id").alias("component_id")
    )
    labels = salted_lookup_join(
        labelled_nodes, component_ids, "component", row_id="node"
    ).select("digest", "component_id")
    result = salted_lookup_join(
        sketches.drop("registers"), labels, "digest", row_id="doc_id"
    )
    result = result.withColumn("component_id", coalesce("component_id", "doc_id"))
    return result.withColumn("kept", equal_null("doc_id", "component_id"))


def _sketch_documents(docs: DataFrame, similarity: Similarity) -> DataFrame:
    def sketch_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text", 4 * BLOCK_BYTES):
            yield pa.record_batch(
                {name: batch[name] for name in _IDENTITY}
                | similarity.describe(batch["text"])
            )

    schema = "doc_id bigint, text_hash bigint, n_shingles bigint, digest binary, registers binary"
    return docs.select(doc_id(), text_hash(), text_or_empty()).mapInArrow(
        sketch_texts, schema
    )


def _get_bucket_members(nodes: DataFrame, similarity: Similarity) -> DataFrame:
    """Return ``bucket``, ``node``, bucket ``size`` and ``pivot`` for every bucket with more than one node.

    The low bits of a bucket id encode its band. The pivot is the member with the largest total bucket size: in a
    cluster of near duplicates, that member is closest to the original and matches the most other members.
    """
    band_bytes = 2 * similarity.band_width
    bands = nodes.withColumn(
        "band", explode(sequence(lit(0), lit(BUCKETS // similarity.band_width - 1)))
    )
    band_hash = xxhash64(
        substring("registers", col("band") * band_bytes + 1, band_bytes)
    )
    node_buckets = bands.select(
        "node", (shiftleft(band_hash, BUCKET_BITS) + col("band")).alias("bucket")
    )
    bucket_sizes = materialize(
        node_buckets.groupBy("bucket")
        .agg(F.count("*").alias("size"))
        .filter(col("size") > 1)
    )
    bloom_hits, _ = BloomFilter.of_keys(bucket_sizes, col("bucket")).split(
        node_buckets, col("bucket")
    )
    members = salted_lookup_join(
        bloom_hits, bucket_sizes, "bucket", "inner", row_id="node"
    )
    members = materialize(
        members.withColumn("company", F.sum("size").over(Window.partitionBy("node")))
    )
    pivots = members.groupBy("bucket").agg(
        max_by("node", struct("company", "node")).alias("pivot")
    )
    return materialize(
        salted_lookup_join(members.drop("company"), pivots, "bucket", row_id="node")
    )


def _with_texts(nodes: DataFrame, docs: DataFrame) -> DataFrame:
    """Join each node to its text, using a Bloom filter to prune unrelated documents before the join."""
    nodes = materialize(nodes.select("node", "n_shingles", "registers", *_IDENTITY))
    texts = docs.select(doc_id(), text_hash(), text_or_empty())
    bloom_hits, _ = BloomFilter.of_keys(nodes, col("doc_id")).split(
        texts, col("doc_id")
    )
    join_key = struct(*_IDENTITY).alias("identity")
    unique_texts = bloom_hits.select(join_key, "text").dropDuplicates(["identity"])
    return (
        nodes.select("node", "n_shingles", "registers", join_key)
        .join(unique_texts, "identity")
        .drop("identity")
    )


def _with_component(rows: DataFrame, components: DataFrame) -> DataFrame:
    return rows.join(components, "node", "left").withColumn(
        "component", coalesce("component", "node")
    )


def _find_pivot_edges(
    members: DataFrame, candidates: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return verified member-to-pivot edges. Text is joined only for pairs that pass the sketch estimate."""

    @arrow_udf("boolean")
    def is_candidate_pair(
        left: pa.Array, left_sizes: pa.Array, right: pa.Array, right_sizes: pa.Array
    ) -> pa.Array:
        sizes = np.asarray(left_sizes), np.asarray(right_sizes)
        return pa.array(
            similarity.may_link(to_sketch_matrix(left), to_sketch_matrix(right), *sizes)
        )

    @arrow_udf("boolean")
    def is_near_duplicate(left: pa.Array, right: pa.Array) -> pa.Array:
        matches = map(
            similarity.links,
            similarity.shingle_sets(left),
            similarity.shingle_sets(right),
        )
        return pa.array(matches, pa.bool_())

    def join_pair_columns(pairs: DataFrame, columns: Sequence[str]) -> DataFrame:
        node_attrs = candidates.select("node", *columns)
        pivot_attrs = node_attrs.toDF(
            "pivot", *(f"pivot_{column}" for column in columns)
        )
        return salted_lookup_join(
            materialize(pairs), pivot_attrs, "pivot", "inner", row_id="node"
        ).join(node_attrs, "node")

    pairs = (
        members.filter(col("node") != col("pivot")).select("node", "pivot").distinct()
    )
    pairs = join_pair_columns(pairs, ["registers", "n_shingles"])
    pairs = pairs.filter(
        is_candidate_pair(
            "registers", "n_shingles", "pivot_registers", "pivot_n_shingles"
        )
    )
    pairs = join_pair_columns(pairs.select("node", "pivot"), ["text"]).filter(
        is_near_duplicate("text", "pivot_text")
    )
    return pairs.select(col("node").alias("source"), col("pivot").alias("target"))


def _find_remaining_edges(
    members: DataFrame,
    components: DataFrame,
    candidates: DataFrame,
    similarity: Similarity,
) -> DataFrame | None:
    """Return the cross-component edges missed by the pivot comparisons, or ``None`` if there are none."""
    members = materialize(_with_component(members.filter(col("size") > 2), components))
    is_pivot = col("node") == col("pivot")
    member_component = when(~is_pivot, col("component"))
    buckets = members.groupBy("bucket").agg(
        F.max(when(is_pivot, col("component"))).alias("main"),
        (F.min(member_component) < F.max(member_component)).alias("open"),
    )
    members = salted_lookup_join(
        members.filter(~is_pivot),
        buckets.filter("open"),
        "bucket",
        "inner",
        row_id="node",
    )
    is_unmatched = (col("component") != col("main")).alias("stray")
    bands = collect_list(pmod("bucket", lit(BUCKETS)).cast("smallint")).alias("bands")
    members, count = materialize_counting(
        members.groupBy("pivot", "node", "component", is_unmatched).agg(bands)
    )
    if not count:
        return None

    members = _prune_skewed_groups(members, candidates, similarity)
    tiles = _tiles(members, lit(1 / BLOCK_SKETCHES), candidates.drop("text"))
    sketch_matches = tiles.applyInArrow(
        lambda tile: similarity.hopeful_members(tile), "pivot bigint, node bigint"
    )
    sizes = candidates.select(
        "node", (octet_length("text") + length("registers")).alias("bytes")
    )
    members, count = materialize_counting(
        members.join(sketch_matches, ["pivot", "node"], "left_semi").join(sizes, "node")
    )
    if not count:
        return None

    tiles = _tiles(members, col("bytes") / BLOCK_TEXT_BYTES, candidates)
    edges = tiles.applyInArrow(
        lambda tile: similarity.joining_links(tile), "source bigint, target bigint"
    )
    edges, count = materialize_counting(edges)
    return edges if count else None


def _prune_skewed_groups(
    members: DataFrame, candidates: DataFrame, similarity: Similarity
) -> DataFrame:
    """Drop members of skewed pivot groups that provably cannot match another component.

    A group is skewed if over a block of its members lie outside the pivot's component, typically due to boilerplate.
    A match requires sharing the threshold fraction of shingles with other components, which a single count can check.
    """
    unmatched_counts = members.filter("stray").groupBy("pivot").count()
    skewed_pivots, count = materialize_counting(
        unmatched_counts.filter(col("count") > BLOCK_SKETCHES).select("pivot")
    )
    if not count:
        return members

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text", BLOCK_BYTES):
            shingle_sets = list(similarity.shingle_sets(batch["text"]))
            rows = batch.drop_columns("text").take(
                np.repeat(np.arange(len(shingle_sets)), [len(s) for s in shingle_sets])
            )
            yield rows.append_column(
                "shingle", pa.array(np.concatenate(shingle_sets).view(np.int64))
            )

    skewed_members = salted_lookup_join(
        members, skewed_pivots, "pivot", "left_semi", row_id="node"
    )
    texts = (
        skewed_members.select("node", "component")
        .distinct()
        .join(candidates.select("node", "text"), "node")
    )
    shingles = materialize(
        texts.mapInArrow(
            explode_shingles, "node bigint, component bigint, shingle bigint"
        )
    )
    shared_flags = shingles.groupBy("shingle").agg(
        (F.min("component") < F.max("component")).alias("shared")
    )
    flagged_shingles = salted_lookup_join(
        shingles.drop("component"),
        shared_flags.filter("shared"),
        "shingle",
        row_id="node",
    )
    meets_threshold = 100 * F.count("shared") >= similarity.percent * F.count("*")
    eligible_nodes = (
        flagged_shingles.groupBy("node")
        .agg(meets_threshold.alias("viable"))
        .filter("viable")
    )
    non_skewed_members = salted_lookup_join(
        members, skewed_pivots, "pivot", "left_anti", row_id="node"
    )
    return materialize(
        non_skewed_members.unionByName(
            skewed_members.join(eligible_nodes, "node", "left_semi")
        )
    )


def _tiles(
    members: DataFrame, block_fraction: Column, details: DataFrame
) -> GroupedData:
    """Join ``details`` and group into tiles, pairing each unmatched member once with every other member of its group.

    Unmatched members (``stray``: outside the pivot's component) fill a pivot group's first blocks and matched members
    the rest. Two matched blocks are never paired, so cost is linear for a large group with few unmatched members.
    """
    is_unmatched = col("stray")
    unmatched_blocks = col("stray_blocks")
    matched_blocks = col("main_blocks")
    block_counts = members.groupBy("pivot").agg(
        ceil(F.sum(when(is_unmatched, block_fraction).otherwise(0))).alias(
            "stray_blocks"
        ),
        ceil(F.sum(when(is_unmatched, 0).otherwise(block_fraction))).alias(
            "main_blocks"
        ),
    )
    node_hash = xxhash64("node")
    block = when(is_unmatched, pmod(node_hash, unmatched_blocks)).otherwise(
        unmatched_blocks + pmod(node_hash, matched_blocks)
    )
    blocks_to_compare = sequence(
        lit(0), unmatched_blocks + when(is_unmatched, matched_blocks).otherwise(0) - 1
    )
    with_blocks = (
        salted_lookup_join(members, block_counts, "pivot", row_id="node")
        .join(details, "node")
        .withColumn("block", block)
    )
    paired = with_blocks.withColumn("other", explode(blocks_to_compare))
    tiled = paired.withColumns(
        {"low": least("block", "other"), "high": greatest("block", "other")}
    )
    tile_keys = ["pivot", "low", "high"]
    return tiled.select(
        *tile_keys, "block", "component", "bands", *details.columns
    ).groupBy(*tile_keys)
