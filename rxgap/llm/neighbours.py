"""Approximate nearest neighbour search by Euclidean distance.

Vectors are hash-partitioned into shards of bounded size, each with its own proximity graph. Queries are replicated
in blocks to every shard, and the per-shard results are merged. Shard assignment is random, so dense clusters and
heavily duplicated vectors do not cause skew.

A vector is excluded from both indexing and querying if it is null, empty or all zeros, if it contains a null or
non-finite value, or if its id is null. Only vectors of the same dimension are compared.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_max,
    array_min,
    array_size,
    col,
    count,
    explode,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from rxgap.llm.arrays import (
    lengths_to_offsets,
    list_array,
    list_view,
    get_parent_indices,
    concat_ranges,
    find_run_offsets,
)
from rxgap.llm.proximity_graph import GraphSettings, ProximityGraph
from rxgap.sources.scratch import materialize

# Approximate per-shard limits on the number of vectors and their total number of elements.
SHARD_VECTORS = 50_000
SHARD_NUMBERS = 1 << 23
BLOCK_QUERIES = 20_000

_SMALL_SHARD_VECTORS = 10_000
_SMALL_SHARDS = 32

# Takes a shard, its points and all queries, and yields batches of candidate nodes, one row per query in query order.
_CandidateGenerator = Callable[[pa.Table, np.ndarray, np.ndarray], Iterator[np.ndarray]]


def build_index(
    vectors: DataFrame,
    settings: GraphSettings = GraphSettings(),
    shard_vectors: int = SHARD_VECTORS,
) -> DataFrame:
    """Build an index over ``vec_id`` and ``embedding``, as a DataFrame that can be saved and reloaded.

    The index has one row per distinct vector in each shard, with its ``vec_ids`` and ``edges``. Duplicate rows are
    indexed once, other columns are ignored, and empty input produces an empty index.
    """

    def build_shard(rows: pa.Table) -> pa.Table:
        points, nodes = np.unique(
            _to_embedding_matrix(rows), axis=0, return_inverse=True
        )
        node_vec_ids = np.unique(np.column_stack([nodes, rows["vec_id"]]), axis=0)
        graph = ProximityGraph.build(points, settings)
        edge_mask = graph.edges < graph.size
        return pa.table(
            {
                **{
                    name: pa.repeat(rows[name][0], graph.size)
                    for name in ("dimensions", "shard")
                },
                "node": np.arange(graph.size, dtype=np.int32),
                "is_entry": np.isin(np.arange(graph.size), graph.entries),
                "edges": list_array(
                    graph.edges[edge_mask].astype(np.int32),
                    lengths_to_offsets(edge_mask.sum(axis=1)),
                ),
                "vec_ids": list_array(
                    node_vec_ids[:, 1], find_run_offsets(node_vec_ids[:, 0])
                ),
                "embedding": list_array(
                    points.ravel(), points.shape[1] * np.arange(graph.size + 1)
                ),
            }
        )

    num_vectors, num_elements = vectors.agg(
        count("*"), F.sum(array_size("embedding"))
    ).first()
    shard_id = pmod(
        xxhash64("vec_id", "embedding"),
        lit(compute_shard_count(num_vectors, num_elements or 0, shard_vectors)),
    )
    schema = """dimensions int, shard bigint, node int, is_entry boolean, edges array<int>, vec_ids array<bigint>,
        embedding array<double>"""
    shards = (
        _filter_valid_vectors(vectors)
        .withColumn("shard", shard_id)
        .groupBy("dimensions", "shard")
    )
    return materialize(shards.applyInArrow(build_shard, schema))


def compute_shard_count(
    num_vectors: int, num_elements: int, shard_vectors: int = SHARD_VECTORS
) -> int:
    """Return the shard count for ``num_vectors`` vectors with ``num_elements`` elements in total.

    Every query searches every shard, and a large shard costs little more to search than a small one. Once there are
    enough small shards to build in parallel, shards therefore grow in size rather than count, up to task memory limits.
    """
    num_small_shards = min(num_vectors // _SMALL_SHARD_VECTORS + 1, _SMALL_SHARDS)
    return max(
        num_small_shards,
        num_vectors // shard_vectors + 1,
        num_elements // SHARD_NUMBERS + 1,
    )


def search_index(
    index: DataFrame, queries: DataFrame, k: int = 10, beam_width: int = 128
) -> DataFrame:
    """Return each query's approximate ``k`` nearest neighbours as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    ``score`` is the double-precision distance between the original vectors, with ties broken by smaller id. Rows with
    the query's own id are excluded, and queries with the same id share one result list. A wider beam improves recall.
    """

    def beam_search(
        shard: pa.Table, points: np.ndarray, query_vectors: np.ndarray
    ) -> Iterator[np.ndarray]:
        targets, offsets = list_view(shard["edges"])
        edges = np.full((len(points), np.diff(offsets).max(initial=1)), len(points))
        edges[np.arange(edges.shape[1]) < np.diff(offsets)[:, None]] = targets
        graph = ProximityGraph(points, edges, np.flatnonzero(shard["is_entry"]))
        for start in range(0, len(query_vectors), graph.queries_at_once):
            yield graph.search(
                query_vectors[start : start + graph.queries_at_once],
                max(beam_width, 2 * k),
            )[0]

    return _search_top_k(index, queries, k, beam_search)


def search_exhaustively(index: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """Run an exact, brute-force version of ``search_index``. Slow; intended as ground truth for ``recall``."""

    def scan_all_nodes(
        _shard: pa.Table, points: np.ndarray, query_vectors: np.ndarray
    ) -> Iterator[np.ndarray]:
        return (np.arange(len(points))[None] for _ in query_vectors)

    return _search_top_k(index, queries, k, scan_all_nodes)


def recall(found: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of ``exact`` neighbours present in ``found``, or 1.0 if ``exact`` is empty."""
    hits = found.select("query_id", "vec_id", lit(1).alias("hit")).distinct()
    num_expected, num_hits = (
        exact.join(hits, ["query_id", "vec_id"], "left")
        .agg(count("*"), count("hit"))
        .first()
    )
    return num_hits / num_expected if num_expected else 1.0


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    rows = vectors.select(
        col("vec_id").cast("bigint"), col("embedding").cast("array<double>")
    )
    # Spark sorts NaN above infinity.
    max_value = array_max("embedding")
    min_value = array_min("embedding")
    dimensions = array_size("embedding")
    is_finite = (max_value < float("inf")) & (min_value > float("-inf"))
    has_no_nulls = array_size(array_compact("embedding")) == dimensions
    valid_vectors = rows.filter(
        isnotnull("vec_id")
        & is_finite
        & has_no_nulls
        & ((max_value != 0) | (min_value != 0))
    )
    return valid_vectors.withColumn("dimensions", dimensions)


def _search_top_k(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    generate_candidates: _CandidateGenerator,
) -> DataFrame:
    num_blocks = queries.count() // BLOCK_QUERIES + 1
    max_shard_id = index.agg(F.max("shard")).first()[0] or 0
    query_blocks = _filter_valid_vectors(queries).withColumn(
        "block", pmod(F.hash("vec_id"), lit(num_blocks))
    )
    query_blocks = query_blocks.withColumn(
        "shard", explode(sequence(lit(0), lit(max_shard_id).cast("bigint")))
    )
    shards = index.withColumn("block", explode(sequence(lit(0), lit(num_blocks - 1))))
    group_keys = ["dimensions", "shard", "block"]
    shard_results = (
        shards.groupBy(*group_keys)
        .cogroup(query_blocks.groupBy(*group_keys))
        .applyInArrow(
            lambda shard, block: _search_shard(shard, block, k, generate_candidates),
            "query_id bigint, vec_id bigint, score double",
        )
    )
    rank = row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return shard_results.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).filter(col("rank") <= k)


def _search_shard(
    shard: pa.Table, block: pa.Table, k: int, generate_candidates: _CandidateGenerator
) -> pa.Table:
    """Rerank each query's candidates by exact distance and return the nearest ``k``."""
    schema = pa.schema(
        {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
    )
    if not len(shard) or not len(block):
        return schema.empty_table()
    shard = shard.sort_by("node")
    points = _to_embedding_matrix(shard)
    queries = _to_embedding_matrix(block)
    query_ids = np.asarray(block["vec_id"])
    # A node's ids are sorted and at most one is the query's own, so only the first k + 1 can reach the top k.
    vec_ids, id_offsets = list_view(pc.list_slice(shard["vec_ids"], 0, k + 1))
    results, query_offset = [], 0
    for candidates in generate_candidates(shard, points, queries):
        query_idx = query_offset + np.nonzero(candidates < len(points))[0]
        nodes = candidates[candidates < len(points)]
        scores = np.sqrt(np.square(points[nodes] - queries[query_idx]).sum(axis=1))
        id_counts = np.diff(id_offsets)[nodes]
        candidate_ids = vec_ids[concat_ranges(id_offsets[nodes], id_counts)]
        query_idx = np.repeat(query_idx, id_counts)
        scores = np.repeat(scores, id_counts)
        order = np.lexsort((candidate_ids, scores, query_idx))
        order = order[candidate_ids[order] != query_ids[query_idx[order]]]
        group_offsets = find_run_offsets(query_idx[order])
        top_k = order[
            np.arange(len(order)) - group_offsets[get_parent_indices(group_offsets)] < k
        ]
        results.append(
            pa.table(
                [query_ids[query_idx[top_k]], candidate_ids[top_k], scores[top_k]],
                schema=schema,
            )
        )
        query_offset += len(candidates)
    return (
        pa.concat_tables(results)
        .group_by(schema.names, use_threads=False)
        .aggregate([])
    )


def _to_embedding_matrix(rows: pa.Table) -> np.ndarray:
    return list_view(rows["embedding"])[0].reshape(len(rows), -1)
