import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, lit, size

from rxgap.llm import neighbours, queries
from rxgap.llm.neighbours import build_index, recall, search_exhaustively, search_index
from rxgap.llm.proximity_graph import GraphSettings, ProximityGraph
from rxgap.operators.reshape import create_small_df
from tests.helpers import assert_same_rows, read_table_records


def make_embeddings_df(spark, rows):
    return create_small_df(
        spark, rows, "vec_id bigint, embedding array<float>"
    ).withColumn("shard", lit("clashes"))


def test_nearest_neighbours_has_high_recall_against_brute_force(spark, large_dir):
    vectors = {
        row["vec_id"]: row["embedding"]
        for row in read_table_records(large_dir, "embeddings")
    }
    actual = queries.nearest_neighbours(spark, large_dir).collect()
    distances = [
        math.dist(vectors[row.query_id], vectors[row.vec_id]) for row in actual
    ]
    assert [row.score for row in actual] == pytest.approx(distances, rel=1e-14)
    expected = {
        (query_id, rank, vec_id)
        for query_id in vectors
        if query_id % 100 == 0
        for rank, vec_id in enumerate(
            sorted(
                vectors,
                key=lambda vec_id: math.dist(vectors[query_id], vectors[vec_id]),
            )[1:11],
            1,
        )
    }
    assert len(actual) == len(expected)
    assert len({row[:3] for row in actual} & expected) >= 0.95 * len(expected)


def test_recall_across_shards_with_dense_cluster_and_duplicates(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK_QUERIES", 25)
    vectors = np.random.default_rng(1).normal(size=(3000, 24))
    vectors[::3] = vectors[0] + 0.001 * vectors[::3]
    vectors[1::6] = vectors[1]
    embeddings_df = make_embeddings_df(spark, list(enumerate(vectors.tolist())))
    index_df = build_index(embeddings_df, GraphSettings(degree=16), shard_vectors=1100)
    queries_df = embeddings_df.filter("vec_id % 49 = 0")
    stats_df = index_df.agg(
        F.sum(size("vec_ids")), count_distinct("shard"), F.max(size("edges"))
    )
    assert stats_df.first() == (3000, 3, 16)
    assert (
        recall(
            search_index(index_df, queries_df, beam_width=64),
            search_exhaustively(index_df, queries_df),
        )
        >= 0.95
    )


def test_search_ignores_invalid_vectors_and_breaks_ties_by_smaller_id(spark):
    valid_rows = [
        (0, [1, 0]),
        (9, [1, 0]),
        (3, [1, 2]),
        (3, [1, 2]),
        (2, [1, -2]),
        (4, [4, 4]),
        (5, [1, 0, 0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0, -0.0],
        [1, None],
        [1, math.nan],
        [1, math.inf],
        [1, -math.inf],
    ]
    embeddings_df = make_embeddings_df(
        spark,
        [*valid_rows, (None, [1, 1]), *zip(range(100, 1000, 100), invalid_vectors)],
    )
    result_df = search_index(
        build_index(embeddings_df),
        embeddings_df.filter("vec_id % 100 = 0 OR vec_id = 5"),
    )
    assert_same_rows(
        result_df, [(0, 1, 9, 0.0), (0, 2, 2, 2.0), (0, 3, 3, 2.0), (0, 4, 4, 5.0)]
    )


def test_empty_index_returns_no_neighbours(spark):
    assert (
        search_index(
            build_index(make_embeddings_df(spark, [])),
            make_embeddings_df(spark, [(0, [1.0])]),
        ).count()
        == 0
    )


def test_strict_pruning_keeps_one_edge_per_side_and_relaxed_pruning_keeps_more():
    line = np.arange(200.0)[:, None]
    strict, relaxed = (
        ProximityGraph.build(line, GraphSettings(degree=8, alpha=alpha))
        for alpha in (1, 2)
    )
    assert (strict.edges < 200).sum(axis=1).max() == 2
    assert (relaxed.edges < 200).sum(axis=1).mean() > 4
    for graph in (strict, relaxed):
        assert sorted(graph.search(line[:1], 200)[0][0]) == list(range(200))


def test_shard_count_scales_with_vector_count_and_dimension():
    counts = [
        neighbours.compute_shard_count(count, 64 * count)
        for count in (0, 25_000, 400_000, 1_500_000, 10**8)
    ]
    assert counts == [1, 3, 32, 32, 2001]
    assert (
        10**6 * 4096 / neighbours.compute_shard_count(10**6, 10**6 * 4096)
        <= neighbours.SHARD_NUMBERS
    )
