"""Tests for directed graph reachability: correctness, iteration count and intermediate table size."""

import random

import pytest

from rxgap.operators import reachability
from rxgap.operators.reshape import create_small_df
from tests import brute_force
from tests.helpers import assert_same_rows


@pytest.fixture
def stored(monkeypatch):
    """Capture every DataFrame that the search materializes."""
    materialized_dfs = []
    original_materialize = reachability.materialize
    original_materialize_counting = reachability.materialize_counting

    def capture(result):
        materialized_dfs.append(result[0] if isinstance(result, tuple) else result)
        return result

    monkeypatch.setattr(
        reachability, "materialize", lambda *args: capture(original_materialize(*args))
    )
    monkeypatch.setattr(
        reachability,
        "materialize_counting",
        lambda *args: capture(original_materialize_counting(*args)),
    )
    return materialized_dfs


def search(spark, edges, goals):
    return reachability.find_reachable_goals(
        create_small_df(spark, edges, "source int, target int"),
        create_small_df(spark, zip(goals), "goal int"),
    )


def expected_reachability(edges, goals) -> list[tuple]:
    expected = []
    for node in {source for source, _ in edges}:
        distances = brute_force.shortest_path_lengths(node, edges)
        reachable_goals = [
            (distance, goal)
            for goal, distance in distances.items()
            if distance and goal in goals
        ]
        if reachable_goals:
            expected.append(
                (node, len(reachable_goals), *reversed(min(reachable_goals)))
            )
    return expected


def test_disconnected_hub_adds_no_iterations_to_long_chain(spark, stored):
    chain_edges = [(node, node + 1) for node in range(64)]
    hub_edges = [(source, 100) for source in range(1000, 1400)] + [
        (100, target) for target in range(2000, 2400)
    ]
    assert_same_rows(
        search(spark, chain_edges + hub_edges, [64, 2000]),
        expected_reachability(chain_edges + hub_edges, [64, 2000]),
    )
    assert len(stored) <= 2 * 7 + 1


def test_shortest_distances_in_long_cycle_with_shortcut(spark, stored):
    edges = [(node, (node + 1) % 100) for node in range(100)] + [(10, 40), (7, 7)]
    goals = [0, 55]
    assert_same_rows(search(spark, edges, goals), expected_reachability(edges, goals))
    assert len(stored) <= 2 * 10 + 1


@pytest.mark.parametrize("listed", [2, 64])
def test_random_graph_result_is_independent_of_goal_list_limit(
    spark, monkeypatch, listed
):
    monkeypatch.setattr(reachability, "LISTED_GOALS", listed)
    rng = random.Random(2)
    edges = [(rng.randrange(25), rng.randrange(30)) for _ in range(70)]
    edges += [
        (source, rng.randrange(source + 6, 60))
        for source in rng.choices(range(20, 54), k=50)
    ]
    edges += [(57, 70), (70, 71), (71, 70), (80, 81), (81, 80), (81, 3), (81, 40)]
    goals = range(0, 90, 2)
    assert_same_rows(search(spark, edges, goals), expected_reachability(edges, goals))


def test_materialized_rows_scale_linearly_for_large_cycle_of_goals(spark, stored):
    num_nodes = 20_000
    edges = [(node, (node + 1) % num_nodes) for node in range(num_nodes)]
    assert_same_rows(
        search(spark, edges, range(num_nodes)),
        [(node, num_nodes - 1, successor, 1) for node, successor in edges],
    )
    assert max(df.count() for df in stored) <= reachability.LISTED_GOALS * num_nodes
