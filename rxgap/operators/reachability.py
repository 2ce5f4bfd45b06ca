"""Directed graph reachability at any depth, without computing the full transitive closure.

Labels are propagated backwards along the edges until they converge. Between iterations, an edge into a node with
one outgoing edge is replaced by a longer shortcut edge (a jump), and an edge into a sink is dropped (Miller and Reif,
"Parallel tree contraction and its application", 1985). Jumps never outnumber the original edges, and chains, trees
and cycles take a logarithmic number of iterations regardless of high-degree nodes elsewhere. Each iteration is
materialized to shared storage.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    equal_null,
    isnull,
    lit,
    row_number,
    struct,
    when,
    xxhash64,
)

from rxgap.functions.columns import ColumnOrName
from rxgap.operators.joins import lookup_join
from rxgap.session import run_actions_concurrently
from rxgap.sources.scratch import materialize, materialize_counting

# Maximum number of nearest goals tracked per node; must be at least two. Larger counts are computed separately.
LISTED_GOALS = 16


def find_reachable_goals(edges: DataFrame, goals: DataFrame) -> DataFrame:
    """Return the count of ``goals``, the ``nearest`` and its ``depth`` per ``node`` that reaches goals besides itself.

    ``edges`` has ``source`` and ``target``, and may contain cycles. ``goals`` has one column of distinct nodes. Both
    are read several times, so they should be materialized. Ties for the nearest goal go to the smallest.
    """
    edges = edges.filter(col("source") != col("target")).select("source", "target")
    goals = goals.toDF("node")
    is_other = col("goal") != col("node")
    goal_stats = (
        _propagate_goals(edges, goals, LISTED_GOALS, ["depth", "goal"])
        .groupBy("node")
        .agg(
            count("*").alias("listed"),
            count_if(~is_other).alias("itself"),
            F.min(when(is_other, struct("depth", "goal"))).alias("nearest"),
        )
    )
    nodes, capped_count = materialize_counting(
        goal_stats.dropna(subset="nearest"), col("listed") == LISTED_GOALS
    )
    if capped_count:
        nodes = _with_goal_counts(nodes.drop("listed"), edges, goals).withColumnRenamed(
            "weight", "listed"
        )
    goal_count = (col("listed") - col("itself")).alias("goals")
    depth = col("nearest.depth").cast("int").alias("depth")
    return nodes.select("node", goal_count, col("nearest.goal").alias("nearest"), depth)


def strongly_connected_components(edges: DataFrame) -> DataFrame:
    """Map ``node`` to ``component`` for at least all nodes on cycles. Mutually reachable nodes share a component.

    Each node is labelled with its first descendant and first ancestor in a pseudorandom order. If the two match,
    that node is its component. Otherwise, only edges between nodes that share both labels can be on a cycle.
    """
    components = edges.select(
        col("source").alias("node"), col("source").alias("component")
    ).limit(0)
    while not (edges := _prune_dead_ends(edges)).isEmpty():
        nodes = edges.select(col("source").alias("node")).distinct()
        forward, backward = (
            _propagate_goals(graph, nodes, 1, [xxhash64("goal"), "goal"]).select(
                "node", col("goal").alias(name)
            )
            for name, graph in {
                "ahead": edges,
                "behind": edges.toDF("target", "source"),
            }.items()
        )
        labels = materialize(forward.join(backward, "node"))
        is_resolved = col("ahead") == col("behind")
        components = components.union(
            labels.filter(is_resolved).select("node", "ahead")
        )
        labelled_edges = lookup_join(
            edges,
            labels.filter(~is_resolved).withColumnRenamed("node", "source"),
            "source",
            "inner",
        )
        edges = lookup_join(
            labelled_edges,
            labels.withColumnRenamed("node", "target"),
            ["target", "ahead", "behind"],
            "left_semi",
        )
    return components


def _propagate_goals(
    edges: DataFrame,
    goals: DataFrame,
    keep: int | None = None,
    order_by: Sequence[ColumnOrName] = (),
) -> DataFrame:
    """Return each ``node`` with every ``goal`` it reaches and the ``depth``. A goal reaches itself at depth 0.

    If ``keep`` is set, only the first ``keep`` goals per node by ``order_by`` are retained.
    """
    labels = goals.select(
        "node", col("node").alias("goal"), lit(0).cast("bigint").alias("depth")
    )
    jumps = edges.select("source", "target", lit(1).cast("bigint").alias("steps"))
    changed_count = jump_count = max_path_length = edges.count()
    while changed_count and jump_count:
        candidates = lookup_join(
            jumps, labels.withColumnRenamed("node", "target"), "target", "inner"
        ).select(
            col("source").alias("node"),
            "goal",
            (col("depth") + col("steps")).alias("depth"),
        )
        merged = (
            candidates.unionByName(
                labels.withColumn("known", col("depth")), allowMissingColumns=True
            )
            .groupBy("node", "goal")
            .agg(F.min("depth").alias("depth"), F.min("known").alias("known"))
        )
        if keep:
            rank = row_number().over(Window.partitionBy("node").orderBy(*order_by))
            merged = (
                merged.withColumn("place", rank)
                .filter(col("place") <= keep)
                .drop("place")
            )
        next_jumps = _compress_paths(jumps).filter(
            (col("source") != col("target")) & (col("steps") <= max_path_length)
        )
        writes = {
            "labels": partial(
                materialize_counting, merged, ~equal_null("depth", "known")
            ),
            "jumps": partial(materialize_counting, next_jumps),
        }
        (labels, changed_count), (jumps, jump_count) = run_actions_concurrently(
            edges.sparkSession, writes
        ).values()
    return labels.drop("known")


def _compress_paths(jumps: DataFrame) -> DataFrame:
    """Bypass nodes with exactly one outgoing edge, and drop jumps into nodes with none."""
    outgoing = jumps.groupBy(col("source").alias("via")).agg(
        (count("*") == 1).alias("single"),
        F.min("target").alias("onward"),
        F.min("steps").alias("further"),
    )
    joined = lookup_join(
        jumps.withColumnRenamed("target", "via"), outgoing, "via", "inner"
    )
    target = when(col("single"), col("onward")).otherwise(col("via")).alias("target")
    steps = col("steps") + when(col("single"), col("further")).otherwise(0)
    return joined.groupBy("source", target).agg(F.min(steps).alias("steps"))


def _prune_dead_ends(edges: DataFrame) -> DataFrame:
    """Keep the edges that lead to a cycle. Repeated path compression eliminates the jumps of all other nodes."""
    materialized_edges, jump_count = materialize_counting(
        edges.select("source", "target", lit(0).alias("steps"))
    )
    jumps, previous_count = materialized_edges, None
    while jump_count and jump_count != previous_count:
        previous_count, (jumps, jump_count) = jump_count, materialize_counting(
            _compress_paths(jumps)
        )
    nodes_reaching_cycles = jumps.select(col("source").alias("target")).distinct()
    return materialize(
        lookup_join(
            materialized_edges.drop("steps"),
            nodes_reaching_cycles,
            "target",
            "left_semi",
        )
    )


def _with_goal_counts(
    nodes: DataFrame, edges: DataFrame, goals: DataFrame
) -> DataFrame:
    """Add ``weight``: the exact number of goals each node reaches, including itself if it is a goal.

    Cycles are collapsed first. A node with one parent is only reachable through that parent, so its goal count
    rolls up into the parent's. Only nodes with several parents, which could be double-counted, are propagated.
    """
    components = strongly_connected_components(edges)

    def map_to_component(df: DataFrame, column: str) -> DataFrame:
        joined = lookup_join(df, components.toDF(column, "component"), column)
        return joined.withColumn(column, coalesce("component", column)).drop(
            "component"
        )

    edges = map_to_component(map_to_component(edges, "source"), "target").filter(
        col("source") != col("target")
    )
    edges = materialize(edges.distinct())
    only_parent = when(count("*") == 1, F.min("source"))
    parents = edges.groupBy(col("target").alias("node")).agg(
        only_parent.alias("parent")
    )
    subtree_weights = _subtree_sums(
        parents.dropna(),
        map_to_component(goals, "node").groupBy("node").agg(count("*").alias("weight")),
    )
    shared_weights = materialize(
        subtree_weights.join(parents.filter(isnull("parent")), "node", "left_semi")
    )
    reachable = _propagate_goals(edges, shared_weights).filter(
        col("node") != col("goal")
    )
    subtotals = subtree_weights.unionByName(
        lookup_join(reachable, shared_weights.toDF("goal", "weight"), "goal").select(
            "node", "weight"
        )
    )
    totals = subtotals.groupBy(col("node").alias("circle")).agg(
        F.sum("weight").alias("weight")
    )
    return lookup_join(
        map_to_component(nodes.withColumn("circle", col("node")), "circle"),
        totals,
        "circle",
    ).drop("circle")


def _subtree_sums(parents: DataFrame, weights: DataFrame) -> DataFrame:
    """Sum ``weight`` over each node's subtree in a forest. Each iteration doubles the depth covered."""
    parents, edge_count = materialize_counting(parents)
    while edge_count:
        contributions = weights.join(parents, "node").select(
            col("parent").alias("node"), "weight"
        )
        weights = materialize(
            weights.union(contributions)
            .groupBy("node")
            .agg(F.sum("weight").alias("weight"))
        )
        ancestors = lookup_join(
            parents.toDF("node", "via"), parents.toDF("via", "parent"), "via", "inner"
        )
        parents, edge_count = materialize_counting(ancestors.drop("via"))
    return weights
