"""Connected components by iterative joins. Each iteration is materialized to shared storage to avoid recomputation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    greatest,
    isnotnull,
    least,
    when,
)

from rxgap.operators.joins import lookup_join
from rxgap.sources.scratch import materialize_counting


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``component``, given undirected edges between ``source`` and ``target``.

    A component is identified by its smallest node, which has no row of its own. This is the alternating star
    algorithm of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014): the edge count never
    grows, and even a long chain converges in a logarithmic number of iterations.
    """
    ordered_edges = edges.select(
        greatest("source", "target").alias("high"),
        least("source", "target").alias("low"),
    )
    ordered_edges, changed_count = materialize_counting(
        ordered_edges.filter(col("high") != col("low")).distinct()
    )
    while changed_count:
        ordered_edges, changed_count = materialize_counting(
            _small_star(_large_star(ordered_edges)), col("moved")
        )
    return ordered_edges.select(
        col("high").alias("node"), col("low").alias("component")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to its smallest neighbour."""
    min_neighbours = (
        edges.groupBy("high")
        .agg(F.min("low").alias("lowest"))
        .withColumnRenamed("high", "low")
    )
    return lookup_join(edges, min_neighbours, "low").select(
        "high",
        coalesce("lowest", "low").alias("low"),
        isnotnull("lowest").alias("moved"),
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's other smaller neighbours to its smallest neighbour."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("lowest"))
    is_min = col("low") == col("lowest")
    return (
        lookup_join(edges, min_neighbours, "high", "inner")
        .groupBy(
            when(is_min, col("high")).otherwise(col("low")).alias("high"),
            col("lowest").alias("low"),
        )
        .agg(bool_or(col("moved") | ~is_min).alias("moved"))
    )
