"""Test the generic operators against simple reference implementations."""

import json
import random
import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    lag,
    lead,
    lit,
    nullifzero,
    row_number,
    timestamp_micros,
    upper,
    when,
)

from rxgap.operators import edit_distance, graph
from rxgap.operators.edit_distance import find_fuzzy_matches
from rxgap.operators.grouping import group_by_text, keep_first, keep_last, top_k
from rxgap.operators.joins import lookup_join, salted_lookup_join
from rxgap.operators.numbering import (
    add_subset_row_numbers,
    add_row_numbers_and_join,
    add_row_numbers,
)
from rxgap.operators.ordered_groups import SkewAwareWindow
from rxgap.operators.reshape import create_small_df
from rxgap.operators.slices import with_slice
from rxgap.session import session_settings
from tests import brute_force
from tests.helpers import assert_same_rows, get_final_plan, collect_rows


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where about a third of the rows share a hot key and a sixth have a null key."""
    id_hash = F.abs(F.hash("id"))
    key = when(id_hash % 6 < 2, "hot").when(
        id_hash % 6 > 2, concat(lit("é"), F.hex(id_hash % 700))
    )
    timestamp = timestamp_micros(F.abs(F.hash("id", "id")) % 900)
    return spark.range(6000).select(
        "id",
        key.alias("key"),
        timestamp.alias("at"),
        nullifzero(id_hash % 5).alias("value"),
    )


def max_partition_size(df) -> int:
    return max(df.rdd.glom().map(len).collect())


@pytest.mark.parametrize("count", [0, 1, 2, 3, 4, 7, 8, 20_000])
def test_slice_index_counts_boundaries_at_or_below_value(spark, count):
    boundaries = [json.dumps({"id": 2 * index + 1}) for index in range(count)]
    expected = [(value, min(count, (value + 1) // 2)) for value in range(2 * count + 3)]
    assert (
        collect_rows(with_slice(spark.range(len(expected)), ["id"], boundaries))
        == expected
    )


def test_numbering_matches_global_window_and_distributes_hot_keys(skewed):
    numbered_df = add_row_numbers(skewed, ["key", "id"], "number", after=2**40)
    expected = row_number().over(Window.orderBy("key", "id")) + 2**40
    assert_same_rows(numbered_df, skewed.withColumn("number", expected))
    assert max_partition_size(numbered_df) < 6000 / 4


def test_numbering_and_join_matches_hot_key_in_every_slice(skewed):
    lookup_df = (
        skewed.select("key", upper("key").alias("label"))
        .distinct()
        .filter("key IS NULL OR key NOT LIKE '%7'")
    )
    expected_df = skewed.withColumn(
        "id", row_number().over(Window.orderBy("key", "id")).cast("bigint")
    )
    expected_df = expected_df.join(lookup_df, "key", "left").select(
        *skewed.columns, "label"
    )
    assert_same_rows(
        add_row_numbers_and_join(skewed, ["key", "id"], "id", lookup_df, lookup_df),
        expected_df,
    )


def test_numbering_and_join_plan_sorts_each_side_once_without_window(spark, skewed):
    lookup_df = create_small_df(spark, [("hot", 1)], "key string, label int")
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_final_plan(
            add_row_numbers_and_join(
                skewed, ["key", "id"], "number", lookup_df, lookup_df
            )
        )
    assert re.findall(r"\bSort \[(\w+)#", plan) == ["key", "key"]
    assert "Window" not in plan


def test_row_numbers_are_stable_under_downstream_filters_sorts_and_aggregates(skewed):
    numbered_df = add_row_numbers(skewed.repartition("at"), ["id"], "number").select(
        "id", "number"
    )
    assert collect_rows(numbered_df.filter("id % 97 = 0").orderBy("id")) == [
        (row_id, row_id + 1) for row_id in range(0, 6000, 97)
    ]
    assert collect_rows(
        numbered_df.coalesce(1).agg(F.max(F.abs(col("number") - col("id") - 1)))
    ) == [(0,)]


def test_numbering_and_join_partitions_large_lookup_for_small_input(spark):
    small_df = spark.range(3).withColumn("key", lit(5000).cast("bigint"))
    lookup_df = spark.range(8000).toDF("key")
    joined_df = add_row_numbers_and_join(
        small_df,
        ["key", "id"],
        "number",
        lookup_df.withColumn("found", lit(True)),
        lookup_df,
    )
    assert collect_rows(joined_df) == [
        (0, 5000, 1, True),
        (1, 5000, 2, True),
        (2, 5000, 3, True),
    ]
    assert joined_df.rdd.getNumPartitions() == 8


@pytest.mark.parametrize("partitions", ["1", "50"])
def test_row_numbers_are_independent_of_partition_count(spark, skewed, partitions):
    with session_settings(spark, {"spark.sql.shuffle.partitions": partitions}):
        assert_same_rows(
            add_row_numbers(skewed, ["id"], "number"),
            skewed.withColumn("number", col("id") + 1),
        )


def test_subset_row_numbers_match_full_numbering(skewed):
    subset_df = skewed.filter("id % 97 = 0")
    expected_df = add_row_numbers(skewed, ["key", "id"], "number").filter("id % 97 = 0")
    assert_same_rows(
        add_subset_row_numbers(
            subset_df.union(subset_df), skewed, ["key", "id"], "number"
        ),
        expected_df.union(expected_df),
    )


@pytest.mark.parametrize("condition", ["true", "id % 400 = 0", "false"])
def test_skew_aware_window_matches_native_window_for_any_subset(skewed, condition):
    skew_window = SkewAwareWindow(skewed, ["key"], ["at", "id"])
    value = col("value")
    result_df = skew_window.scan(
        skewed.filter(condition),
        position=skew_window.position(),
        size=skew_window.size(),
        previous=skew_window.previous(value),
        following=skew_window.following(value),
        highest=skew_window.max_before(col("id")),
    )
    window = Window.partitionBy("key").orderBy("at", "id")
    expected = {
        "position": row_number().over(window).cast("bigint"),
        "size": F.count("*").over(Window.partitionBy("key")),
        "previous": lag(value).over(window),
        "following": lead(value).over(window),
        "highest": F.max("id").over(window.rowsBetween(Window.unboundedPreceding, -1)),
    }
    assert_same_rows(result_df, skewed.filter(condition).withColumns(expected))


def test_lookup_join_matches_null_keys_only_when_enabled(spark):
    left_df = create_small_df(spark, [(None,), ("",), ("a",)], "key string")
    lookup_df = create_small_df(spark, [(None, 1), ("", 2)], "key string, value int")
    assert_same_rows(
        lookup_join(left_df, lookup_df, "key"), [(None, None), ("", 2), ("a", None)]
    )
    assert_same_rows(
        lookup_join(left_df, lookup_df, "key", match_nulls=True),
        [(None, 1), ("", 2), ("a", None)],
    )
    assert_same_rows(
        lookup_join(left_df, lookup_df, "key", "left_anti"), [(None,), ("a",)]
    )


@pytest.mark.parametrize("match_nulls", [False, True])
@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, how, match_nulls):
    lookup_df = (
        skewed.select("key", (col("id") % 2).alias("parity"))
        .distinct()
        .filter("key IS NULL OR key NOT LIKE '%7'")
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        salted_df = salted_lookup_join(
            skewed, lookup_df, "key", how, match_nulls, row_id="id"
        )
        assert_same_rows(
            salted_df, lookup_join(skewed, lookup_df, "key", how, match_nulls)
        )


def test_deduplication_keeps_one_whole_row_per_key(spark):
    df = create_small_df(
        spark,
        [("a", 2, "late"), ("a", 1, None), (None, 3, "x")],
        "key string, order int, value string",
    )
    assert_same_rows(
        keep_first(df, ["key"], ["order"]), [("a", 1, None), (None, 3, "x")]
    )
    assert_same_rows(
        keep_last(df, ["key"], ["order"]), [("a", 2, "late"), (None, 3, "x")]
    )


def test_text_groups_use_min_value_as_label_and_rank_nulls_last(spark):
    names_df = create_small_df(
        spark, [("Acme",), ("Ácme",), ("ACME",), ("Acme ",), (None,)], "name string"
    )
    grouped_df = group_by_text(names_df, ["name"], F.count("*").alias("size"))
    assert collect_rows(top_k(grouped_df, 5, "size", ["name"])) == [
        ("ACME", 3),
        ("Acme ", 1),
        (None, 1),
    ]


@pytest.fixture
def passes(monkeypatch):
    """Record one entry per call to graph.materialize_counting."""
    calls = []
    original_materialize = graph.materialize_counting
    monkeypatch.setattr(
        graph,
        "materialize_counting",
        lambda *args: calls.append(1) or original_materialize(*args),
    )
    return calls


def test_connected_components_on_path_star_and_random_graphs(spark, passes):
    rng = random.Random(1)
    path_nodes = rng.sample(range(300), 300)
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *((999, leaf) for leaf in range(500, 700)),
        (2000, 2000),
    ]
    edges += [(rng.randrange(1000, 1100), rng.randrange(1000, 1100)) for _ in range(60)]
    symmetric_edges = edges + [(target, source) for source, target in edges]
    expected_roots = {
        node: min(brute_force.shortest_path_lengths(node, symmetric_edges))
        for node, _ in symmetric_edges
    }

    components_df = graph.connected_components(
        create_small_df(spark, edges, "source int, target int")
    )
    assert_same_rows(
        components_df,
        [(node, root) for node, root in expected_roots.items() if node != root],
    )
    assert len(passes) <= 12


@pytest.mark.parametrize("block_limit", [2, 64])
def test_fuzzy_matches_equal_all_pairs_within_edit_distance_two(spark, block_limit):
    rng, alphabet = random.Random(3), "abc \U0001f48a"

    def apply_random_edits(text: str) -> str:
        for _ in range(rng.randrange(4)):
            index = rng.randrange(len(text) + 1)
            text = (
                text[:index]
                + rng.choice(["", *alphabet])
                + text[index + rng.randrange(2) :]
            )
        return text

    prefixes = ["".join(rng.choices(alphabet, k=rng.randrange(7))) for _ in range(90)]
    targets = sorted(
        {prefix + rng.choice(["", " pharma, inc."]) for prefix in prefixes}
    )
    probes = sorted({apply_random_edits(target) for target in targets * 2})
    matches_df = find_fuzzy_matches(
        *(
            create_small_df(spark, zip(texts), "text string")
            for texts in (probes, targets)
        ),
        block_limit,
    )
    assert_same_rows(matches_df, brute_force.near_pairs(probes, targets))


def test_long_common_prefix_does_not_inflate_materialized_row_count(spark, monkeypatch):
    materialized = []
    original_materialize = edit_distance.materialize_counting

    def materialize_and_record(*args):
        materialized.append(original_materialize(*args))
        return materialized[-1]

    monkeypatch.setattr(edit_distance, "materialize_counting", materialize_and_record)
    rng = random.Random(4)
    prefix = "".join(rng.choices("abcdefgh", k=2000))
    targets = [prefix + "".join(rng.choices("klmnopqrstuvw", k=12)) for _ in range(100)]
    insert_positions = [rng.randrange(2012) for _ in targets]
    probes = [
        f"{target[:index]}?{target[index:]}"
        for target, index in zip(targets, insert_positions)
    ]
    matches_df = find_fuzzy_matches(
        *(
            create_small_df(spark, zip(texts), "text string")
            for texts in (probes, targets)
        ),
        block_limit=8,
    )
    assert_same_rows(
        matches_df, [(probe, target, 1) for probe, target in zip(probes, targets)]
    )
    assert sum(df.count() for df, _ in materialized) <= 10 * 200
