from collections import Counter

import pytest

from rxgap.llm import queries
from rxgap.llm.mixing import (
    assign_cyclic_weights,
    build_mix_report,
    apply_mix,
    plan_mix,
)
from rxgap.operators.reshape import create_small_df
from rxgap.session import session_settings
from tests.helpers import (
    assert_same_rows,
    get_final_plan,
    read_table_records,
    collect_rows,
)
from tests.llm.brute_force import word_count
from tests.llm.corpus import documents, generate_text


def make_weights_df(spark, **weights):
    return create_small_df(spark, weights.items(), "source string, weight double")


def test_sampled_size_per_source_is_within_one_document_of_target(spark, corpus_dir):
    docs = read_table_records(corpus_dir, "documents")
    report = queries.source_mix(spark, corpus_dir).collect()
    assert Counter(row[:2] for row in report) == Counter(
        (doc["doc_id"], word_count(doc["text"])) for doc in docs
    )
    assert all(row.taken in (0, row.size, 2 * row.size) for row in report)
    targets = {row.source: row.target for row in report}
    budget = 1.5 * sum(row.size for row in report)
    assert sum(targets.values()) == pytest.approx(budget)
    assert sum(row.taken for row in report) <= budget
    for source, target in targets.items():
        source_rows = [row for row in report if row.source == source]
        assert {row.source_size for row in source_rows} == {
            sum(row.size for row in source_rows)
        }
        assert target <= 2 * source_rows[0].source_size
        assert abs(sum(row.taken for row in source_rows) - target) <= max(
            row.size for row in source_rows
        )


def test_weights_cycle_by_code_point_with_null_last(spark):
    docs_df = documents(
        spark, [(1, "", source) for source in ["b", None, "é", "B", "a", "b"]]
    )
    assert_same_rows(
        assign_cyclic_weights(docs_df, (3, 1, 2)),
        [("B", 3.0), ("a", 1.0), ("b", 2.0), ("é", 3.0), (None, 1.0)],
    )


def test_excess_budget_is_redistributed_until_no_source_exceeds_cap(spark):
    # With a 150-word budget, a's share of 75 is capped at 20. Then c's share of 86.7 is capped at 60, leaving 70 for b.
    docs_df = documents(
        spark, list(zip(range(100), ["word"] * 100, "a" * 10 + "b" * 60 + "c" * 30))
    )
    report_df = build_mix_report(queries.plan_training_mix(docs_df))
    totals_df = report_df.groupBy("source", "target").sum("taken")
    assert_same_rows(totals_df, [("a", 20.0, 20), ("b", 70.0, 70), ("c", 60.0, 60)])
    assert not any(
        name in get_final_plan(report_df)
        for name in ("Python", "Arrow", "Pandas", "SinglePartition")
    )


def test_every_mix_prefix_matches_weights_regardless_of_partitioning(spark):
    rows = [
        (doc_id, generate_text(doc_id, 10), "abc"[doc_id % 3]) for doc_id in range(600)
    ]
    weights_df = make_weights_df(spark, a=3, b=1)
    docs_df = documents(spark, rows)
    mixed_df = apply_mix(
        docs_df, plan_mix(docs_df, weights_df, budget_share=2 / 3, max_epochs=2)
    )
    assert mixed_df.columns == docs_df.columns
    mixed_rows = collect_rows(mixed_df)
    assert Counter(row[2] for row in mixed_rows) == {"a": 300, "b": 100}
    assert all(
        abs([row[2] for row in mixed_rows[:stop]].count("b") - stop / 4) <= 1
        for stop in range(len(mixed_rows))
    )
    with session_settings(spark, {"spark.sql.shuffle.partitions": "7"}):
        docs_df = documents(spark, rows[::-1], partitions=5)
        assert (
            collect_rows(
                apply_mix(
                    docs_df,
                    plan_mix(docs_df, weights_df, budget_share=2 / 3, max_epochs=2),
                )
            )
            == mixed_rows
        )


def test_plan_mix_rejects_zero_max_epochs(spark):
    with pytest.raises(ValueError):
        plan_mix(documents(spark, []), make_weights_df(spark), max_epochs=0)
