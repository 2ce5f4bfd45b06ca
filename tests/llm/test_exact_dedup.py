from pyspark.sql.functions import col

from rxgap.llm import queries, queries_sql
from rxgap.llm.bloom import BloomFilter
from rxgap.llm.documents import read_corpus_table
from rxgap.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.helpers import assert_same_rows, get_final_plan, collect_rows
from tests.llm.corpus import EDGE_CASE_ROWS, documents, run_corpus_sql


def test_exact_duplicates_matches_reference_sql(spark, corpus_dir):
    table = read_corpus_table(spark, corpus_dir, "documents").toArrow()
    expected = run_corpus_sql(queries_sql.EXACT_DUPLICATES, documents=table)
    assert_same_rows(queries.exact_duplicates(spark, corpus_dir), expected)


def test_groups_only_identical_texts_and_keeps_max_id(spark):
    docs_df = documents(
        spark,
        [(1, "a"), (2, "a "), (3, "A"), (4, "a"), (5, None), (6, ""), (None, "a")],
    )
    assert_same_rows(
        find_exact_duplicates(docs_df).drop("text_sha256"),
        [(1, 4, 3, False), (2, 2, 1, True), (3, 3, 1, True), (4, 4, 3, True)]
        + [(5, 6, 2, False), (6, 6, 2, True), (None, 4, 3, False)],
    )


def test_saturated_bloom_filter_and_skewed_key_do_not_affect_results(spark):
    docs_df = documents(
        spark,
        [
            (doc_id, "hot" if doc_id % 3 == 0 else f"text {doc_id % 1500}")
            for doc_id in range(2000)
        ],
    )
    result_df = find_exact_duplicates(docs_df, filter_words=3)
    assert_same_rows(
        result_df,
        run_corpus_sql(queries_sql.EXACT_DUPLICATES, documents=docs_df.toArrow()),
    )
    assert "_salt" in get_final_plan(result_df)


def test_bloom_filter_matches_all_duplicate_keys_with_few_false_positives(spark):
    keys_df = spark.range(20_000).union(spark.range(500))
    candidates_df, unique_df = BloomFilter.of_repeated_keys(keys_df, col("id")).split(
        keys_df, col("id")
    )
    assert candidates_df.where("id < 500").count() == 1000
    assert candidates_df.count() < 1100
    assert "Exchange hashpartitioning" not in get_final_plan(unique_df)


def test_drop_exact_duplicates_keeps_one_full_row_per_text_without_python_udfs(spark):
    docs_df = documents(spark, EDGE_CASE_ROWS)
    deduped_df = drop_exact_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert sorted(row[1] or "" for row in collect_rows(deduped_df)) == sorted(
        {text or "" for _, text, _ in EDGE_CASE_ROWS}
    )
    assert set(collect_rows(deduped_df)) <= set(collect_rows(docs_df))
    assert not any(
        name in get_final_plan(deduped_df) for name in ("Python", "Arrow", "Pandas")
    )
