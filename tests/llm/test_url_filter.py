import pytest
from pyspark.sql.functions import col, lit

from rxgap.llm.url_filter import ALLOW, BLOCK, Rule, classify_urls, train_url_model
from rxgap.operators.reshape import create_small_df
from rxgap.sources.scratch import materialize
from tests.helpers import assert_same_rows, get_final_plan, collect_rows
from tests.llm.corpus import words

# All hosts and labels in this module are synthetic.
RULES = [
    Rule(ALLOW, "test", "/"),
    Rule(BLOCK, "site.test", "/en/"),
    Rule(ALLOW, "www.site.test", "/en/"),
]


def make_labelled_urls_df(spark, rows):
    return create_small_df(spark, rows, "url string, blocked boolean")


def test_longest_matching_rule_takes_precedence(spark):
    expected = [
        (
            "https://Blog.SITE.test/en/A?x=/y#z",
            "blog.site.test",
            "/en/A",
            "site.test/en/",
            "block",
        ),
        (
            "https://m.www.site.test/en/",
            "m.www.site.test",
            "/en/",
            "www.site.test/en/",
            "allow",
        ),
        ("https://mysite.test/en/", "mysite.test", "/en/", "test/", "allow"),
        ("https://site.test/EN/", "site.test", "/EN/", "test/", "allow"),
        ("https://site.test/EN/", "site.test", "/EN/", "test/", "allow"),
        ("https://site.test?/en/", "site.test", "", None, "allow"),
        (
            "a://É.invalid/b://site.test/en/\nc",
            "É.invalid",
            "/b://site.test/en/\nc",
            None,
            "allow",
        ),
        (
            "://site.test/en/" + "x" * 100_000,
            "site.test",
            "/en/" + "x" * 100_000,
            "site.test/en/",
            "block",
        ),
        ("site.test/en/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    urls_df = make_labelled_urls_df(
        spark, [(row[0], None) for row in expected]
    ).withColumns(dict.fromkeys(["host", "rule"], lit(1)))
    classified_df = classify_urls(urls_df, RULES, train_url_model(urls_df))
    assert_same_rows(
        classified_df.select("url", "host", "path", "rule", "verdict"), expected
    )
    assert {row.block_score for row in classified_df.collect()} == {0.5}
    assert classified_df.where("false").count() == 0


def test_model_classifies_unseen_urls_by_host_and_path_without_shuffle(spark):
    templates = [("{}casino.invalid/{}", True), ("{}.invalid/pills/{}", True)]
    templates += [("{}news.invalid/{}", False), ("{}.invalid/casino/{}", False)]
    rows = [
        (
            "http://" + templates[seed % 4][0].format(*words(seed, 2)),
            templates[seed % 4][1],
        )
        for seed in range(600)
    ]
    model = train_url_model(make_labelled_urls_df(spark, rows[:400]), max_examples=300)
    held_out_df = materialize(
        make_labelled_urls_df(
            spark, [*rows[400:], ("http://casino.test/pills/", False)]
        )
    )
    classified_df = classify_urls(held_out_df, RULES, model)
    outcomes = collect_rows(
        classified_df.select("rule", col("blocked") == (col("verdict") == BLOCK))
    )
    assert ("test/", True) in outcomes
    assert sum(is_correct for _, is_correct in outcomes) >= 0.97 * len(outcomes)
    assert not any(
        name in get_final_plan(classified_df)
        for name in ("Python", "Arrow", "Pandas", "Exchange")
    )


def test_empty_input_returns_no_rows_and_invalid_rule_raises(spark):
    urls_df = make_labelled_urls_df(spark, [])
    model = train_url_model(urls_df)
    assert classify_urls(urls_df, [], model).count() == 0
    with pytest.raises(ValueError):
        classify_urls(urls_df, [Rule("deny", "test")], model)
