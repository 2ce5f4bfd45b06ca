"""Test models for holdout accuracy, absence of data leakage, and handling of sparse data."""

import math
import statistics
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, upper, when

from rxgap.models import forecast, segments, themes
from rxgap.plans import training
from rxgap.queries import estimates
from rxgap.queries.common import notices, notices_with_products
from rxgap.queries.common_sql import WITH_NOTICES, fold
from rxgap.queries.estimates import CUTOFF
from rxgap.sources.tables import read_tables
from tests.helpers import assert_same_rows, make_df, collect_rows, run_sql, write_tables

CATEGORY_SQL = (
    "nullif(lower(regexp_extract(therapeutic_category, '''([^'']*)''', 1)), '')"
)
DURATIONS_SQL = f"""{WITH_NOTICES}
SELECT stored_id, update_date_dt - initial_posting_date_dt AS days FROM notices WHERE ended AND days >= 0"""

# Reference SQL for each model query's output, excluding the prediction in the last column.
REFERENCE_QUERIES = {
    estimates.predict_product_shortage: f"""{WITH_NOTICES}
        SELECT product_ndc, count(*) FILTER (age BETWEEN 0 AND 365) > 0
        FROM products LEFT JOIN notices USING (product_ndc) GROUP BY 1""",
    estimates.predict_shortage_duration: f"{DURATIONS_SQL} AND update_date_dt >= DATE '{CUTOFF}'",
    estimates.predict_therapeutic_category: f"""{WITH_NOTICES}
        SELECT stored_id, {CATEGORY_SQL} AS category FROM notices
        WHERE shortage_generic_name NOTNULL AND (category ISNULL OR age ISNULL OR age <= 365)""",
    estimates.cluster_manufacturers: f"""{WITH_NOTICES}
        SELECT min(company_name), count(*) AS n, count(*) FILTER (ongoing) / n, count(*) FILTER (branded) / n,
            count(*) FILTER (contains({fold("ndc_dosage_form")}, 'injection')) / n
        FROM notices WHERE company NOTNULL GROUP BY company HAVING n >= 5""",
    estimates.forecast_new_shortages: f"""{WITH_NOTICES}
        SELECT {CATEGORY_SQL} AS category, make_date(2025, number, 1) AS month,
            count(*) FILTER (date_trunc('month', initial_posting_date_dt) = make_date(2025, number, 1))
        FROM (SELECT *, unnest(range(7, 13)) AS number FROM notices) WHERE category NOTNULL
        GROUP BY 1, 2 HAVING min(initial_posting_date_dt) < DATE '2025-07-01'""",
}


@pytest.fixture(scope="module")
def sparse_dir(tmp_path_factory):
    """Write a dataset with one product, one company and too little history for training."""
    notice = {
        "package_ndc": "1-1",
        "company_name": "Acme",
        "generic_name": "7",
        "status": "Resolved",
    }
    old = {
        "initial_posting_date": "1/1/2020",
        "update_date": "1/1/2020",
        "therapeutic_category": "['Skin']",
    }
    recent = {"initial_posting_date": "1/1/2026", "update_date": "1/9/2026"}
    return write_tables(
        tmp_path_factory.mktemp("sparse"),
        products=[{"product_ndc": "1"}],
        packages=[{"package_ndc": "1-1", "product_ndc": "1"}],
        shortages=[
            {"shortage_id": index, **notice, **(recent if index else old)}
            for index in range(5)
        ],
    )


@pytest.mark.parametrize("kind", ["awkward", "sparse", "empty"])
@pytest.mark.parametrize("query", REFERENCE_QUERIES, ids=lambda query: query.__name__)
def test_every_row_has_valid_prediction(spark, request, query, kind):
    data_dir = request.getfixturevalue(f"{kind}_dir")
    result_df = query(spark, data_dir)
    assert_same_rows(
        result_df.drop(result_df.columns[-1]),
        collect_rows(run_sql(data_dir, REFERENCE_QUERIES[query])),
    )
    assert all(
        isinstance(row[-1], str) or 0 <= row[-1] < math.inf
        for row in collect_rows(result_df)
    )


def test_product_risk_meets_auc_threshold_without_leakage(spark, sample_dir, warehouse):
    enriched_df = notices(spark, sample_dir)
    catalog = read_tables(spark, sample_dir, "packages", "products")
    scores = training.train_product_risk(
        warehouse, enriched_df, *catalog, CUTOFF
    ).toPandas()
    positives = scores.had_notice.sum()
    negatives = (~scores.had_notice).sum()
    roc_auc = (
        scores.risk.rank()[scores.had_notice].sum() - positives * (positives + 1) / 2
    ) / (positives * negatives)
    assert roc_auc >= 0.75 and scores.risk.between(0, 1).all()

    pre_cutoff_df = enriched_df.where(
        col("initial_posting_date_dt") < CUTOFF.isoformat()
    )
    training.train_product_risk(warehouse, pre_cutoff_df, *catalog, CUTOFF)
    saved_model_scores = dict(
        collect_rows(
            training.score_products(warehouse, pre_cutoff_df, *catalog, CUTOFF)
        )
    )
    assert saved_model_scores == pytest.approx(
        dict(zip(scores.product_ndc, scores.risk)), rel=1e-8
    )


def test_duration_model_beats_median_baseline_without_leakage(
    spark, sample_dir, warehouse
):
    enriched_df = notices_with_products(spark, sample_dir)
    predictions = training.train_duration(warehouse, enriched_df, CUTOFF).toPandas()
    training_durations = run_sql(
        sample_dir, f"{DURATIONS_SQL} AND update_date_dt < '{CUTOFF}'"
    )
    median = statistics.median(days for _, days in collect_rows(training_durations))
    mae = (predictions.actual_days - predictions.predicted_days).abs().mean()
    assert mae <= 0.85 * (predictions.actual_days - median).abs().mean()

    end_date = col("update_date_dt")
    is_held_out = (end_date >= CUTOFF.isoformat()) & (
        end_date >= col("initial_posting_date_dt")
    )
    perturbed_df = enriched_df.withColumn(
        "update_date_dt", when(is_held_out, end_date + 500).otherwise(end_date)
    )
    rerun_df = training.train_duration(warehouse, perturbed_df, CUTOFF).drop(
        "actual_days"
    )
    assert dict(collect_rows(rerun_df)) == pytest.approx(
        dict(zip(predictions.shortage_id, predictions.predicted_days)), rel=1e-8
    )
    assert (
        training.score_current_notices(warehouse, enriched_df)
        .agg(F.min("predicted_days"))
        .first()[0]
        > 0
    )


def test_scoring_requires_saved_model(spark, tiny_dir, warehouse):
    with pytest.raises(LookupError, match="duration_model"):
        training.score_current_notices(
            warehouse, notices_with_products(spark, tiny_dir)
        )


def test_category_model_is_accurate_and_ignores_case_and_holdout_labels(
    spark, sample_dir, warehouse
):
    enriched_df = notices(spark, sample_dir)
    predictions_df = training.train_category(warehouse, enriched_df, CUTOFF)
    assert (
        predictions_df.agg(
            avg((col("known_category") == col("predicted_category")).cast("int"))
        ).first()[0]
        >= 0.7
    )

    is_held_out = col("initial_posting_date_dt") >= CUTOFF.isoformat()
    perturbed_columns = {
        "shortage_generic_name": upper("shortage_generic_name"),
        "therapeutic_category": when(is_held_out, "['Other']").otherwise(
            col("therapeutic_category")
        ),
    }
    rerun_df = training.train_category(
        warehouse, enriched_df.withColumns(perturbed_columns), CUTOFF
    )
    assert_same_rows(
        rerun_df.drop("known_category"), predictions_df.drop("known_category")
    )


def test_segments_have_low_within_cluster_variance(spark, sample_dir):
    companies = estimates.cluster_manufacturers(spark, sample_dir).toPandas()
    features = companies[list(segments.SHARE_COLUMNS)].assign(
        size=companies.notices.map(math.log)
    )
    features = (features - features.mean()) / features.std()
    within_cluster_sse = (
        ((features - features.groupby(companies.segment).transform("mean")) ** 2)
        .to_numpy()
        .sum()
    )
    assert (
        set(companies.segment) == set(range(5))
        and within_cluster_sse <= 0.65 * (features**2).to_numpy().sum()
    )


def test_forecast_is_no_worse_than_prior_year_mean(spark, large_dir):
    forecasts = estimates.forecast_new_shortages(spark, large_dir).toPandas()
    monthly_mean_sql = f"""{WITH_NOTICES} SELECT {CATEGORY_SQL}, count(*) / 12 FROM notices
    WHERE initial_posting_date_dt BETWEEN '2024-07-01' AND '2025-06-30' GROUP BY 1"""
    baseline = forecasts.category.map(
        dict(collect_rows(run_sql(large_dir, monthly_mean_sql)))
    ).fillna(0)
    assert (forecasts.forecast - forecasts.actual).abs().sum() <= (
        baseline - forecasts.actual
    ).abs().sum()


def test_forecast_does_not_use_future_data(spark, tiny_dir):
    enriched_df = notices(spark, tiny_dir)
    cutoff = date(2025, 7, 1)
    pre_cutoff_df = enriched_df.where(
        col("initial_posting_date_dt") < cutoff.isoformat()
    )
    assert_same_rows(
        *(
            forecast.forecast_new_shortages(df, cutoff).drop("actual")
            for df in (enriched_df, pre_cutoff_df)
        )
    )


def test_themes_group_by_cause_and_ignore_trailing_boilerplate(spark):
    company_counts_by_cause = {
        "The sterilizer broke down": 3,
        "Freight waits at customs": 2,
        "Demand doubled": 1,
    }
    suffixes = [
        "",
        ".",
        "; hospitals and clinics are served first until further notice",
        ". Expect weekly releases",
    ]
    records = [
        {
            "record_no": 0,
            "shortage_reason": cause + suffix,
            "company_name": f"Company {company}",
        }
        for cause, company_count in company_counts_by_cause.items()
        for company in range(company_count)
        for suffix in suffixes
    ]
    records += [
        {"record_no": 0, "shortage_reason": reason}
        for reason in (None, "N/A", "?", "the")
    ]
    themes_df = themes.extract_reason_themes(
        make_df(spark, "shortage_records", *records)
    )
    assert_same_rows(
        themes_df,
        [
            (1, "sterilizer, broke", "The sterilizer broke down", 12, 3),
            (2, "customs, freight, waits", "Freight waits at customs", 8, 2),
            (3, "doubled, demand", "Demand doubled", 4, 1),
        ],
    )


def test_themes_account_for_every_reason(spark, sample_dir, empty_dir):
    result = estimates.shortage_reason_themes(
        spark, sample_dir, max_themes=8
    ).toPandas()
    assert [(result.notices.sum(),)] == collect_rows(
        run_sql(sample_dir, "SELECT count(shortage_reason) FROM shortage_records")
    )
    assert list(result.theme) == list(range(1, 9))
    assert estimates.shortage_reason_themes(spark, empty_dir).isEmpty()
