"""Company analytics: scorecards, corporate groups, and the correlation of portfolio size with shortage rate."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    coalesce,
    col,
    count_distinct,
    covar_pop,
    desc,
    explode,
    get,
    isnotnull,
    lit,
    log,
    percentile,
    regr_intercept,
    regr_slope,
    stddev_pop,
    try_divide,
    when,
    zeroifnull,
)

from rxgap.analytics.analyses import company_portfolios, days_active
from rxgap.analytics.views import current_manufacturer_risk
from rxgap.functions.classify import PACKAGE_TYPES, is_branded, is_current
from rxgap.functions.text import fold, is_blank
from rxgap.operators.graph import connected_components
from rxgap.operators.joins import lookup_join
from rxgap.sources.scratch import materialize


def manufacturer_scorecard(enriched: DataFrame, as_of: date | None = None) -> DataFrame:
    """Return exposure, risk rank, median shortage ages and top package type per company with current shortages."""
    exposure = materialize(
        current_manufacturer_risk(enriched).toDF("company_name", "packages", "products")
    )
    # N notices yield fewer than sqrt(2N) distinct package counts, so this unpartitioned window stays small.
    preceding_window = Window.orderBy(desc("packages")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    rank = 1 + coalesce(F.sum("count").over(preceding_window), lit(0))
    ranks = (
        exposure.groupBy("packages").count().select("packages", rank.alias("risk_rank"))
    )

    ranked = lookup_join(exposure, ranks, "packages").withColumn(
        "company", fold("company_name")
    )
    return ranked.join(_aggregate_company_shortages(enriched, as_of), "company").select(
        "company_name",
        "notices",
        "packages",
        "products",
        "risk_rank",
        "branded_median_days",
        "generic_median_days",
        "top_package_type",
    )


def _aggregate_company_shortages(enriched: DataFrame, as_of: date | None) -> DataFrame:
    """Compute the current notice count, median shortage ages and top package type per company.

    Notices are pre-aggregated by age in days, so the date range bounds the input to each company's medians.
    """
    package_type = when(
        isnotnull("package_description"), PACKAGE_TYPES.classify("package_description")
    )
    histogram = (
        enriched.filter(is_current())
        .groupBy(
            fold("company_name").alias("company"),
            days_active(as_of).alias("age"),
            is_branded().alias("branded"),
            package_type.alias("container"),
        )
        .count()
    )
    age = col("age")
    branded = col("branded")
    count = col("count")
    labels = PACKAGE_TYPES.labels
    type_counts = array(
        *(F.sum(when(col("container") == label, count)) for label in labels)
    )
    top_type_index = array_position(type_counts, array_max(type_counts)).cast("int") - 1
    return histogram.groupBy("company").agg(
        F.sum(count).alias("notices"),
        percentile(when(branded, age), 0.5, count).alias("branded_median_days"),
        percentile(when(~branded, age), 0.5, count).alias("generic_median_days"),
        get(lit(labels), top_type_index).alias("top_package_type"),
    )


def company_groups(enriched: DataFrame) -> DataFrame:
    """Find corporate groups as connected components, linking each reporting company to the product's labeler."""
    edge_columns = {"source": "company_name", "target": "manufacturer"}
    cleaned = enriched.withColumns(
        {name: when(~is_blank(name), col(name)) for name in edge_columns.values()}
    )
    edges = cleaned.select(*edge_columns.values(), "package_ndc").distinct()
    edges = materialize(
        edges.withColumns(
            {endpoint: fold(name) for endpoint, name in edge_columns.items()}
        )
    )
    components = connected_components(edges.select(*edge_columns).dropna())

    def with_group_id(df: DataFrame) -> DataFrame:
        return lookup_join(df, components, "node").withColumn(
            "family", coalesce("component", "node")
        )

    raw_names = edges.select(
        explode(array(*edge_columns.values())).alias("name")
    ).dropna()
    names = with_group_id(
        raw_names.groupBy(fold("name").alias("node")).agg(F.min("name").alias("name"))
    )
    reported_packages = with_group_id(
        edges.select(col("source").alias("node"), "package_ndc").dropna()
    )
    group_sizes = names.groupBy("family").agg(
        F.min("name").alias("group_name"), F.count("*").alias("group_size")
    )
    package_counts = reported_packages.groupBy("family").agg(
        count_distinct("package_ndc").alias("packages")
    )
    return lookup_join(
        names, group_sizes.join(package_counts, "family", "left"), "family"
    ).select(
        "name",
        "group_name",
        "group_size",
        zeroifnull("packages").alias("group_packages"),
    )


def portfolio_size_effect(enriched: DataFrame, products: DataFrame) -> DataFrame:
    """Compute the least-squares fit and correlation of company shortage rate against log portfolio size."""
    points = company_portfolios(enriched, products).select(
        log("total_ndc_portfolio").alias("x"),
        (100 * col("products_with_shortages") / col("total_ndc_portfolio")).alias("y"),
    )
    x_varies = F.min("x") < F.max("x")
    y_varies = F.min("y") < F.max("y")
    correlation = try_divide(covar_pop("x", "y"), stddev_pop("x") * stddev_pop("y"))
    return points.agg(
        F.count("*").alias("companies"),
        when(x_varies, regr_slope("y", "x")).alias("slope"),
        when(x_varies, regr_intercept("y", "x")).alias("intercept"),
        when(x_varies & y_varies, correlation).alias("correlation"),
    )
