"""Monthly forecasts of new notices per therapeutic category.

Each forecast extrapolates the trailing 12-month mean using half of the year-over-year trend. Halving the
trend, as in the theta method (Hyndman and Billah, 2003), avoids over-extrapolating temporary growth. Only
three sums are needed per category, so any number of categories can be forecast in one pass.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    greatest,
    isnotnull,
    lit,
    months_between,
    posexplode,
    trunc,
    when,
)

from rxgap.functions.dates import reporting_day
from rxgap.functions.text import first_item

TREND_DAMPING = 0.5

# The trailing 12-month mean is centered this many months before the first forecast month.
_MEAN_AGE_MONTHS = 6.5


def forecast_new_shortages(
    enriched: DataFrame, first_month: date, horizon_months: int = 6
) -> DataFrame:
    """Return monthly forecast and actual counts from ``first_month`` for each category with earlier postings."""
    origin = trunc(reporting_day(first_month), "month")
    monthly_counts = enriched.groupBy(
        first_item("therapeutic_category").alias("category"),
        months_between(trunc("initial_posting_date_dt", "month"), origin)
        .cast("int")
        .alias("offset"),
    ).count()

    def count_postings(start_offset: int, end_offset: int) -> Column:
        return F.sum(
            when(
                col("offset").between(start_offset, end_offset), col("count")
            ).otherwise(0)
        )

    category_stats = (
        monthly_counts.groupBy("category")
        .agg(
            F.min("offset").alias("earliest"),
            (count_postings(-12, -1) / 12).alias("level"),
            (count_postings(-24, -13) / 12).alias("earlier_level"),
            array(
                *(count_postings(offset, offset) for offset in range(horizon_months))
            ).alias("actuals"),
        )
        .filter(isnotnull("category") & (col("earliest") < 0))
    )
    trend = TREND_DAMPING * (col("level") - col("earlier_level")) / 12
    forecast = greatest(
        col("level") + trend * (_MEAN_AGE_MONTHS + col("ahead")), lit(0.0)
    )
    return category_stats.select(
        "*", posexplode("actuals").alias("ahead", "actual")
    ).select(
        "category",
        add_months(origin, "ahead").alias("month"),
        "actual",
        forecast.alias("forecast"),
    )
