"""Rounded means and percentages.

Division uses decimal arithmetic so that ties such as 1.005 are represented exactly and round away from zero.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import try_divide

from rxgap.functions.columns import ColumnOrName, as_column


def rounded_ratio(
    numerator: ColumnOrName, denominator: ColumnOrName, scale: int
) -> Column:
    """Return the ratio of two integers rounded to ``scale`` decimal places, or null if the denominator is 0."""
    ratio = try_divide(as_column(numerator).cast("decimal(19,0)"), denominator)
    return F.round(ratio, scale).cast("double")


def safe_percent(count: ColumnOrName, total: ColumnOrName, scale: int = 2) -> Column:
    """Return ``count`` as a percentage of ``total``, or null if ``total`` is 0."""
    return rounded_ratio(as_column(count).cast("bigint") * 100, total, scale)


def rounded_mean(values: ColumnOrName, scale: int) -> Column:
    """Aggregate function: return the mean of an integer column rounded to ``scale`` decimal places."""
    return rounded_ratio(F.sum(values), F.count(values), scale)
