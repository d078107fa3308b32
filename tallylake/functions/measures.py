"""Shared report measures: sums, monetary values and ratios."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, when

from tallylake.functions import ColumnLike, as_column


def total(value: ColumnLike, where: Column | None = None) -> Column:
    """Sum the non-null values, optionally filtered by ``where``; 0 if there are none."""
    if where is not None:
        value = when(where, as_column(value))
    return coalesce(F.sum(value), lit(0))


def monetary_value(units: ColumnLike, price: ColumnLike = "price") -> Column:
    """Multiply units by price, casting to long to avoid 32-bit integer overflow."""
    return as_column(units).cast("long") * as_column(price)


def safe_ratio(numerator: ColumnLike, denominator: ColumnLike) -> Column:
    """Divide ``numerator`` by ``denominator``; null unless ``denominator`` is positive."""
    denominator = as_column(denominator)
    return as_column(numerator) / when(denominator > 0, denominator)
