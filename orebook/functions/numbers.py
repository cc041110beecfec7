"""NaN-safe expressions on doubles. Spark sorts NaN above all numbers and propagates it in sums."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, nanvl

from orebook.functions import ColumnOrName, as_column


def null_if_nan(value: ColumnOrName) -> Column:
    """Replace NaN with null."""
    return nanvl(value, lit(None))


def zero_if_missing(value: ColumnOrName) -> Column:
    """Replace null and NaN with 0."""
    return coalesce(null_if_nan(value), lit(0.0))


def is_positive(value: ColumnOrName) -> Column:
    """Return whether the value is finite and greater than 0."""
    value = as_column(value)
    return (value > 0) & (value < math.inf)
