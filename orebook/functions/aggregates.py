"""Aggregates that are independent of partitioning. All support map-side partial aggregation."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    isnotnull,
    lit,
    min_by,
    negative,
    struct,
    when,
)

from orebook.functions import ColumnOrName
from orebook.functions.numbers import null_if_nan


def first_non_null(value: ColumnOrName, order_by: Sequence[ColumnOrName]) -> Column:
    """Return the first non-null value sorted by `order_by`, or null if the group has none."""
    return min_by(value, when(isnotnull(value), struct(*order_by)))


def sum_or_zero(value: ColumnOrName) -> Column:
    """Sum the values, ignoring null and NaN. Return 0 if no values remain."""
    return coalesce(F.sum(null_if_nan(value)), lit(0.0))


def most_frequent(value: ColumnOrName, count: ColumnOrName) -> Column:
    """Return the most frequent non-null value, given rows of distinct values and their counts.

    Ties go to the lowest value.
    """
    return first_non_null(value, [negative(count), value])
