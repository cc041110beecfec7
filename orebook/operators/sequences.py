"""Forward fill by key without shuffling all of a key's rows into a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import coalesce, isnotnull, last, max_by, struct, when


def forward_fill(
    df: DataFrame,
    output_col: str,
    value: Column,
    keys: Sequence[str],
    order: Sequence[str],
    period: Column,
) -> DataFrame:
    """Add `output_col`, the last non-null `value` in preceding rows with the same non-null key.

    `period` (e.g. the day) must be non-decreasing in `order`. Values are filled within each period
    and carried across periods by one summary row each, so no window holds all rows of a key.
    `df` is read twice and should be materialized.
    """
    period_keys = [*keys, "_period"]
    period_df = df.withColumns({"_period": period, "_value": value})
    closing_value = max_by("_value", when(isnotnull("_value"), struct(*order)))
    last_before_period = _last_preceding_value(
        Window.partitionBy(*keys).orderBy("_period")
    )
    last_in_period = _last_preceding_value(
        Window.partitionBy(*period_keys).orderBy(*order)
    )
    opening_df = (
        period_df.groupBy(*period_keys)
        .agg(closing_value.alias("_value"))
        .select(*period_keys, last_before_period.alias("_opening"))
    )
    fill_value = coalesce(last_in_period, "_opening")
    return period_df.join(opening_df, period_keys).select(
        *df.columns, fill_value.alias(output_col)
    )


def _last_preceding_value(window: WindowSpec) -> Column:
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    return last("_value", ignorenulls=True).over(preceding_window)
