"""Normalize missing-value markers to null and drop rows with missing required values."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, lit, when

from orebook.functions.numbers import null_if_nan

# Strings that spreadsheet and DataFrame tools use for missing values when reading or writing CSV.
NA_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)


def _columns_of_type(df: DataFrame, *types: str) -> list[str]:
    return [name for name, data_type in df.dtypes if data_type in types]


def sentinel_to_null(
    df: DataFrame, sentinels: Sequence[str], columns: Sequence[str] | None = None
) -> DataFrame:
    """Replace exact sentinel matches with null in `columns` (default: all string columns)."""
    names = _columns_of_type(df, "string") if columns is None else columns
    literals = [lit(sentinel) for sentinel in sentinels]
    return df.withColumns(
        {name: when(~col(name).isin(literals), col(name)) for name in names}
    )


def na_tokens_to_null(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Replace `NA_TOKENS` with null, as a CSV round trip would."""
    return sentinel_to_null(df, NA_TOKENS, columns)


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column."""
    names = _columns_of_type(df, "float", "double")
    return df.withColumns({name: null_if_nan(name) for name in names})


def drop_incomplete(df: DataFrame, required_cols: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any required column. Empty strings do not count as missing.

    Unlike `dropna`, this filter can be pushed down to a Parquet scan.
    """
    return df.filter(reduce(and_, map(isnotnull, required_cols)))
