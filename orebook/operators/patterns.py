"""Extract regex capture groups into columns or rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    col,
    lit,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    when,
)


def extract_groups(
    df: DataFrame, column: str, pattern: str, names: Sequence[str]
) -> DataFrame:
    """Add the first match's capture groups as the columns `names`; all null if nothing matches."""
    has_match = col(column).rlike(pattern)
    return df.withColumns(
        {
            name: when(has_match, regexp_extract(column, pattern, group))
            for group, name in enumerate(names, start=1)
        }
    )


def extract_all(
    df: DataFrame, column: str, pattern: str, names: Sequence[str]
) -> DataFrame:
    """Explode `column` into one row per regex match.

    `column` is replaced by the match's 0-based `position` and its capture groups as `names`.
    """
    groups = [
        regexp_extract_all(column, lit(pattern), group).alias(name)
        for group, name in enumerate(names, start=1)
    ]
    other_cols = [name for name in df.columns if name != column]
    matches = posexplode(arrays_zip(*groups)).alias("position", "_match")
    return df.select(*other_cols, matches).select(*other_cols, "position", "_match.*")
