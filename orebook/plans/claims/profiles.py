"""Profile raw records for missing values, mojibake, claim sizes and frequent holders."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    inline,
    length,
    lit,
    percentile_approx,
    trim,
    when,
)

from orebook.functions.encoding import repair_mojibake
from orebook.functions.numbers import is_positive
from orebook.register import PLACEHOLDER, TEXT_FIELDS
from orebook.runtime import run_concurrently

PERCENTILES = (10, 25, 50, 75, 90, 99)


def column_profile(raw: DataFrame, columns: Sequence[str] = TEXT_FIELDS) -> DataFrame:
    """Compute null, placeholder, blank and distinct counts and max length per state and column.

    Cells are pre-aggregated by value, so each check runs once per distinct value.
    """
    value = col("value")
    checks = {
        "null": value.isNull(),
        "placeholder": value == PLACEHOLDER,
        "blank": trim(value) == "",
    }
    return (
        raw.unpivot("uf", list(columns), "column_name", "value")
        .groupBy("uf", "column_name", "value")
        .count()
        .groupBy("uf", "column_name")
        .agg(
            F.sum("count").alias("n_rows"),
            *(
                F.sum(when(condition, col("count")).otherwise(0)).alias(f"n_{name}")
                for name, condition in checks.items()
            ),
            count(value).alias("n_distinct"),
            F.max(length(value)).alias("max_chars"),
        )
    )


def find_mojibake_cells(
    raw: DataFrame, columns: Sequence[str] = TEXT_FIELDS
) -> DataFrame:
    """Return cells whose UTF-8 text was decoded as ISO-8859-1, with their repaired values.

    Garbled placeholders matter most, because cleaning treats them as valid values.
    """
    return (
        raw.unpivot("rec_id", list(columns), "column_name", "original")
        .withColumn("repaired", repair_mojibake("original"))
        .filter("repaired IS NOT NULL")
        .withColumn("is_placeholder", col("repaired") == PLACEHOLDER)
    )


def area_quantiles(
    raw: DataFrame, percentiles: Sequence[int] = PERCENTILES, rank_error: float = 0.001
) -> DataFrame:
    """Estimate percentiles of positive claim areas per substance using mergeable sketches.

    Each `area_ha` is an observed value with a relative rank error of at most `rank_error`.
    """
    fractions = [percentile / 100 for percentile in percentiles]
    approx_quantiles = percentile_approx("area_ha", fractions, int(1 / rank_error))
    return (
        raw.filter(is_positive("area_ha") & (col("subs") != PLACEHOLDER))
        .groupBy("subs")
        .agg(count("*").alias("n_records"), approx_quantiles.alias("area_ha"))
        .withColumn("pct", lit(list(percentiles)))
        .select("subs", "n_records", inline(arrays_zip("pct", "area_ha")))
        .select("subs", "pct", "n_records", "area_ha")
    )


def frequent_holders(raw: DataFrame, one_in: int = 200) -> DataFrame:
    """Return record counts for holders that appear in at least one in `one_in` named records.

    A fixed-size sketch finds a superset of the frequent holders. A second pass counts only those
    candidates, which avoids shuffling the long tail of names.
    """
    names = raw.select("nome").filter(~col("nome").isin("", PLACEHOLDER))
    frequent_items = names.freqItems(["nome"], support=1 / (one_in + 1))
    (candidates,), total = run_concurrently(
        raw.sparkSession, frequent_items.first, names.count
    )
    return (
        names.filter(col("nome").isin(candidates))
        .groupBy("nome")
        .agg(count("*").alias("n_records"))
        .filter(col("n_records") * one_in >= total)
    )
