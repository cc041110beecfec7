"""Quality filtering with thresholds fitted per language and source instead of fixed cutoffs.

A word length that is unusual in English is normal in German, and symbols that indicate spam in
news are normal in code. Each signal is therefore sketched per group, and a document fails if it
lies far outside its group's quartiles. Unlike a percentile cutoff, this keeps a clean group intact.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    collect_list,
    expr,
    greatest,
    lit,
    map_from_entries,
    max_by,
    size,
    sqrt,
    struct,
    when,
)

from orebook.llm import batches, sketches
from orebook.llm.frames import attach_lookup_column, store, unique_column_name
from orebook.operators.joins import lookup_join

SYMBOL = r"[#*$%&|<>]"
# Words count as repeated if they are in an n-gram of this size that recurs in the text.
REPEAT_WINDOW = 5
# Base rules for all groups: a text fails with fewer words or a higher percentage of repeated words.
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capital_words",
    "n_letterless_words",
)


class QualitySignal(NamedTuple):
    """A ratio of two counts, with `min_spread` as a floor on its interquartile range (IQR).

    Without the floor, a single symbol would fail a text in a group where most texts have none.
    """

    part: str
    whole: str
    min_spread: float
    may_be_too_low: bool = False


SIGNALS = {
    "word_length": QualitySignal("word_chars", "n_words", 0.5, may_be_too_low=True),
    "symbols": QualitySignal("n_symbols", "word_chars", 0.01),
    "capitals": QualitySignal("n_capital_words", "n_words", 0.05),
    "letterless": QualitySignal("n_letterless_words", "n_words", 0.04),
    "duplicate_lines": QualitySignal("n_dup_lines", "n_lines", 0.2),
    "repetition": QualitySignal("n_repeat_words", "n_words", 0.06),
}


def evaluate_quality(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    group_cols: Sequence[str] = ("lang", "source"),
    tolerance: float = 3.0,
    min_group_size: int = 50,
) -> DataFrame:
    """Return each row's id, `COUNTS`, `base_failed`, `outliers` among `SIGNALS`, and `kept`.

    Texts are read once, and only their counts are stored, sketched and joined. A signal is an
    outlier if it is more than `tolerance` times the IQR beyond the quartiles; a value exactly on
    the bound passes. Null and empty texts have no words and fail the base rules. A null language
    or source forms its own group, and duplicate rows are each counted and returned.
    """
    counts_df = store(
        _compute_counts(docs, text_col, group_cols, col(id_col).alias("id"))
    )
    joined = lookup_join(
        counts_df, _compute_bounds(counts_df, min_group_size), ["group"], "left"
    )
    counts, bounds = col("counts"), col("fences")
    results = joined.select(
        col("id").alias(id_col),
        "counts.*",
        _fails_base_rules(counts).alias("base_failed"),
        _find_outlier_signals(counts, bounds, tolerance).alias("outliers"),
    )
    return results.withColumn("kept", ~col("base_failed") & (size("outliers") == 0))


def fit_outlier_bounds(
    docs: DataFrame,
    text_col: str = "text",
    group_cols: Sequence[str] = ("lang", "source"),
    min_group_size: int = 50,
) -> DataFrame:
    """Compute the quartiles of each signal per `group`, returned in the `fences` column.

    A group with fewer than `min_group_size` documents falls back to the merged sketch of its
    language, and then to that of the whole corpus.
    """
    return _compute_bounds(_compute_counts(docs, text_col, group_cols), min_group_size)


def drop_low_quality(
    docs: DataFrame,
    bounds: DataFrame,
    text_col: str = "text",
    group_cols: Sequence[str] = ("lang", "source"),
    tolerance: float = 3.0,
) -> DataFrame:
    """Return the passing rows unchanged. Only the base rules apply to groups not in `bounds`."""
    counts_col = unique_column_name(docs, "counts")
    bounds_col = unique_column_name(docs, "fences")
    joined = attach_lookup_column(
        docs, _group_key(group_cols), bounds, "group", "fences", bounds_col
    )
    with_counts = joined.withColumn(counts_col, text_counts(text_col))
    has_no_outliers = (
        size(_find_outlier_signals(col(counts_col), col(bounds_col), tolerance)) == 0
    )
    return with_counts.filter(
        ~_fails_base_rules(col(counts_col)) & has_no_outliers
    ).drop(counts_col, bounds_col)


def text_counts(text: Column | str) -> Column:
    """Return a struct of the `COUNTS` for a text. Blank lines are not counted."""
    fields = ", ".join(f"{name} bigint" for name in COUNTS)
    return batches.map_texts(text, _count_texts, f"struct<{fields}>")


def _group_key(group_cols: Sequence[str]) -> Column:
    return array(*(col(name).cast("string") for name in group_cols)).cast(
        "array<string>"
    )


def _compute_counts(
    docs: DataFrame, text_col: str, group_cols: Sequence[str], *extra_cols: Column
) -> DataFrame:
    counts = text_counts(text_col).alias("counts")
    return docs.select(*extra_cols, _group_key(group_cols).alias("group"), counts)


def _ratio(counts: Column, signal: QualitySignal) -> Column:
    return counts[signal.part] / greatest(counts[signal.whole], lit(1))


def _compute_bounds(counts_df: DataFrame, min_group_size: int) -> DataFrame:
    values = {name: _ratio(col("counts"), signal) for name, signal in SIGNALS.items()}
    values["n_words"] = col("counts.n_words").cast("double")
    signals = counts_df.withColumns(values).unpivot(
        "group", list(values), "signal", "value"
    )
    group_sketches = store(sketches.sketch(signals, ["group", "signal"], "value"))

    # A scope is a prefix of the group key: the corpus, a language, or a language and a source.
    exploded_scopes = expr(
        "explode(transform(sequence(0, size(group)), n -> slice(group, 1, n)))"
    )
    merged = sketches.merge(
        group_sketches.withColumn("scope", exploded_scopes), ["scope", "signal"]
    )
    quartiles = {"low": 0.25, "median": 0.5, "high": 0.75}
    by_signal = map_from_entries(collect_list(struct("signal", struct(*quartiles))))
    scope_bounds = (
        sketches.quantiles(merged, ["scope", "signal"], quartiles)
        .filter((col("n") >= min_group_size) | (size("scope") == 0))
        .groupBy("scope")
        .agg(by_signal.alias("fences"))
    )
    groups = (
        group_sketches.select("group").distinct().withColumn("scope", exploded_scopes)
    )
    most_specific = max_by("fences", size("scope")).alias("fences")
    return store(
        lookup_join(groups, store(scope_bounds), ["scope"])
        .groupBy("group")
        .agg(most_specific)
    )


def _fails_base_rules(counts: Column) -> Column:
    is_repetitive = (
        100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * counts["n_words"]
    )
    return (counts["n_words"] < MIN_WORDS) | is_repetitive


def _find_outlier_signals(counts: Column, bounds: Column, tolerance: float) -> Column:
    """Return the names of the signals that fall outside their bounds.

    Ratios are noisier in short texts, so the bounds widen like the standard error of a mean.
    """
    length_factor = bounds["n_words"]["median"] / greatest(counts["n_words"], lit(1))
    iqr_multiplier = tolerance * sqrt(greatest(length_factor, lit(1.0)))
    outliers = []
    for name, signal in SIGNALS.items():
        value = _ratio(counts, signal)
        q1 = bounds[name]["low"]
        q3 = bounds[name]["high"]
        excess = (
            greatest(value - q3, q1 - value) if signal.may_be_too_low else value - q3
        )
        iqr = greatest(q3 - q1, lit(signal.min_spread))
        outliers.append(when(excess > iqr_multiplier * iqr, name))
    return array_compact(array(*outliers))


def _count_texts(texts: pa.Array) -> pa.Array:
    def count_per_text(
        rows: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(rows, weights, minlength=len(texts)).astype(np.int64)

    def sum_over_words(vocab_values: pa.Array) -> np.ndarray:
        return count_per_text(words.rows, np.asarray(vocab_values)[words.codes])

    words = batches.split_words(texts)
    lines = batches.dictionary_encode_tokens(pc.split_pattern(texts, "\n"))
    has_word = ~np.asarray(pc.ascii_is_space(lines.vocabulary), bool)[lines.codes]
    n_lines = count_per_text(lines.rows[has_word])
    distinct_line_rows, _ = batches.distinct_pairs(
        lines.rows[has_word], lines.codes[has_word]
    )
    counts = {
        "n_words": count_per_text(words.rows),
        "word_chars": sum_over_words(pc.utf8_length(words.vocabulary)),
        "n_symbols": sum_over_words(pc.count_substring_regex(words.vocabulary, SYMBOL)),
        "n_dup_lines": n_lines - count_per_text(distinct_line_rows),
        "n_repeat_words": count_per_text(words.rows[_in_repeated_window(words)]),
        "n_lines": n_lines,
        "n_capital_words": sum_over_words(pc.utf8_is_upper(words.vocabulary)),
        "n_letterless_words": sum_over_words(
            pc.invert(pc.match_substring_regex(words.vocabulary, r"\pL"))
        ),
    }
    return pa.StructArray.from_arrays([counts[name] for name in COUNTS], COUNTS)


def _in_repeated_window(words: batches.EncodedWords) -> np.ndarray:
    starts, windows = batches.word_shingles(words, REPEAT_WINDOW)
    window_ids = batches.factorize_rows(np.column_stack((words.rows[starts], windows)))
    repeated_starts = starts[np.bincount(window_ids)[window_ids] > 1]
    is_repeated = np.zeros(len(words.codes), bool)
    is_repeated[repeated_starts[:, None] + np.arange(REPEAT_WINDOW)] = True
    return is_repeated
