"""Test that every operator handles empty input and preserves extra columns of any name."""

from functools import partial

import pytest
from pyspark.sql.functions import lit

from orebook.llm import (
    exact_dedup,
    line_dedup,
    near_dedup,
    quality,
    tokenization,
    toxicity,
)
from orebook.llm.html_extraction import extract_main_text
from orebook.llm.mixing import mix_sources
from orebook.llm.personal_data import find_personal_data
from orebook.llm.queries import source_weights
from orebook.llm.secret_scan import find_secrets

DOCS_SCHEMA = "doc_id bigint, text string, lang string, source string"
INTERNAL_COLUMN_NAMES = (
    "id node root document unit size copies counts fences group line digest sha count a.b"
    " _key _VALUE _digest __digest _salt _slices _hot _group _copies _dropped _lines _counts"
).split()
TEXT = "one two three four five six seven eight nine ten eleven"


def drop_toxic(docs):
    labels = docs.select("doc_id", lit(0).alias("toxic"))
    model = toxicity.fit_toxicity(docs, labels, rates=toxicity.FtrlParams(l1=0.1))
    return toxicity.drop_toxic(docs, model)


# Each entry is (operator, columns it adds).
OPERATORS = {
    "toxicity": (drop_toxic, []),
    "mixing": (lambda docs: mix_sources(docs, source_weights(docs)), []),
    "exact_copies": (exact_dedup.drop_exact_duplicates, []),
    "exact_groups": (
        exact_dedup.mark_exact_duplicates,
        ["keep_id", "group_size", "kept"],
    ),
    "html": (partial(extract_main_text, html_col="text", text_col="main"), ["main"]),
    "personal_data": (find_personal_data, ["spans"]),
    "tokens": (
        lambda docs: tokenization.decode_ids(tokenization.encode_texts(docs)),
        ["token_ids", "decoded"],
    ),
    "quality": (
        lambda docs: quality.drop_low_quality(docs, quality.fit_outlier_bounds(docs)),
        [],
    ),
    "lines": (line_dedup.drop_duplicate_lines, ["removed"]),
    "secrets": (find_secrets, ["spans"]),
    "near_copies": (near_dedup.drop_near_duplicates, []),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_input_returns_empty_output(spark, name):
    operator, added_cols = OPERATORS[name]
    docs = spark.createDataFrame([], DOCS_SCHEMA)
    result = operator(docs)
    assert result.columns == docs.columns + added_cols
    assert result.collect() == []


@pytest.mark.parametrize("name", OPERATORS)
def test_preserves_extra_columns_and_overwrites_output_columns(spark, name):
    operator, added_cols = OPERATORS[name]
    rows = [(1, TEXT, "en", "a"), (1, TEXT, "en", "a"), (2, "", None, "a"), (None,) * 4]
    invalid_utf8 = spark.sql("SELECT 3, string(X'61FF'), 'en', 'a'")
    extra_cols = dict.fromkeys([*INTERNAL_COLUMN_NAMES, "kept", *added_cols], "mine")
    docs = spark.createDataFrame(rows, DOCS_SCHEMA).union(invalid_utf8)
    docs = docs.withColumns(
        {column: lit(value) for column, value in extra_cols.items()}
    )
    result = operator(docs)
    assert result.columns == docs.columns
    first_row, *_ = result.drop("text").collect()
    assert {column for column in extra_cols if first_row[column] != "mine"} == set(
        added_cols
    )
