"""Normalization and fuzzy matching of holder names."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, length, lit, trim

from orebook.functions.aggregates import most_frequent
from orebook.functions.text import name_key
from orebook.operators.joins import lookup_join
from orebook.operators.missing import NA_TOKENS
from orebook.operators.similarity import edit_distance_pairs
from orebook.register import PLACEHOLDER
from orebook.runtime import materialize

# Shorter names produce too many false positives in edit-distance matching.
MIN_COMPARED_LENGTH = 10
MAX_EDIT_DISTANCE = 2


def is_holder_name() -> Column:
    """Check that `nome` is not blank, the placeholder or an NA token."""
    return (trim("nome") != "") & ~col("nome").isin(PLACEHOLDER, *NA_TOKENS)


def holder_spellings(records: DataFrame) -> DataFrame:
    """Map names that differ only in case, accents, punctuation or spacing to a canonical name."""
    names = records.groupBy("nome").agg(count("*").alias("n_records"))
    spellings = with_canonical_spelling(names.withColumn("name_key", name_key("nome")))
    return spellings.select(
        "nome", "name_key", "usual_nome", "n_spellings", "n_records"
    )


def with_canonical_spelling(names: DataFrame) -> DataFrame:
    """Add `usual_nome` and `n_spellings` per key to distinct (nome, name_key, n_records) rows.

    Names with an empty or placeholder key are dropped. The input is materialized first, as the
    filter would otherwise be pushed down and compute the key for every record.
    """
    valid_names = materialize(names).filter(
        ~col("name_key").isin("", name_key(lit(PLACEHOLDER)))
    )
    canonical = valid_names.groupBy("name_key").agg(
        most_frequent("nome", "n_records").alias("usual_nome"),
        count("*").alias("n_spellings"),
    )
    return lookup_join(valid_names, canonical, ["name_key"])


def similar_holder_names(records: DataFrame) -> DataFrame:
    """Find likely misspellings: all pairs of names within an edit distance of two."""
    names = records.select("nome").filter(length("nome") >= MIN_COMPARED_LENGTH)
    return edit_distance_pairs(names, MAX_EDIT_DISTANCE).toDF(
        "nome_a", "nome_b", "n_edits"
    )
