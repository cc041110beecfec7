"""Helpers for building small test corpora from synthetic text."""

import random
import re
import string
from collections.abc import Hashable, Iterable, Mapping
from fractions import Fraction
from itertools import combinations

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

_RNG = random.Random(0)
VOCABULARY = [
    "".join(_RNG.choices(string.ascii_lowercase, k=_RNG.randint(2, 8)))
    for _ in range(3000)
]


def random_text(rng: random.Random, n_words: int) -> str:
    return " ".join(rng.choices(VOCABULARY, k=n_words))


def replace_random_words(rng: random.Random, text: str, n_edits: int) -> str:
    """Return `text` after `n_edits` random word substitutions."""
    words = text.split(" ")
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = rng.choice(VOCABULARY)
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a DataFrame of `texts` with sequential `doc_id` values starting at 0."""
    return spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")


def read_table_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def column_by_id(df: DataFrame, name: str) -> list:
    """Collect the values of one column, ordered by `doc_id`."""
    return [row[name] for row in sorted(df.collect(), key=lambda row: row.doc_id)]


def brute_force_components(sets: Mapping[Hashable, set], threshold: str) -> dict:
    """Map each key to the smallest key in its connected component.

    Two keys share an edge if the Jaccard similarity of their sets is at least `threshold`.
    """
    min_similarity, labels = Fraction(threshold), {key: key for key in sets}
    for a, b in combinations(sets, 2):
        overlap = len(sets[a] & sets[b])
        if (
            overlap
            and labels[a] != labels[b]
            and overlap >= min_similarity * len(sets[a] | sets[b])
        ):
            low, high = sorted((labels[a], labels[b]))
            labels = {
                key: low if label == high else label for key, label in labels.items()
            }
    return labels
