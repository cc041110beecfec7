"""A toxicity classifier: FTRL logistic regression over hashed word n-grams and skip-grams.

Models are trained in parallel on shards of the labelled texts, and their sparse weights are
averaged. The resulting model is small enough to broadcast, so scoring needs no shuffle.
"""

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    make_valid_utf8,
    octet_length,
    pmod,
    xxhash64,
)

from orebook.llm import batches
from orebook.llm.frames import store, text_or_empty
from orebook.llm.ftrl import Ftrl, FtrlParams, sigmoid

# Unigrams and term pairs each hash into 2**SLOT_BITS slots; the last slot is the bias. This
# bounds the model size.
SLOT_BITS = 21
BIAS_SLOT = 2 << SLOT_BITS
# Term pairs are bigrams and skip-grams that skip up to this many terms.
MAX_SKIP = 2
# Feature values relative to 1 for a unigram. Pairs are down-weighted as they are many and noisy.
PAIR_VALUE = 0.3
BIAS_VALUE = 3.0
# The sample size is capped because the sampled labels are broadcast.
MAX_EXAMPLES_LIMIT = 5_000_000


class ToxicityModel(NamedTuple):
    """A sparse weight vector, stored as parallel arrays of feature slots and weights."""

    slots: np.ndarray
    weights: np.ndarray


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    max_examples: int = 50_000,
    shard_bytes: int = 48 << 20,
    epochs: int = 8,
    rates: FtrlParams = FtrlParams(),
) -> ToxicityModel:
    """Train on the full text of at most `max_examples` labelled documents, sampled by hash.

    Each task holds the features for about `shard_bytes` of text. Null labels and ids are ignored,
    and a document with conflicting labels counts as toxic. Examples are deduplicated so that
    repeated texts do not dominate training. With no examples, every score is 0.5.
    """
    if not 0 < max_examples <= MAX_EXAMPLES_LIMIT:
        raise ValueError(f"max_examples must be from 1 to {MAX_EXAMPLES_LIMIT}")
    sampled_labels = (
        labels.select(
            col(id_col).alias("id"), col(label_col).cast("boolean").alias("label")
        )
        .dropna()
        .groupBy("id")
        .agg(F.max("label").alias("label"))
        .orderBy(xxhash64("id"), "id")
        .limit(max_examples)
    )
    text = make_valid_utf8(text_or_empty(text_col))
    texts = docs.select(col(id_col).alias("id"), text.alias("text"))
    examples = store(
        texts.join(broadcast(sampled_labels), "id").select("text", "label").distinct()
    )
    n_bytes = examples.agg(F.sum(octet_length("text"))).first()[0] or 1
    n_shards = math.ceil(n_bytes / shard_bytes)
    example_hash = xxhash64("text", "label")
    weights = (
        examples.repartitionById(n_shards, pmod(example_hash, n_shards).cast("int"))
        .sortWithinPartitions(example_hash)
        .mapInArrow(partial(_train_shard, epochs, rates), "slot bigint, weight double")
        .groupBy("slot")
        .agg((F.sum("weight") / n_shards).alias("weight"))
        .toArrow()
        .sort_by("slot")
    )
    return ToxicityModel(weights["slot"].to_numpy(), weights["weight"].to_numpy())


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    text_col: str = "text",
    score_col: str = "score",
) -> DataFrame:
    """Add a toxicity probability column. Each row is scored independently on its full text.

    Texts that are null, empty or have no letters or digits get the bias-only score.
    """
    return docs.withColumn(score_col, _build_score_column(docs, model, text_col))


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    text_col: str = "text",
    threshold: float = 0.5,
) -> DataFrame:
    """Return the rows that score below `threshold`, unchanged. An empty model keeps all rows."""
    return (
        docs.filter(_build_score_column(docs, model, text_col) < threshold)
        if len(model.slots)
        else docs
    )


def _build_score_column(docs: DataFrame, model: ToxicityModel, text_col: str) -> Column:
    model_bc = docs.sparkSession.sparkContext.broadcast(tuple(model))
    return batches.map_texts(text_col, partial(_score_batch, model_bc), "double")


def _score_batch(model: Broadcast, texts: pa.Array) -> pa.Array:
    model_slots, weights = model.value
    contributions = np.bincount(
        model_slots, weights * _feature_values(model_slots), minlength=BIAS_SLOT + 1
    )
    row_indices, slots = hashed_features(texts)
    return pa.array(sigmoid(np.bincount(row_indices, contributions[slots])))


def _train_shard(
    epochs: int, rates: FtrlParams, shard: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    examples, labels = [], []
    for batch in shard:
        labels += batch["label"].to_pylist()
        for chunk in batches.chunks(pc.binary_length(batch["text"])):
            row_indices, slots = hashed_features(batch["text"][chunk])
            examples += np.split(
                slots.astype(np.int32), np.flatnonzero(np.diff(row_indices)) + 1
            )
    optimizer = Ftrl(BIAS_SLOT + 1, rates)
    rng = np.random.default_rng(0)
    for _ in range(epochs):
        for index in rng.permutation(len(examples)):
            slots = examples[index].astype(np.intp)
            optimizer.learn(slots, _feature_values(slots), labels[index])
    slots, weights = optimizer.nonzero_weights()
    yield pa.record_batch({"slot": slots, "weight": weights.astype(np.float64)})


def hashed_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct features, including the bias, as (row indices, slots) arrays."""
    term_rows, term_hashes = _hash_terms(texts)
    row_indices = [np.arange(len(texts)), term_rows]
    slots = [np.full(len(texts), BIAS_SLOT, np.uint64), term_hashes >> (64 - SLOT_BITS)]
    for distance in range(1, MAX_SKIP + 2):
        is_same_row = term_rows[distance:] == term_rows[:-distance]
        is_skip = np.uint64(distance > 1)
        pair_hashes = batches.combine_hashes(
            (is_skip, term_hashes[:-distance], term_hashes[distance:])
        )
        row_indices.append(term_rows[distance:][is_same_row])
        slots.append(pair_hashes[is_same_row] >> (64 - SLOT_BITS) | 1 << SLOT_BITS)
    return batches.distinct_pairs(np.concatenate(row_indices), np.concatenate(slots))


def _hash_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash of each lowercased alphanumeric term, in order.

    Lowercasing and splitting are the slow steps, so they run on distinct words only.
    """
    words = batches.split_words(texts)
    word_terms = pc.split_pattern_regex(
        pc.utf8_lower(words.vocabulary), r"[^\pL\pM\pN]+"
    )
    terms = batches.dictionary_encode_tokens(word_terms)
    offsets = np.searchsorted(terms.rows, np.arange(len(word_terms) + 1))
    hashes = batches.hash_strings(terms.vocabulary)[terms.codes]
    hash_lists = pa.ListArray.from_arrays(offsets, hashes).take(words.codes)
    return (
        words.rows[pc.list_parent_indices(hash_lists).to_numpy()],
        hash_lists.flatten().to_numpy(),
    )


def _feature_values(slots: np.ndarray) -> np.ndarray:
    """Return the feature value for each slot.

    Values are not length-normalized, so a long benign text cannot dilute a toxic passage.
    """
    return np.array([1.0, PAIR_VALUE, BIAS_VALUE], np.float32)[slots >> SLOT_BITS]
