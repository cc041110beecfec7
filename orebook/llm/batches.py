"""Executor-side helpers for Arrow text batches: chunking, tokenization, shingling and hashing."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from orebook.llm.frames import text_or_empty

# Intermediate arrays are many times larger than the text, so batches are split to about this size.
CHUNK_BYTES = 1 << 20
# Padding code for the single shingle of a text that has fewer words than the shingle size.
NO_WORD = -1


def map_texts(
    text: Column | str, function: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply `function` to a text column in chunks. Its input is always non-null, valid UTF-8."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for chunk in chunks(pc.binary_length(texts)):
                yield function(texts[chunk])
            pa.default_memory_pool().release_unused()

    return arrow_udf(process_batches, return_type)(make_valid_utf8(text_or_empty(text)))


def chunks(row_bytes: pa.Array) -> Iterator[slice]:
    """Yield slices of consecutive rows totalling about `CHUNK_BYTES`. Rows are never split."""
    sizes = row_bytes.to_numpy().astype(np.int64)
    chunk_ids = (np.cumsum(sizes) - sizes) // CHUNK_BYTES
    starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
    return (slice(start, end) for start, end in pairwise([*starts, len(sizes)]))


class EncodedWords(NamedTuple):
    """Dictionary-encoded words in text order, with each word's `vocabulary` index and row index."""

    vocabulary: pa.Array
    codes: np.ndarray
    rows: np.ndarray


def split_words(texts: pa.Array) -> EncodedWords:
    """Split texts on ASCII whitespace and dictionary-encode the words."""
    return dictionary_encode_tokens(pc.ascii_split_whitespace(texts))


def dictionary_encode_tokens(token_lists: pa.ListArray) -> EncodedWords:
    """Dictionary-encode the non-empty strings in a list column."""
    tokens = token_lists.flatten()
    is_non_empty = pc.not_equal(tokens, "")
    encoded = tokens.filter(is_non_empty).dictionary_encode()
    rows = pc.list_parent_indices(token_lists).filter(is_non_empty)
    return EncodedWords(encoded.dictionary, encoded.indices.to_numpy(), rows.to_numpy())


def word_shingles(words: EncodedWords, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offsets of all `size`-word shingles and their word codes, one per row.

    A shorter text produces one shingle padded with `NO_WORD`. A text with no words produces none.
    """
    positions = np.arange(len(words.codes))
    text_ends = np.cumsum(np.bincount(words.rows))[words.rows]
    is_first = np.diff(words.rows, prepend=-1) > 0
    starts = positions[is_first | (positions + size <= text_ends)]
    word_indices = starts[:, None] + np.arange(size)
    in_bounds = word_indices < text_ends[starts, None]
    return starts, np.where(
        in_bounds, words.codes.take(word_indices, mode="clip"), NO_WORD
    )


def factorize_rows(matrix: np.ndarray) -> np.ndarray:
    """Assign an id to each row of a code matrix. Rows share an id if and only if they are equal."""
    cells = np.ascontiguousarray(matrix, np.int32)
    row_type = pa.binary(cells.itemsize * cells.shape[1])
    rows = pa.Array.from_buffers(
        row_type, len(cells), [None, pa.py_buffer(cells.ravel())]
    )
    return rows.dictionary_encode().indices.to_numpy()


def distinct_pairs(
    rows: np.ndarray, codes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate (row, code) pairs. Codes must be less than 2**32."""
    pairs = np.sort(rows.astype(np.int64) << 32 | codes.astype(np.int64))
    pairs = pairs[np.diff(pairs, prepend=-1) > 0]
    return pairs >> 32, pairs & 0xFFFFFFFF


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each string that is stable across processes."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def combine_hashes(parts: Iterable[np.ndarray]) -> np.ndarray:
    """Combine uint64 arrays element-wise into an order-sensitive hash."""
    state = np.ones(1, np.uint64)
    for part in parts:
        # The multipliers and shifts come from the SplitMix64 generator.
        state = state * np.uint64(0x9E3779B97F4A7C15) + part
        state = (state ^ state >> 30) * np.uint64(0xBF58476D1CE4E5B9)
        state ^= state >> 27
    return state
