"""One-permutation MinHash of word shingles, with optimal densification (Shrivastava, 2017).

Each shingle is hashed once and assigned to one bin, which keeps its minimum hash. The cost
therefore scales with text length rather than signature length.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from orebook.llm import batches

_EMPTY = np.iinfo(np.uint64).max


class Shingles:
    """Shingles of `size` words for a batch of texts, with ASCII letters lowercased."""

    def __init__(self, texts: pa.Array, size: int):
        self._n_texts = len(texts)
        self._words = batches.split_words(pc.ascii_lower(texts))
        starts, self._matrix = batches.word_shingles(self._words, size)
        self._rows = self._words.rows[starts]

    def sets(self) -> tuple[np.ndarray, np.ndarray]:
        """Return distinct (row index, shingle id) pairs, comparing by value rather than hash."""
        return batches.distinct_pairs(self._rows, batches.factorize_rows(self._matrix))

    def signatures(self, n_bins: int) -> np.ndarray:
        """Return a MinHash signature of `n_bins` values per text.

        Two signatures match in a bin with probability equal to their sets' Jaccard similarity.
        """
        # NO_WORD is -1, so it indexes the sentinel appended here.
        word_hashes = np.append(
            batches.hash_strings(self._words.vocabulary), np.uint64(0)
        )
        hashes = batches.combine_hashes(word_hashes[codes] for codes in self._matrix.T)
        bins = ((hashes >> 32) * np.uint64(n_bins) >> 32).astype(np.intp)
        minhashes = np.full(self._n_texts * n_bins, _EMPTY, np.uint64)
        np.minimum.at(minhashes, self._rows * n_bins + bins, hashes)
        return _densify(minhashes.reshape(-1, n_bins))


def _densify(sparse: np.ndarray) -> np.ndarray:
    """Fill each empty bin from the first non-empty bin in its random probe sequence.

    Probe sequences are shared across texts but differ per bin, keeping bins nearly independent.
    """
    bins = np.arange(sparse.shape[1], dtype=np.uint64)
    probe_sequences = np.argsort(batches.combine_hashes((bins[:, None], bins)))
    dense, is_empty = sparse.copy(), sparse == _EMPTY
    rows, empty_bins = np.nonzero(is_empty & ~is_empty.all(axis=1, keepdims=True))
    for probe in probe_sequences.T:
        dense[rows, empty_bins] = fill_values = sparse[rows, probe[empty_bins]]
        rows = rows[fill_values == _EMPTY]
        empty_bins = empty_bins[fill_values == _EMPTY]
    return dense


def band_keys(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Return `n_bands` LSH bucket keys per signature. Different bands never share a bucket."""
    band_indices = np.arange(n_bands, dtype=np.uint64)
    values = np.split(signatures, signatures.shape[1] // n_bands, axis=1)
    return batches.combine_hashes((band_indices, *values)).view(np.int64)
