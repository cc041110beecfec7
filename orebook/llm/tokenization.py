"""Byte-level BPE encoding and decoding of a corpus, with tiktoken-compatible token ids."""

import struct
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from orebook.llm.batches import chunks, map_texts
from orebook.llm.frames import unique_column_name
from orebook.llm.prefix_table import Merges, PrefixTable
from orebook.llm.vocabulary import SPLIT_PATTERN, read_ranks

# Approximate per-task memory budget for the piece-to-ids cache, and the overhead of each entry
# in addition to its piece and ids.
CACHE_BYTES = 64 << 20
_ENTRY_BYTES = 130


def encode_texts(
    docs: DataFrame,
    ranks_path: str | None = None,
    text_col: str = "text",
    ids_col: str = "token_ids",
    decoded_col: str | None = None,
    packed: bool = False,
    pattern: str = SPLIT_PATTERN,
) -> DataFrame:
    """Add a column of token ids using the vocabulary at `ranks_path`, without a shuffle.

    The ids are an array or, if `packed`, a binary value of little-endian uint32s (the training
    shard format). If set, `decoded_col` receives the same output as `decode_ids`, avoiding the
    second Python worker per task that a separate step would need.

    Each match of `pattern` is encoded independently, in linear time. Special tokens are treated
    as ordinary text. Null or empty texts produce no ids. Rows are processed independently and
    are not deduplicated.
    """
    merges = Merges(read_ranks(ranks_path))
    vocabulary_bc = docs.sparkSession.sparkContext.broadcast(
        (merges.ranks, merges.parts)
    )
    encoder = _Encoder(vocabulary_bc, pattern, packed, decodes=decoded_col is not None)
    return_type = f"struct<ids {'binary' if packed else 'array<int>'}, decoded binary>"
    struct_col = unique_column_name(docs, "encoded")
    output_cols = {
        ids_col: col(struct_col)["ids"],
        decoded_col: col(struct_col)["decoded"],
    }
    output_cols.pop(None, None)
    encoded_df = docs.withColumn(struct_col, map_texts(text_col, encoder, return_type))
    return encoded_df.withColumns(output_cols).drop(struct_col)


def decode_ids(
    docs: DataFrame,
    ranks_path: str | None = None,
    ids_col: str = "token_ids",
    bytes_col: str = "decoded",
) -> DataFrame:
    """Decode each array of token ids into a binary column; cast it to string to get the text.

    The result is null if the array is null or contains a null or out-of-vocabulary id.
    """
    tokens_bc = docs.sparkSession.sparkContext.broadcast(
        _tokens_by_id(read_ranks(ranks_path))
    )

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in batches:
            for chunk in chunks(pc.list_value_length(ids).fill_null(0)):
                yield _decode_batch(tokens_bc.value, ids[chunk])

    return docs.withColumn(bytes_col, arrow_udf(decode, "binary")(ids_col))


def _tokens_by_id(ranks: dict[bytes, int]) -> pa.Array:
    id_to_token = {rank: token for token, rank in ranks.items()}
    return pa.array(
        [id_to_token.get(rank) for rank in range(max(id_to_token) + 1)], pa.binary()
    )


def _decode_batch(tokens: pa.Array, ids: pa.ListArray) -> pa.Array:
    flat_ids = ids.flatten()
    is_in_range = pc.and_(pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(tokens)))
    offsets = np.cumulative_sum(
        pc.list_value_length(ids).fill_null(0), include_initial=True
    )
    token_bytes = tokens.take(pc.if_else(is_in_range, flat_ids, None))
    return pc.binary_join(
        pa.ListArray.from_arrays(offsets, token_bytes, mask=ids.is_null()), b""
    )


class _Encoder:
    """Per-task batch encoder that caches token ids to avoid re-encoding repeated pieces."""

    def __init__(
        self, vocabulary_bc: Broadcast, pattern: str, packed: bool, decodes: bool
    ):
        self._vocabulary = vocabulary_bc
        self._packed, self._decodes = packed, decodes
        self._pattern = regex.compile(pattern)
        if self._pattern.groups:
            raise ValueError("the split pattern must not have capturing groups")
        self._known: dict[str, bytes] = {}
        self._known_bytes = 0

    @cached_property
    def _table(self) -> PrefixTable:
        return PrefixTable(Merges(*self._vocabulary.value))

    @cached_property
    def _tokens(self) -> pa.Array:
        return _tokens_by_id(self._table.merges.ranks)

    def __call__(self, texts: pa.Array) -> pa.Array:
        packed = self._packed_ids(texts)
        flat_ids = np.frombuffer(b"".join(packed), "<i4")
        ids = pa.ListArray.from_arrays(
            np.cumsum([0, *map(len, packed)]) // flat_ids.itemsize, flat_ids
        )
        decoded = (
            _decode_batch(self._tokens, ids)
            if self._decodes
            else pa.nulls(len(ids), pa.binary())
        )
        columns = pa.array(packed, pa.binary()) if self._packed else ids, decoded
        return pa.StructArray.from_arrays(columns, ["ids", "decoded"])

    def _packed_ids(self, texts: pa.Array) -> list[bytes]:
        if self._known_bytes > CACHE_BYTES:
            self._known, self._known_bytes = {}, 0
        pretokenized = [self._pattern.findall(text) for text in texts.to_pylist()]
        # Sort so that consecutive pieces share long prefixes and reuse prefix table entries.
        for piece in sorted(set().union(*pretokenized).difference(self._known)):
            self._learn(piece)
        return [
            b"".join(map(self._known.__getitem__, pieces)) for pieces in pretokenized
        ]

    def _learn(self, piece: str) -> None:
        table = self._table
        piece_bytes = piece.encode()
        prefix_len = 0
        for old_byte, new_byte in zip(table.data, piece_bytes, strict=False):
            if old_byte != new_byte:
                break
            prefix_len += 1
        table.truncate(prefix_len)
        table.append(piece_bytes[prefix_len:])
        ids = table.ids()
        packed = self._known[piece] = struct.pack(f"<{len(ids)}I", *ids)
        self._known_bytes += _ENTRY_BYTES + len(piece_bytes) + len(packed)
