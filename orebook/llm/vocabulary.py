"""Byte-level BPE vocabularies in the `.tiktoken` format: one base64 token and its rank per line."""

import base64
import os

from orebook.storage import open_file

DEFAULT_FILE = "byte_bpe_50k.tiktoken"
# Pre-tokenization regex: splits a text into pieces that are encoded independently.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# The size is capped because vocabularies are broadcast. The largest public ones are a few MB.
MAX_FILE_BYTES = 64 << 20


def read_ranks(path: str | None = None) -> dict[bytes, int]:
    """Load the token-to-rank mapping. `path` defaults to `DEFAULT_FILE` in `$TOKENIZER_DIR`."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
    with open_file(str(path)) as file:
        if file.size() > MAX_FILE_BYTES:
            raise ValueError(f"{path} is too large for a vocabulary")
        entries = [line.split() for line in file.read().splitlines() if line.strip()]
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    if not all(bytes([value]) in ranks for value in range(256)):
        raise ValueError(f"{path} lacks a token for some single byte")
    return ranks
