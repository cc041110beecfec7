"""Byte-pair encoding by dynamic programming over prefixes.

A token sequence is a valid BPE encoding if and only if every adjacent pair is the encoding of its
own bytes (Berglund and van der Merwe, 2023). Each prefix therefore has exactly one valid last
token, which can be derived from the last tokens of shorter prefixes without applying any merges.
"""

import math
from collections.abc import Mapping


class Merges:
    """A BPE vocabulary with the merge pair of each multi-byte token."""

    def __init__(
        self,
        ranks: Mapping[bytes, int],
        parts: dict[int, tuple[int, int]] | None = None,
    ):
        """Build the merge table. Pass `parts` from another instance to avoid recomputing it."""
        self.ranks = ranks
        self.lengths = {rank: len(token) for token, rank in ranks.items()}
        self.longest = max(self.lengths.values())
        self.beginnings = {
            token[:end] for token in ranks for end in range(len(token) + 1)
        }
        self.parts = parts or {}
        self._merged = {pair: rank for rank, pair in self.parts.items()}
        if parts is None:
            for token in sorted(ranks, key=ranks.get):
                if len(token) > 1:
                    self._add_merge(token)

    def _add_merge(self, token: bytes) -> None:
        """Find and record the pair that `token` encodes to under the merges added so far."""
        for split in range(1, len(token)):
            pair = self.ranks.get(token[:split]), self.ranks.get(token[split:])
            are_known = all(
                part in self.parts or self.lengths.get(part) == 1 for part in pair
            )
            if are_known and self.stay_apart(*pair):
                self.parts[self.ranks[token]] = pair
                self._merged[pair] = self.ranks[token]
                return
        raise ValueError(f"{token!r} is no merge of two tokens of lower rank")

    def stay_apart(self, left: int, right: int) -> bool:
        """Return whether the concatenated bytes of two tokens encode to the same two tokens.

        Undoes their merges in reverse order. At each step, the pair at the boundary must not have
        a merge that takes priority over the one just undone. For equal ranks, the leftmost merge
        takes priority.
        """
        parts = self.parts
        merge_ranks = self._merged
        rank_limit = math.inf
        while merge_ranks.get((left, right), rank_limit) >= rank_limit:
            if left in parts and (left > right or right not in parts):
                rank_limit, left = left, parts[left][1]
            elif right in parts:
                rank_limit, right = right + 1, parts[right][0]
            else:
                return True
        return False


class PrefixTable:
    """A byte buffer that tracks the last token of each prefix and stays exact under any edit."""

    def __init__(self, merges: Merges):
        self.merges = merges
        self.data = b""
        # Per prefix: its last token, and how many trailing bytes could start a longer token.
        self._entries: list[tuple[int | None, int]] = [(None, 0)]

    def append(self, chunk: bytes) -> None:
        """Append bytes, computing entries only for the new prefixes."""
        entries, merges = self._entries, self.merges
        data = self.data = self.data + chunk
        for end in range(len(entries), len(data) + 1):
            min_start = end - 1 - entries[-1][1]
            while data[min_start:end] not in merges.beginnings:
                min_start += 1
            for start in range(min_start, end):
                token = merges.ranks.get(data[start:end])
                if token is None:
                    continue
                if start in (0, end - 1) or merges.stay_apart(entries[start][0], token):
                    entries.append((token, end - min_start))
                    break

    def truncate(self, length: int) -> None:
        """Keep only the first `length` bytes. Their entries stay valid."""
        self.data = self.data[:length]
        del self._entries[length + 1 :]

    def replace(self, start: int, end: int, replacement: bytes) -> int:
        """Replace `data[start:end]` with `replacement` and return the number of bytes re-encoded.

        An entry depends only on the preceding entries within the maximum token length. Once a
        window of that length matches the old entries, all later entries are reused.
        """
        suffix = self.data[end:]
        old_entries = self._entries[end + 1 :]
        self.truncate(start)
        self.append(replacement)
        step, offset = self.merges.longest, 0
        while offset < len(suffix):
            self.append(suffix[offset : offset + step])
            offset += step
            if self._entries[-step:] == old_entries[offset - step : offset]:
                break
        self.data += suffix[offset:]
        self._entries += old_entries[offset:]
        return len(replacement) + min(offset, len(suffix))

    def ids(self) -> list[int]:
        """Return the token ids of the whole buffer by backtracking from the last token."""
        tokens, end = [], len(self.data)
        while end:
            tokens.append(token := self._entries[end][0])
            end -= self.merges.lengths[token]
        return tokens[::-1]
