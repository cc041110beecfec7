"""Secret detection using known patterns and, for random strings, token efficiency.

A BPE token covers several characters of natural language or code, but little more than one
character of a random key. This separates keys from long words far better than character
entropy does.
"""

import re
from collections.abc import Iterator
from functools import cached_property, partial

import tiktoken
from pyspark import Broadcast
from pyspark.sql import DataFrame

from orebook.llm.spans import SpanDetector, SpanMatch, find_spans
from orebook.llm.vocabulary import SPLIT_PATTERN, read_ranks

# Credential assignments, cloud access key ids and hex strings, each with a minimum capture group
# length. A shorter match is discarded, and no other match of that pattern can start inside it.
BASE_PATTERNS = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}
KINDS = (*BASE_PATTERNS, "random")

# Strings that look random but are not secret: UUIDs, ULIDs, hex digests of standard lengths
# (optionally prefixed with a name), subresource integrity hashes, and numbers or dates.
_KNOWN_ID_FORMATS = re.compile(
    r"(?:[a-z][a-z0-9]*[-_/=]|/|0x)*"
    r"(?:[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}"
    r"|(?-i:0[0-9A-HJKMNP-TV-Z]{25})"
    r"|[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{56}|[0-9a-f]{64}|[0-9a-f]{96}|[0-9a-f]{128})"
    r"|sha(?:1|256|384|512)-.*"
    r"|[0-9TZ+/_-]*",
    re.IGNORECASE,
)
# A word within an identifier such as `parseHTTPResponse2`, `MAX_RETRY_COUNT` or `docs/2024/index`.
_NAME_WORD = re.compile(r"[A-Z]?[a-z]{3,}|(?<![A-Za-z0-9])[A-Z]{3,}(?![A-Za-z0-9])")
# A string is an identifier if such words cover at least this fraction of its letters and digits.
_NAME_SHARE = 0.8


def find_secrets(
    docs: DataFrame,
    ranks_path: str | None = None,
    text_col: str = "text",
    spans_col: str = "spans",
    min_chars: int = 16,
    max_chars_per_token: float = 2.0,
) -> DataFrame:
    """Add a column with each text's secret spans as an array of `(kind, start, end, is_base)`.

    Base spans are the leftmost non-overlapping matches of each of `BASE_PATTERNS`. A `random` span
    is a run of at least `min_chars` base64 characters that averages below `max_chars_per_token`
    with the vocabulary at `ranks_path`, unless it matches a known digest or id format, consists
    mostly of words, or is contained in a base span.

    Offsets are in code points, and `end` is exclusive. Spans are sorted by start and then in
    `KINDS` order. A null or empty text has no spans. Rows are processed independently with no
    shuffle.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))
    token_detector = _TokenEfficiencyDetector(ranks, min_chars, max_chars_per_token)
    detectors = [
        SpanDetector(token_detector.candidates, token_detector.find, is_base=False)
    ]
    for kind, (pattern, _) in BASE_PATTERNS.items():
        detectors.append(
            SpanDetector(pattern, partial(_find_matches, kind), is_base=True)
        )
    return docs.withColumn(spans_col, find_spans(text_col, detectors, KINDS))


def _find_matches(kind: str, text: str) -> Iterator[SpanMatch]:
    pattern, min_chars = BASE_PATTERNS[kind]
    matches = re.finditer(pattern, text, re.ASCII)
    return ((kind, *match.span()) for match in matches if len(match[1]) >= min_chars)


class _TokenEfficiencyDetector:
    """Detects random strings. Each task builds the tokenizer lazily on first use."""

    def __init__(self, ranks: Broadcast, min_chars: int, max_chars_per_token: float):
        self.candidates = rf"[A-Za-z0-9+/_-]{{{min_chars},}}={{0,2}}"
        self._ranks = ranks
        self._max_chars_per_token = max_chars_per_token

    @cached_property
    def _tokenizer(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "secrets",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=self._ranks.value,
            special_tokens={},
        )

    def find(self, text: str) -> Iterator[SpanMatch]:
        for match in re.finditer(self.candidates, text):
            candidate = match[0]
            if _is_identifier(candidate) or _KNOWN_ID_FORMATS.fullmatch(candidate):
                continue
            n_tokens = len(self._tokenizer.encode_ordinary(candidate))
            if len(candidate) < self._max_chars_per_token * n_tokens:
                yield "random", *match.span()


def _is_identifier(candidate: str) -> bool:
    n_word_chars = sum(map(len, _NAME_WORD.findall(candidate)))
    return n_word_chars >= _NAME_SHARE * sum(map(str.isalnum, candidate))
