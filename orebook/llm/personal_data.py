"""PII detection for plain or obfuscated email addresses, IP addresses, card and phone numbers."""

import re
from collections.abc import Iterator

import regex
from pyspark.sql import DataFrame

from orebook.llm.deobfuscation import OBFUSCATION_PREFILTER, DeobfuscatedText
from orebook.llm.spans import SpanDetector, SpanMatch, find_spans

KINDS = ("email", "ip", "card", "phone")

# Emails are matched outwards from the "@", and IP addresses only from a number's first digit.
# This gives the same matches as the naive patterns, but in linear time on long words or numbers.
_LOCAL_PART_REVERSE = regex.compile(r"(?r)[A-Za-z0-9._%+-]+")
_AT_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_PLAIN_PREFILTER = r"@|[0-9]\.[0-9]+\.[0-9]|(?:[0-9][ ().-]*){10}"


def find_personal_data(
    docs: DataFrame, text_col: str = "text", spans_col: str = "spans"
) -> DataFrame:
    """Add a column with each text's PII spans as an array of `(kind, start, end, is_base)`.

    Offsets are in code points of the original text, and `end` is exclusive. Base spans match the
    text as written; the others match after normalizing homoglyphs, invisible characters,
    spelled-out digits and obfuscated "@" and ".". Spans of different kinds may overlap, and are
    sorted by start and then in `KINDS` order. A null or empty text has no spans. Rows, including
    duplicates, are processed independently with no shuffle.
    """
    detectors = (
        SpanDetector(_PLAIN_PREFILTER, plain_identifiers, is_base=True),
        SpanDetector(OBFUSCATION_PREFILTER, disguised_identifiers, is_base=False),
    )
    return docs.withColumn(spans_col, find_spans(text_col, detectors, KINDS))


def plain_identifiers(text: str) -> Iterator[SpanMatch]:
    """Yield the leftmost non-overlapping matches of each kind, skipping invalid ones."""
    prev_end = 0
    for domain in _AT_DOMAIN.finditer(text):
        if local_part := _LOCAL_PART_REVERSE.match(text, prev_end, domain.start()):
            prev_end = domain.end()
            yield "email", local_part.start(), domain.end()
    rules = ("ip", _IP, _is_ip), ("card", _CARD, _is_card), ("phone", _PHONE, _is_phone)
    for kind, pattern, is_valid in rules:
        yield from (
            (kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        )


def disguised_identifiers(text: str) -> Iterator[SpanMatch]:
    """Yield the identifiers found after deobfuscation, with offsets into the original text."""
    deobfuscated = DeobfuscatedText(text)
    if deobfuscated.text != text:
        for kind, start, end in plain_identifiers(deobfuscated.text):
            yield kind, *deobfuscated.source_span(start, end)


def _is_ip(candidate: str) -> bool:
    octets = (octet.lstrip("0") for octet in candidate.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(candidate: str) -> bool:
    """Return whether the candidate has 14 to 19 digits and passes the Luhn check."""
    digits = [
        int(character) for character in reversed(candidate) if character.isdigit()
    ]
    doubled = (sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    return 14 <= len(digits) <= 19 and (sum(digits[::2]) + sum(doubled)) % 10 == 0


def _is_phone(candidate: str) -> bool:
    return 10 <= sum(map(str.isdigit, candidate)) <= 15
