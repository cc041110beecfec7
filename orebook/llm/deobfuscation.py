"""Transducers that reverse common identifier obfuscations while tracking source offsets."""

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable
from typing import NamedTuple

# Maps Cyrillic and Greek letters and ideographic full stops to their ASCII lookalikes.
HOMOGLYPHS = dict(
    zip(
        "АВЕКМНОРСТУХЅІЈаеорсухѕіјһԁԛԝ" "ΑΒΕΖΗΙΚΜΝΟΡΤΥΧαικνορυ" "。｡−",
        "ABEKMHOPCTYXSIJaeopcyxsijhdqw" "ABEZHIKMNOPTYXaikvopu" "..-",
        strict=True,
    )
)
# The digits 0 to 9 in English, German, French and Spanish.
DIGIT_NAMES = (
    "zero one two three four five six seven eight nine",
    "null eins zwei drei vier fünf sechs sieben acht neun",
    "zéro un deux trois quatre cinq six sept huit neuf",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
)
DIGITS = {"oh": "0"} | {
    name: str(digit)
    for names in DIGIT_NAMES
    for digit, name in enumerate(names.split())
}
# These are usually ordinary words, so they only count as digits next to another spelled-out digit.
AMBIGUOUS_DIGIT_WORDS = frozenset(("oh", "un"))

_DIGIT = rf"(?:{'|'.join(DIGITS)})\b"
_OPEN = r"(?: {0,2}[\[({<] ?|_)"
_CLOSE = r"(?: ?[\])}>] {0,2}|_)"
_MARKED_AT = rf"{_OPEN}(?:at|ät|arobase|arroba|@){_CLOSE}"
_MARKED_DOT = rf"{_OPEN}(?:dot|punkt|point|punto|\.){_CLOSE}"
_ANY_DOT = rf"(?:{_MARKED_DOT}| dot |-dot-| \. )"
_LABEL = r"[a-z0-9-]{1,63}"
_PLAIN_DOMAIN = rf"(?:{_LABEL}\.){{1,8}}[a-z]{{2,24}}(?![\w@]|\.\w)"
_OBFUSCATED_DOMAIN = rf"(?:{_LABEL}\.){{0,8}}{_LABEL}{_ANY_DOT}[a-z]"

# An RE2 pattern that matches somewhere in every text that a transducer would change.
OBFUSCATION_PREFILTER = "|".join(
    (
        r"[^\x00-\x7f\xc0-\xff]",
        rf"(?i:\b(?:{'|'.join(name for name in DIGITS if name not in AMBIGUOUS_DIGIT_WORDS)})\b)",
        rf"(?i:{_MARKED_AT}|{_ANY_DOT}| @|@ |[ -]at[ -][a-z0-9-]+\.[a-z0-9-])",
        r"(?i:plus ?[0-9]|[0-9] (?:point|punkt|punto|dash) [0-9])",
    )
)


class Edit(NamedTuple):
    """A span in the rewritten text and its corresponding span in the source."""

    start: int
    end: int
    source_start: int
    source_end: int


class Transducer(NamedTuple):
    """A rule that replaces each match of `pattern` with the result of `rewrite`."""

    pattern: str
    rewrite: Callable[[str], str]

    def apply(self, text: str) -> tuple[str, list[Edit]]:
        """Return the rewritten text and the edits that shifted character offsets."""
        edits = []

        def replace(match: re.Match) -> str:
            replacement = self.rewrite(match[0])
            if len(replacement) != len(match[0]):
                start = match.start() + (
                    edits[-1].end - edits[-1].source_end if edits else 0
                )
                edits.append(Edit(start, start + len(replacement), *match.span()))
            return replacement

        return re.sub(self.pattern, replace, text), edits


def _to_ascii_equivalent(character: str) -> str:
    """Return the ASCII lookalike of `character`, or `character` itself if there is none."""
    if character.isdecimal():
        return str(int(character))
    if unicodedata.category(character) == "Pd":
        return "-"
    normalized = HOMOGLYPHS.get(character) or unicodedata.normalize("NFKC", character)
    return normalized if len(normalized) == 1 and normalized.isascii() else character


def _normalize_homoglyphs(run: str) -> str:
    return "".join(map(_to_ascii_equivalent, run))


def _words_to_digits(run: str) -> str:
    words = re.split(r"[ ,-]+", run.lower())
    if AMBIGUOUS_DIGIT_WORDS.issuperset(words) or not DIGITS.keys() >= set(words):
        return run
    return "".join(DIGITS[word] for word in words)


TRANSDUCERS = (
    Transducer(
        r"[\xad\u200b-\u200f\u202a-\u202e\u2060-\u2064\ufe0f\ufeff]+", lambda _: ""
    ),
    Transducer(r"[^\x00-\x7f\xc0-\xff]+", _normalize_homoglyphs),
    Transducer(rf"(?i)\b{_DIGIT}(?:[ ,-]{{1,3}}{_DIGIT})*", _words_to_digits),
    Transducer(r"(?ai)\bplus ?(?=[0-9])", lambda _: "+"),
    Transducer(r"(?ai)(?<=[0-9]) dash (?=[0-9])", lambda _: "-"),
    # A bare "at" is common in prose. Treat it as "@" before an obfuscated domain, and before a
    # plain domain only if the local part contains a digit, dot or underscore.
    Transducer(
        rf"(?ai)(?<=\w)(?:{_MARKED_AT}| ?@ ?(?={_PLAIN_DOMAIN}|{_OBFUSCATED_DOMAIN})"
        rf"|[ -]at[ -](?={_OBFUSCATED_DOMAIN}))",
        lambda _: "@",
    ),
    Transducer(
        rf"(?ai)(?<=[a-z])(?:[0-9]|[._][a-z0-9])[a-z0-9]{{0,30}} at (?={_PLAIN_DOMAIN})",
        lambda matched: matched[: -len(" at ")] + "@",
    ),
    Transducer(
        rf"(?ai)(?<=\w){_ANY_DOT}(?=\w)|(?<=[0-9]) (?:point|punkt|punto) (?=[0-9])",
        lambda _: ".",
    ),
)


class DeobfuscatedText:
    """Deobfuscated `text` with an offset mapping back to its source."""

    def __init__(self, source: str):
        self.text, self._passes = source, []
        for transducer in TRANSDUCERS:
            self.text, edits = transducer.apply(self.text)
            self._passes.append(edits)

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """Return the source span that produced `text[start:end]`, which must be non-empty."""
        for edits in reversed(self._passes):
            start = _get_source_span(edits, start)[0]
            end = _get_source_span(edits, end - 1)[1]
        return start, end


def _get_source_span(edits: list[Edit], position: int) -> tuple[int, int]:
    """Return the span of a transducer's input that produced the output character at `position`."""
    index = bisect_right(edits, position, key=lambda edit: edit.start)
    edit = edits[index - 1] if index else Edit(0, 0, 0, 0)
    if position < edit.end:
        return edit.source_start, edit.source_end
    position += edit.source_end - edit.end
    return position, position + 1
