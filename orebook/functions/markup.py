"""Extract plain text from HTML with a single native Spark expression."""

import json
from html.entities import html5

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    conv,
    decode,
    format_string,
    from_json,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_substr,
    substr,
    transform,
    translate,
    unhex,
    when,
)

from orebook.functions import ColumnOrName
from orebook.functions.encoding import LATIN_1, WINDOWS_BYTES

# Possessive quantifiers keep matching linear and avoid stack overflows on long pages.
_REST_OF_TAG = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?+)*+>?+"""
_HIDDEN_ELEMENT = rf"<(script|style)(?=[\s/>]){_REST_OF_TAG}(?<!/>).*?(?=</\1[\s/>]|\z)"
_TAG = rf"</?[a-z]{_REST_OF_TAG}"
_COMMENT = r"<!--(?:-?>|.*?(?:--!?>|\z))"
_DECLARATION = r"<[!?/][^>]*+>?"
_TEXT_OR_ENTITY = r"[^<&]++|&(?:#x[0-9a-f]++|#[0-9]++|[a-z0-9]++);?|[<&]"
_MARKUP = rf"(?=<)(?:{_HIDDEN_ELEMENT}|{_TAG}|{_COMMENT}|{_DECLARATION})"
_TOKEN = rf"(?is)(?:{_MARKUP})*+({_TEXT_OR_ENTITY}|\z)"

# Spark map lookups are linear scans, so the most common entities come first.
_FREQUENT_ENTITIES = ("amp;", "lt;", "gt;", "quot;", "nbsp;", "copy;")
_BARE_ENTITIES = sorted(
    (name for name in html5 if name[-1] != ";"), key=len, reverse=True
)
_ENTITY_NAMES = (*_FREQUENT_ENTITIES, *(f"{name};" for name in _BARE_ENTITIES), *html5)
_ENTITIES = {f"&{name}": html5[name] for name in _ENTITY_NAMES}


def extract_html_text(html: ColumnOrName) -> Column:
    """Concatenate a page's text nodes without a separator, decoding entities once.

    Strips tags, declarations, comments, scripts and styles. Preserves whitespace.
    """
    tokens = regexp_extract_all(html, lit(_TOKEN), 2)
    return array_join(transform(tokens, _decode_token), "")


def _decode_token(token: Column) -> Column:
    return (
        when(~token.startswith("&"), token)
        .when(token.startswith("&#"), _decode_numeric_entity(token))
        .otherwise(_decode_named_entity(token))
    )


def _string_map_literal(entries: dict[str, str]) -> Column:
    return from_json(lit(json.dumps(entries)), "map<string,string>")


def _decode_named_entity(token: Column) -> Column:
    """Decode a named entity. Legacy entities may omit the semicolon, even directly before text."""
    legacy = {f"&{name}": html5[name] for name in _BARE_ENTITIES}
    prefix = regexp_substr(token, lit("|".join(legacy)))
    fallback = concat(
        _string_map_literal(legacy)[prefix], substr(token, length(prefix) + 1)
    )
    return coalesce(_string_map_literal(_ENTITIES)[token], fallback, token)


def _decode_numeric_entity(token: Column) -> Column:
    """Numbers that name no character give U+FFFD; 128 to 159 mean windows-1252, as in browsers."""
    digits = regexp_extract(token, "(?i)&#x?0*([0-9a-f]{1,7});?$", 1)
    decimal = when(token.ilike("&#x%"), conv(digits, 16, 10)).otherwise(digits)
    code_point = decimal.try_cast("bigint")
    is_valid = code_point.between(1, 0x10FFFF) & ~code_point.between(0xD800, 0xDFFF)
    character = decode(unhex(format_string("0000FEFF%08X", code_point)), "UTF-32")
    cp1252_chars = "".join(
        bytes([byte]).decode("windows-1252", "ignore") or chr(byte)
        for byte in WINDOWS_BYTES
    )
    remapped = translate(character, WINDOWS_BYTES.decode(LATIN_1), cp1252_chars)
    return when(is_valid, remapped).otherwise("\N{REPLACEMENT CHARACTER}")
