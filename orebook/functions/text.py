"""String expressions for markers, keys, paths, numbers and names."""

import re
import unicodedata
from collections.abc import Mapping
from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    get,
    left,
    length,
    lit,
    nullif,
    regexp_replace,
    replace,
    split,
    substring_index,
    translate,
    trim,
    typeof,
    upper,
    when,
)

from orebook.functions import ColumnOrName, as_column

_DECIMAL = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"


def text_after_marker(text: ColumnOrName, marker: str) -> Column:
    """Return the text after the first `marker`, up to any second one, or null if there is none."""
    return get(split(text, re.escape(marker), 3), 1)


def squeeze_spaces(text: ColumnOrName) -> Column:
    """Replace each double space with a single space, then remove any remaining double spaces.

    This reduces the column padding in a directory listing to single spaces. Unlike collapsing
    whitespace, it removes runs of three or four spaces entirely.
    """
    double_space = lit("  ")
    return replace(replace(text, double_space, lit(" ")), double_space, lit(""))


def key_to_string(key: ColumnOrName) -> Column:
    """Cast a numeric key to an unpadded string, dropping the `.0` from floating-point keys."""
    key = as_column(key)
    is_float = typeof(key).isin("float", "double")
    return when(is_float, key.try_cast("bigint").cast("string")).otherwise(
        key.cast("string")
    )


def key_to_path(
    key: ColumnOrName, prefix: Column | str = "", suffix: str = ""
) -> Column:
    """Build a URL or file name from a key. A string `prefix` is a literal, not a column name."""
    return concat(lit(prefix), as_column(key).cast("string"), lit(suffix))


def file_name(path: ColumnOrName) -> Column:
    """Return the part of a path after the last slash."""
    return substring_index(path, "/", -1)


def file_stem(name: ColumnOrName, suffix: str) -> Column:
    """Strip `suffix` from a file name. Return null if the name does not end with it."""
    name = as_column(name)
    return when(name.endswith(suffix), left(name, length(name) - len(suffix)))


def parse_decimal(text: ColumnOrName) -> Column:
    """Parse digits with an optional sign, decimal point and exponent as a double; null if invalid.

    A plain cast would also accept `NaN`, `Infinity`, `1f` and padded strings.
    """
    text = as_column(text)
    return when(text.rlike(_DECIMAL), text.try_cast("double"))


def parse_integer(text: ColumnOrName) -> Column:
    """Parse an integer, including forms like `123.000`, as a bigint; null if invalid."""
    text = as_column(text)
    without_zero_fraction = regexp_replace(text, r"(?<=\d)\.0*+\z", "")
    return coalesce(text.try_cast("bigint"), without_zero_fraction.try_cast("bigint"))


def concat_matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Join the labels whose condition is true with commas, in order. Return null if none match."""
    labels = [when(condition, label) for label, condition in conditions.items()]
    return nullif(concat_ws(",", *labels), lit(""))


@cache
def _build_unaccent_map() -> dict[str, str]:
    """Map each character whose NFD base is an ASCII letter to that letter in uppercase."""
    bases = {
        chr(code): unicodedata.normalize("NFD", chr(code))[0] for code in range(0xD800)
    }
    return {
        char: base.upper()
        for char, base in bases.items()
        if base.isascii() and base.isalpha()
    }


def name_key(name: ColumnOrName, any_script: bool = False) -> Column:
    """Normalize a name to uppercase words without accents, punctuation or extra whitespace.

    Non-Latin letters are dropped unless `any_script` is set.
    """
    unaccent_map = _build_unaccent_map()
    without_marks = regexp_replace(name, r"\p{M}+", "")
    unaccented = translate(
        without_marks, "".join(unaccent_map), "".join(unaccent_map.values())
    )
    non_latin_letters = r"[\p{L}&&[^\p{IsLatin}\p{IsCommon}]]" if any_script else ""
    normalized = trim(regexp_replace(unaccented, f"[^A-Z0-9{non_latin_letters}]+", " "))
    return upper(normalized) if any_script else normalized
