"""Column expressions that decode bytes and repair mojibake."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    decode,
    encode,
    lit,
    make_valid_utf8,
    translate,
    try_validate_utf8,
    upper,
    when,
)

from orebook.functions import ColumnOrName, as_column

LATIN_1 = "ISO-8859-1"

# The only byte range where windows-1252 and ISO-8859-1 differ.
WINDOWS_BYTES = bytes(range(0x80, 0xA0))


def decode_text(data: ColumnOrName, code_page: Column | str = LATIN_1) -> Column:
    """Decode bytes as UTF-8, windows-1252 or, for any other or no code page, ISO-8859-1.

    The code page may differ from row to row. Bytes that it does not define become U+FFFD.
    """
    latin1_text = decode(data, LATIN_1)
    if isinstance(code_page, str) and code_page == LATIN_1:
        return latin1_text
    charset = upper(lit(code_page))
    cp1252_text = translate(
        latin1_text,
        WINDOWS_BYTES.decode(LATIN_1),
        WINDOWS_BYTES.decode("windows-1252", "replace"),
    )
    return (
        when(charset == "UTF-8", make_valid_utf8(as_column(data).cast("string")))
        .when(charset == "WINDOWS-1252", cp1252_text)
        .otherwise(latin1_text)
    )


def repair_mojibake(text: ColumnOrName) -> Column:
    """Repair UTF-8 text that was wrongly decoded as ISO-8859-1. Return null for any other text."""
    text = as_column(text)
    is_non_ascii_latin1 = text.rlike(r"\A[\x00-\x7F]*+[\x80-\xFF][\x00-\xFF]*+\z")
    return when(
        is_non_ascii_latin1, try_validate_utf8(encode(text, LATIN_1).cast("string"))
    )
