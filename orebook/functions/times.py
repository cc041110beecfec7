"""Date and `timestamp_ntz` expressions that are independent of the session time zone."""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    convert_timezone,
    expr,
    lit,
    regexp_replace,
    substring,
    try_multiply,
    when,
)

from orebook.functions import ColumnOrName, as_column

_LISTING_TIME = (
    r"\A(\d{1,2})/(\d{1,2})/((?!0000)\d{4}) (0?[1-9]|1[0-2]):(\d{2}) [AP]M\z"
)


def timestamp_ntz_literal(value: date | datetime | str) -> Column:
    """Create a `timestamp_ntz` literal."""
    return lit(str(value)).cast("timestamp_ntz")


def parse_listing_time(text: ColumnOrName) -> Column:
    """Parse a month-first timestamp like `3/6/2024 1:07 AM`; null if invalid."""
    text = as_column(text)
    # Malformed input matches the second alternative, loses all its characters and casts to null.
    timestamp_12h = regexp_replace(text, f"{_LISTING_TIME}|(?s).+", "$3-$1-$2 $4:$5")
    half_days = text.endswith("PM").cast("int") - text.contains(" 12:").cast("int")
    return (
        timestamp_12h.try_cast("timestamp_ntz") + expr("INTERVAL 12 HOURS") * half_days
    )


def parse_day_first_date(text: ColumnOrName) -> Column:
    """Parse a day-first date like `05/03/2021`; null if invalid or outside years 1 to 9999."""
    year = substring(text, 7, 4)
    iso_date = concat_ws("-", year, substring(text, 4, 2), substring(text, 1, 2))
    return when(year != "0000", iso_date.try_cast("date"))


def epoch_to_local(seconds: ColumnOrName, time_zone: str) -> Column:
    """Convert Unix epoch seconds to local time in `time_zone`, such as `-03:00`.

    Returns null if the value is too large for a timestamp.
    """
    utc = timestamp_ntz_literal("1970-01-01") + try_multiply(
        expr("INTERVAL 1 SECOND"), seconds
    )
    return convert_timezone(lit("UTC"), lit(time_zone), utc)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the wall-clock difference between two `timestamp_ntz` values in fractional seconds."""
    return (as_column(end) - as_column(start)).cast("decimal(20,6)").cast("double")
