"""Parse a process's last event from source text such as `412 - DESCRIPTION EM 05/03/2021`."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    add_months,
    col,
    datediff,
    desc,
    isnull,
    lit,
    octet_length,
    regexp_substr,
    substring,
    substring_index,
    when,
)

from orebook.functions.times import parse_day_first_date
from orebook.operators.columns import with_column_no_pushdown
from orebook.operators.dedup import keep_first
from orebook.operators.missing import drop_incomplete
from orebook.register import PLACEHOLDER, PROCESS_KEY

# Captures code, description, day, month and year. With `(?d)`, `.` excludes only line feeds.
EVENT_PATTERN = r"(?d)(\d+) - (.*) EM (\d{2})/(\d{2})/(\d{4})"

_DASH_BYTES = len(" - ")
_EM_BYTES = len(" EM ")
_DATE_BYTES = len("05/03/2021")


def split_event(records: DataFrame) -> DataFrame:
    """Parse `ult_evento` into `cod_ult`, `desc_ult`, `dia`, `mes` and `event_date`.

    All are null if the pattern does not match. `dia` and `mes` hold the unvalidated source
    digits, while `event_date` is null for an invalid date.
    """
    matched = records.withColumn(
        "_event", regexp_substr("ult_evento", lit(EVENT_PATTERN))
    )
    # Fields are at fixed offsets from the ends of the match, so one regex search is enough.
    # Everything except the description is ASCII, so slice by byte to avoid counting characters.
    event_bytes = col("_event").cast("binary")
    desc_offset = octet_length("cod_ult") + _DASH_BYTES
    desc_length = octet_length("_event") - desc_offset - (_EM_BYTES + _DATE_BYTES)
    code_and_date_columns = {
        "cod_ult": substring_index("_event", " ", 1),
        "_date": substring(event_bytes, -_DATE_BYTES, _DATE_BYTES).cast("string"),
    }
    derived_columns = {
        "desc_ult": substring(event_bytes, desc_offset + 1, desc_length).cast("string"),
        "dia": substring("_date", 1, 2),
        "mes": substring("_date", 4, 2),
        "event_date": parse_day_first_date("_date"),
    }
    return (
        matched.withColumns(code_and_date_columns)
        .withColumns(derived_columns)
        .drop("_event", "_date")
    )


def extract_dated_events(records: DataFrame) -> DataFrame:
    """Apply `split_event`, keeping records with a complete process key and a valid event date."""
    events = split_event(drop_incomplete(records, PROCESS_KEY))
    return with_column_no_pushdown(events, "event_date", col("event_date")).filter(
        "event_date IS NOT NULL"
    )


def parse_last_event(records: DataFrame) -> DataFrame:
    """Parse each record's event and set `status` to `missing`, `unmatched`, `bad_date` or `ok`."""
    status = (
        when(isnull("ult_evento") | col("ult_evento").isin("", PLACEHOLDER), "missing")
        .when(isnull("cod_ult"), "unmatched")
        .when(isnull("event_date"), "bad_date")
        .otherwise("ok")
    )
    events = split_event(records)
    return events.select(
        "rec_id", status.alias("status"), "cod_ult", "desc_ult", "event_date"
    )


def dormant_processes(records: DataFrame, as_of: date, years: int = 5) -> DataFrame:
    """Return processes whose latest event up to `as_of` is more than `years` years before it."""
    as_of_date = lit(as_of.isoformat()).cast("date")
    events = extract_dated_events(records).filter(col("event_date") <= as_of_date)
    latest_events = keep_first(events, PROCESS_KEY, [desc("event_date"), "rec_id"])
    return (
        latest_events.filter(col("event_date") < add_months(as_of_date, -12 * years))
        .withColumn("idle_days", datediff(as_of_date, "event_date"))
        .select(
            *PROCESS_KEY, "event_date", "idle_days", "cod_ult", "uf", "fase", "nome"
        )
    )
