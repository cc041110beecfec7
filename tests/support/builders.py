"""Builders for small synthetic listing pages, dBASE files, archives and records."""

import io
import struct
import zipfile
from collections.abc import Mapping, Sequence
from datetime import datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from orebook.streaming.inputs import LISTING_PAGES_SCHEMA, RELEASE_RECORDS_SCHEMA

DEFAULT_CLAIM = {
    "uf": "AC",
    "numero": 1,
    "ano": 2020,
    "area_ha": 1.0,
    "fase": "LAVRA",
    "ult_evento": "7 - PEDIDO EM 05/03/2021",
    "nome": "ALFA",
    "subs": "OURO",
    "uso": "JOIA",
}
CLAIM_FIELDS = (
    ("NUMERO", "N", 8, 0),
    ("ANO", "N", 4, 0),
    ("AREA_HA", "N", 12, 2),
    ("FASE", "C", 20, 0),
    ("ULT_EVENTO", "C", 40, 0),
    ("NOME", "C", 30, 0),
    ("SUBS", "C", 20, 0),
    ("USO", "C", 20, 0),
    ("UF", "C", 2, 0),
)
RAW_SCHEMA = (
    "rec_id bigint, uf string, numero bigint, ano bigint, area_ha double, fase string, "
    "ult_evento string, nome string, subs string, uso string"
)


def raw_claims(spark: SparkSession, *overrides: Mapping) -> DataFrame:
    """Build one raw claim row per mapping of overrides to `DEFAULT_CLAIM`."""
    rows = [
        {"rec_id": index, **DEFAULT_CLAIM, **override}
        for index, override in enumerate(overrides)
    ]
    return spark.createDataFrame(rows, RAW_SCHEMA)


def month(month_num: int) -> datetime:
    """Return a release timestamp at the start of the given month of 2024."""
    return datetime(2024, month_num, 1)


def claim_history(spark: SparkSession, *records: tuple[int, Mapping]) -> DataFrame:
    """Build one release record per (release month, overrides to `DEFAULT_CLAIM`) pair."""
    rows = [
        {
            "rec_id": index,
            "released_at": month(month_num),
            "landed_at": month(month_num),
        }
        | DEFAULT_CLAIM
        | override
        for index, (month_num, override) in enumerate(records)
    ]
    return spark.createDataFrame(rows, RELEASE_RECORDS_SCHEMA)


def listing_html(*entries: tuple[str, str]) -> str:
    """Build an HTML directory listing from (state code, timestamp string) pairs."""
    lines = "".join(
        f'{time}       1000 <a href="#">{code}.zip</a><br> ' for code, time in entries
    )
    return (
        f'<html><pre><a href="/">[To Parent Directory]</a><br><br>{lines}</pre></html>'
    )


def listing_pages(
    spark: SparkSession, *pages: tuple[int, int, str | None]
) -> DataFrame:
    """Build one listing page row per (site ID, fetch month, HTML), with page IDs starting at 0."""
    rows = [
        (index, site_id, f"https://site{site_id}.example/", month(month_num), 200, html)
        for index, (site_id, month_num, html) in enumerate(pages)
    ]
    return spark.createDataFrame(rows, LISTING_PAGES_SCHEMA)


def dbf_bytes(
    fields: Sequence[tuple[str, str, int, int]],
    records: Sequence[Sequence],
    deleted: Sequence[int] = (),
) -> bytes:
    """Serialize records as a dBASE III file, with fields given as (name, type, width, decimals)."""
    record_length = 1 + sum(width for _, _, width, _ in fields)
    data = struct.pack(
        "<B3xIHH20x", 3, len(records), 33 + 32 * len(fields), record_length
    )
    for name, field_type, width, decimals in fields:
        data += struct.pack(
            "<11sc4xBB14x", name.encode(), field_type.encode(), width, decimals
        )
    data += b"\r"
    for index, record in enumerate(records):
        data += b"*" if index in deleted else b" "
        for value, (_, field_type, width, _) in zip(record, fields, strict=True):
            text = "" if value is None else str(value)
            cell = value if isinstance(value, bytes) else text.encode("latin-1")
            data += cell.ljust(width) if field_type == "C" else cell.rjust(width)
    return data


def zip_bytes(
    members: Mapping[str, bytes], compression: int = zipfile.ZIP_DEFLATED
) -> bytes:
    """Build an in-memory ZIP archive from the given members."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for name, data in members.items():
            archive.writestr(name, data)
    return buffer.getvalue()


def claims_dbf(*overrides: Mapping, deleted: Sequence[int] = ()) -> bytes:
    """Build a dBASE file with one record per mapping of overrides to `DEFAULT_CLAIM`."""
    records = [
        [(DEFAULT_CLAIM | override)[field[0].lower()] for field in CLAIM_FIELDS]
        for override in overrides
    ]
    return dbf_bytes(CLAIM_FIELDS, records, deleted)


def state_archive(uf: str, *overrides: Mapping) -> bytes:
    """Build a state's ZIP archive containing a claims dBASE file and a stub shapefile."""
    return zip_bytes({f"{uf}.shp": b"geometry", f"{uf}.dbf": claims_dbf(*overrides)})


def write_files(directory: Path, files: Mapping[str, bytes | str]) -> str:
    """Write files under `directory`, encoding text as UTF-8, and return the directory path."""
    for name, content in files.items():
        (directory / name).parent.mkdir(parents=True, exist_ok=True)
        (directory / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(directory)
