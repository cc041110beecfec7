"""Row-by-row reference implementations of the jobs. They share no logic with the library."""

import csv
import io
import re
import struct
import zipfile
import zlib
from collections import defaultdict
from contextlib import suppress
from datetime import date, datetime
from html.parser import HTMLParser

import pyarrow.parquet as pq
from pandas._libs.parsers import STR_NA_VALUES

from orebook.register import PLACEHOLDER, STATES

FIELDS = ("numero", "ano", "area_ha", "fase", "ult_evento", "nome", "subs", "uso")
PROCESS_WIDTHS = {
    "numero": 6,
    "ano": 4,
    "nome": 150,
    "subs": 50,
    "uso": 50,
    "cod_ult": 4,
    "desc_ult": 100,
}
_ENTRY_PATTERN = r"(\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2} [AP]M)\s?[0-9]+ ([A-Z]{2}).zip"
_NUMBER_PATTERN = r"(?a)[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
_EVENT_PATTERN = r"(?a)(\d+) - (.*) EM (\d{2})/(\d{2})/\d{4}"


def table(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


class _TextCollector(HTMLParser):
    text = ""

    def handle_data(self, data: str) -> None:
        if self.cdata_elem not in ("script", "style"):
            self.text += data


def plain_text(html: str | None) -> str | None:
    if html is None:
        return None
    collector = _TextCollector()
    collector.feed(html)
    collector.close()
    return collector.text


def listing(html: str | None) -> str | None:
    parts = (plain_text(html) or "").split("[To Parent Directory]")
    return parts[1] if len(parts) > 1 else None


def squeeze_spaces(text: str | None) -> str | None:
    return text and re.sub(
        " +", lambda match: " " * ((len(match[0]) + 1) // 2 % 2), text
    )


def manifest(html: str | None) -> dict[str, datetime]:
    """Return the listed timestamp for each state, or an empty dict if the page is invalid."""
    raw_timestamps = {
        entry[2]: entry[1]
        for entry in re.finditer(_ENTRY_PATTERN, squeeze_spaces(listing(html)) or "")
    }
    with suppress(ValueError):
        if raw_timestamps.keys() <= set(STATES):
            return {
                uf: datetime.strptime(ts, "%m/%d/%Y %I:%M %p")
                for uf, ts in raw_timestamps.items()
            }
    return {}


def latest_listings(pages: list[dict]) -> dict[tuple[int, str], datetime]:
    latest_by_site = {}
    for page in sorted(pages, key=lambda page: (page["fetched_at"], page["page_id"])):
        latest_by_site[page["site_id"]] = manifest(page["html"]) or latest_by_site.get(
            page["site_id"], {}
        )
    return {
        (site_id, uf): ts
        for site_id, timestamps in latest_by_site.items()
        for uf, ts in timestamps.items()
    }


def dbf_fields(data: bytes | None) -> list[tuple[str, str, int, int]] | None:
    if (
        not data
        or data[0] != 3
        or len(data) < max(33, int.from_bytes(data[8:10], "little"))
    ):
        return None
    fields, offset = [], 32
    while data[offset] != 0x0D:
        name = data[offset : offset + 11].strip(b"\0").decode().lower()
        fields.append(
            (name, chr(data[offset + 11]), data[offset + 16], data[offset + 17])
        )
        offset += 32
    return fields


def dbf_records(
    data: bytes | None, code_page: str = "latin-1"
) -> list[dict | None] | None:
    """Parse records in file order, with None for deleted ones. Return None if the file is unreadable."""
    fields = dbf_fields(data)
    if fields is None:
        return None
    n_records, header_length, record_length = struct.unpack("<IHH", data[4:12])
    if len(data) < header_length + n_records * record_length:
        return None
    records = []
    for offset in range(
        header_length, header_length + n_records * record_length, record_length
    ):
        buffer = io.BytesIO(data[offset + 1 : offset + record_length])
        record = {
            f[0]: _dbf_value(buffer.read(f[2]), f[1], f[3], code_page) for f in fields
        }
        records.append(record if data[offset] == 0x20 else None)
    return records


def _dbf_value(cell: bytes, field_type: str, decimals: int, code_page: str) -> object:
    if field_type == "C":
        return cell.decode(code_page, "replace").rstrip(" \0")
    if field_type == "L":
        return {b"t": True, b"y": True, b"f": False, b"n": False}.get(cell.lower())
    with suppress(ValueError):
        if field_type == "D":
            return date(int(cell[:4]), int(cell[4:6]), int(cell[6:]))
        return int(cell) if field_type == "N" and not decimals else float(cell)
    return None


def read_member(archive: dict) -> bytes | str:
    """Return the bytes of the archive's .dbf member, or an error status if it cannot be read."""
    try:
        zip_file = zipfile.ZipFile(io.BytesIO(archive["zip_bytes"] or b""))
    except zipfile.BadZipFile:
        return "bad_zip"
    try:
        return zip_file.read(archive["file_name"].removesuffix(".zip") + ".dbf")
    except KeyError:
        return "no_member"
    except (zipfile.BadZipFile, zlib.error):
        return "bad_member"


def archive_status(archive: dict) -> str:
    if archive["file_name"] not in [f"{uf}.zip" for uf in STATES]:
        return "bad_name"
    data = read_member(archive)
    if isinstance(data, str):
        return data
    if dbf_records(data) is None:
        return "bad_dbf"
    return (
        "ok"
        if set(FIELDS) <= {field[0] for field in dbf_fields(data)}
        else "missing_field"
    )


def usable_versions(archives: list[dict]) -> dict[tuple[int, str, datetime], dict]:
    """Return the valid archive with the highest ID per (site, state, modified_at), oldest first."""
    return {
        (archive["site_id"], archive["file_name"][:2], archive["modified_at"]): archive
        for archive in sorted(
            archives, key=lambda row: (row["modified_at"], row["archive_id"])
        )
        if archive_status(archive) == "ok"
    }


def latest_archives(archives: list[dict]) -> list[dict]:
    return list(
        {
            key[:2]: archive for key, archive in usable_versions(archives).items()
        }.values()
    )


def raw_records(archives: list[dict]) -> list[dict]:
    """Return the non-deleted records of valid archives, ordered by state, site and position."""
    return [
        {"site_id": archive["site_id"], "uf": archive["file_name"][:2]}
        | {"archive_id": archive["archive_id"], "rec": index}
        | {name: record[name] for name in FIELDS}
        for archive in sorted(
            archives, key=lambda row: (row["file_name"], row["site_id"])
        )
        for index, record in enumerate(dbf_records(read_member(archive)))
        if record is not None
    ]


def replay(data_dir: str, cutoffs: list[datetime]) -> tuple[list[tuple], list[dict]]:
    """Simulate one refresh per cutoff and return all status rows and the final raw records."""
    versions = usable_versions(table(data_dir, "claim_archives"))
    stored, statuses = {}, []
    for run_no, cutoff in enumerate(cutoffs, start=1):
        pages = [
            page
            for page in table(data_dir, "listing_pages")
            if page["fetched_at"] < cutoff
        ]
        for key, listed_at in latest_listings(pages).items():
            status = "failed"
            if key in stored and stored[key]["modified_at"] >= listed_at:
                status = "current"
            elif (*key, listed_at) in versions:
                status, stored[key] = "loaded", versions[*key, listed_at]
            stored_at = stored[key]["modified_at"] if key in stored else None
            n_records = len(raw_records([stored[key]])) if key in stored else 0
            statuses.append((run_no, *key, listed_at, status, stored_at, n_records))
    return statuses, raw_records(list(stored.values()))


def clean_records(records: list[dict]) -> list[dict]:
    """Clean and deduplicate raw records, keeping the first per key. Input must be in source order."""
    claims_by_key = {}
    for record in records:
        row = {
            name: None if value == PLACEHOLDER else value
            for name, value in record.items()
        }
        key = row["numero"], row["ano"], row["fase"], row["uf"]
        if None not in key and row["nome"] is not None:
            event_match = re.search(_EVENT_PATTERN, row["ult_evento"] or "")
            parts = event_match.groups() if event_match else [None] * 4
            row |= zip(("cod_ult", "desc_ult", "dia", "mes"), parts, strict=True)
            claims_by_key.setdefault(
                key, row | {"numero": str(key[0]), "ano": str(key[1])}
            )
    return list(claims_by_key.values())


def published(claims: list[dict]) -> tuple[list[tuple], list[tuple]]:
    """Build the valid `processos` and `fases` rows from cleaned claims, which must be in order."""
    by_process = defaultdict(list)
    for claim in claims:
        row = {
            name: None if value in STR_NA_VALUES else value
            for name, value in claim.items()
        }
        if None not in (row["numero"], row["ano"]):
            by_process[row["numero"], row["ano"]].append(row)
    processos, fases = [], {}
    for key, rows in by_process.items():
        first = {
            c: next((r[c] for r in rows if r[c] is not None), None)
            for c in PROCESS_WIDTHS
        }
        if not first["nome"] or any(
            len(first[c] or "") > w for c, w in PROCESS_WIDTHS.items()
        ):
            continue
        values = list(first.values())
        processos.append(
            (*values[:3], sum(row["area_ha"] or 0.0 for row in rows), *values[3:])
        )
        for row in rows:
            has_valid_widths = all(
                len(row[name] or "") <= 2 for name in ("mes", "dia", "uf")
            )
            if (
                has_valid_widths
                and row["uf"]
                and row["fase"]
                and len(row["fase"]) <= 50
            ):
                phase = row["fase"], row["uf"]
                fases.setdefault((*key, *phase), (*key, row["mes"], row["dia"], *phase))
    return processos, list(fases.values())


def csv_records(text: str | None, columns: list[str]) -> list[dict]:
    records = []
    for row in csv.DictReader(io.StringIO((text or "").lstrip("\r\n"), newline="")):
        record = {
            c: None if row.get(c) in STR_NA_VALUES else row.get(c) for c in columns
        }
        if "area_ha" in record:
            number_match = re.fullmatch(_NUMBER_PATTERN, record["area_ha"] or "")
            record["area_ha"] = number_match and float(number_match[0])
        records.append(record)
    return records


def bounded_edit_distance(left: str, right: str, max_distance: int) -> int | None:
    """Return the Levenshtein distance, or None if it exceeds `max_distance`."""
    while left and right and left[0] == right[0]:
        left, right = left[1:], right[1:]
    if left == right:
        return 0
    if max_distance == 0 or abs(len(left) - len(right)) > max_distance:
        return None
    suffix_pairs = ((left[1:], right), (left, right[1:]), (left[1:], right[1:]))
    distances = [
        d
        for a, b in suffix_pairs
        if (d := bounded_edit_distance(a, b, max_distance - 1)) is not None
    ]
    return min(distances) + 1 if distances else None


def find_similar_pairs(
    texts: set[str], max_distance: int
) -> list[tuple[str, str, int]]:
    pairs = (
        (a, b, bounded_edit_distance(a, b, max_distance))
        for a in texts
        for b in texts
        if a < b
    )
    return [pair for pair in pairs if pair[2] is not None]


def find_shortest_paths(
    source: object, edges: list[tuple]
) -> dict[object, tuple[int, object]]:
    """Map each reachable node to (hop count, smallest predecessor) using breadth-first search."""
    visited, frontier = {source: (0, None)}, {source}
    while frontier:
        next_edges = sorted(
            (src, dst) for src, dst in edges if src in frontier and dst not in visited
        )
        for src, dst in next_edges:
            visited.setdefault(dst, (visited[src][0] + 1, src))
        frontier = {dst for _, dst in next_edges}
    return visited


def find_connected_components(edges: list[tuple]) -> set[frozenset]:
    components = {}
    for src, dst in edges:
        smaller, larger = sorted(
            (components.setdefault(node, {node}) for node in (src, dst)), key=len
        )
        if smaller is not larger:
            larger |= smaller
            components.update(dict.fromkeys(smaller, larger))
    return {
        frozenset(nodes)
        for nodes in {id(nodes): nodes for nodes in components.values()}.values()
    }
