from collections import defaultdict
from contextlib import suppress
from itertools import product

from pyspark.sql.functions import col, lit

from orebook.plans.ingest import archives, audits, layouts, queries
from orebook.plans.inputs import read_archives
from orebook.plans.steps import queries as steps
from orebook.register import STATES
from orebook.sinks.rejects import RejectLog
from orebook.sources.files import list_files
from tests.support import by_hand
from tests.support.builders import (
    dbf_bytes,
    raw_claims,
    write_files,
)
from tests.support.compare import assert_rows_equal


def test_unreadable_dbf_files_are_rejected(spark, tmp_path):
    files = {
        "good.dbf": dbf_bytes([("NOME", "C", 4, 0)], [["é".encode()]]),
        "bad.dbf": b"text",
    }
    files_df = list_files(
        spark, write_files(tmp_path / "in", files | {"empty.dbf": b""})
    )
    rejects = RejectLog(spark, str(tmp_path / "rejects"))
    cells = layouts.read_typed_cells(
        files_df.selectExpr("path", "'UTF-8' AS code_page"), rejects
    )
    assert_rows_equal(cells.select("text_value"), [("é",)])
    assert_rows_equal(rejects.read("dbf_files").select("reason"), [("bad_header",)] * 2)


def test_all_invalid_archives_are_rejected(spark, data_dir):
    rejects = RejectLog(spark)
    archives.unpack_latest_archives(read_archives(spark, data_dir), STATES, rejects)
    invalid_df = queries.archive_validation(spark, data_dir).filter("status != 'ok'")
    rejected_df = rejects.read("archives").select("archive_id", "reason")
    assert_rows_equal(rejected_df, invalid_df.select("archive_id", "status"))


def test_archive_validation(spark, data_dir):
    expected = []
    for archive in by_hand.table(data_dir, "claim_archives"):
        status = by_hand.archive_status(archive)
        counts = (None, None)
        if status == "ok":
            records = by_hand.dbf_records(by_hand.read_member(archive))
            counts = len(records) - records.count(None), records.count(None)
        expected.append((archive["archive_id"], status, *counts))
    assert_rows_equal(queries.archive_validation(spark, data_dir), expected)


def test_archive_shrinkage(spark, data_dir):
    previous, expected = {}, []
    valid_versions = by_hand.usable_versions(by_hand.table(data_dir, "claim_archives"))
    for (site_id, uf, modified_at), archive in valid_versions.items():
        n_records = len(by_hand.raw_records([archive]))
        previous_at, n_previous = previous.get((site_id, uf), (None, 0))
        previous[site_id, uf] = modified_at, n_records
        if n_previous and 4 * n_records <= 3 * n_previous:
            version = site_id, uf, modified_at, archive["archive_id"], n_records
            expected.append(
                (*version, previous_at, n_previous, 1 - n_records / n_previous)
            )
    assert_rows_equal(queries.archive_shrinkage(spark, data_dir), expected)


def test_site_conflicts_ignore_records_dropped_by_cleaning(spark):
    site_overrides = [(1, {}), (1, {"nome": "LATER"}), (2, {})]
    site_overrides += [
        (3, {"numero": 2}),
        (2, {"numero": 2, "area_ha": 2.0, "uso": None}),
    ]
    records = raw_claims(spark, *(overrides for _, overrides in site_overrides))
    site_id = lit([site for site, _ in site_overrides])[col("rec_id")]
    tagged_df = records.withColumns({"site_id": site_id, "rec": col("rec_id")})
    assert_rows_equal(
        audits.site_conflicts(tagged_df),
        [("2", "2020", "LAVRA", "AC", 2, 2, "area_ha,uso")],
    )


def test_site_conflicts(spark, data_dir):
    columns = ("area_ha", "nome", "subs", "uso", "cod_ult", "desc_ult", "dia", "mes")
    versions = defaultdict(list)
    for archive in by_hand.latest_archives(by_hand.table(data_dir, "claim_archives")):
        for claim in by_hand.clean_records(by_hand.raw_records([archive])):
            versions[claim["numero"], claim["ano"], claim["fase"], claim["uf"]].append(
                claim
            )
    expected = [
        (
            *key,
            len(claims),
            min(claim["site_id"] for claim in claims),
            ",".join(conflicting_columns),
        )
        for key, claims in versions.items()
        if (
            conflicting_columns := [
                name for name in columns if len({claim[name] for claim in claims}) > 1
            ]
        )
    ]
    assert_rows_equal(queries.site_conflicts(spark, data_dir), expected)


def test_schema_drift(spark, data_dir):
    file_ids = defaultdict(list)
    for file in by_hand.table(data_dir, "dbf_files"):
        for variant in by_hand.dbf_fields(file["dbf_bytes"]) or []:
            file_ids[variant].append(file["file_id"])
    ranked = sorted(file_ids, key=lambda v: (len(file_ids[v]), v[2], v[3], -ord(v[1])))
    most_common = {variant[0]: variant for variant in ranked}
    expected = [
        (*v, len(ids), min(ids), most_common[v[0]] == v) for v, ids in file_ids.items()
    ]
    assert_rows_equal(queries.dbf_schema_drift(spark, data_dir), expected)


def get_active_records(dbf_file):
    records = (
        by_hand.dbf_records(dbf_file["dbf_bytes"], dbf_file["code_page"] or "latin-1")
        or []
    )
    return {
        record_index: record for record_index, record in enumerate(records) if record
    }


def is_garbled(text):
    with suppress(UnicodeError):
        return text.encode("latin-1").decode() != text
    return False


def test_text_cells_are_decoded_with_file_code_page(spark, data_dir):
    expected = []
    for file in by_hand.table(data_dir, "dbf_files"):
        values = (
            value
            for record in get_active_records(file).values()
            for value in record.values()
        )
        if cells := [value for value in values if isinstance(value, str)]:
            undecodable = [
                cell for cell in cells if "\N{REPLACEMENT CHARACTER}" in cell
            ]
            garbled = list(filter(is_garbled, cells))
            example = min(undecodable + garbled, default=max(cells))
            counts = len(cells), len(undecodable), len(garbled)
            expected.append((file["file_id"], file["code_page"], *counts, example))
    assert_rows_equal(steps.decode_text(spark, data_dir), expected)


def test_only_files_with_encoding_mismatch_are_flagged(spark, tmp_path):
    code_pages = ["UTF-8", "ISO-8859-1"]
    files = [
        (
            file_id,
            declared,
            dbf_bytes([("NOME", "C", 200, 0)], [["AÇÃO".encode(actual)]]),
        )
        for file_id, (declared, actual) in enumerate(product(code_pages, code_pages))
    ]
    files_df = spark.createDataFrame(
        files, "file_id bigint, code_page string, dbf_bytes binary"
    )
    files_df.write.parquet(f"{tmp_path}/dbf_files.parquet")
    error_counts = steps.decode_text(spark, str(tmp_path)).select(
        "file_id", "n_undecodable", "n_garbled"
    )
    assert_rows_equal(error_counts, [(0, 0, 0), (1, 1, 0), (2, 0, 1), (3, 0, 0)])


def test_state_from_file_name_overrides_uf_column(spark, data_dir):
    expected, n_overridden = [], 0
    for file in by_hand.table(data_dir, "dbf_files"):
        uf = file["file_name"].partition(".")[0]
        for record_index, record in get_active_records(file).items():
            expected.append((file["file_id"], record_index, record.get("numero"), uf))
            n_overridden += record.get("uf") != uf
    assert n_overridden
    assert_rows_equal(steps.tag_source(spark, data_dir), expected)
