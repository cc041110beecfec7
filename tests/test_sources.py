import csv
import io
import os
import random
import zipfile
from datetime import date
from hashlib import sha256

import pytest
from pyspark.sql.functions import lit, spark_partition_id

from orebook.functions.text import file_name
from orebook.register import SOURCE_FIELDS
from orebook.sources import archives, dbase
from orebook.sources.files import checksum_files, list_files
from tests.support.builders import (
    CLAIM_FIELDS,
    claims_dbf,
    dbf_bytes,
    write_files,
    zip_bytes,
)
from tests.support.compare import assert_rows_equal, get_physical_plan

# Written byte by byte so that a bug shared by the reader and the test builder cannot go undetected.
# Contains the fields NUMERO N(6,0) and NOME C(4), and three records; the second is marked deleted.
HANDWRITTEN_DBF = bytes.fromhex(
    "037c0305 03000000 6100 0b00 0000000000000000000000000000000000000000"
    "4e554d45524f0000000000 4e 00000000 06 00 0000000000000000000000000000"
    "4e4f4d4500000000000000 43 00000000 04 00 0000000000000000000000000000"
    "0d 20 202020203432 4ec34f20 2a 202020203433 58202020 20 202020202020 20202020 1a"
)


@pytest.fixture
def listed(spark, tmp_path):
    """Return a helper that writes files and lists them in a DataFrame with a `name` column."""
    return lambda files: list_files(
        spark, write_files(tmp_path / "in put", files)
    ).select(file_name("path").alias("name"), "path", "n_bytes")


def test_list_files_reads_metadata_only(spark, tmp_path):
    input_dir = write_files(
        tmp_path, {"a/x.zip": b"12345", "y.tmp": b"1", "a/.hidden.zip": b"1"}
    )
    os.utime(tmp_path / "a/x.zip", (1730611800, 1730611800))
    files_df = list_files(spark, input_dir, "*.zip")
    assert "content" not in get_physical_plan(files_df)
    assert_rows_equal(
        checksum_files(files_df).drop("path"),
        [(5, 1730611800, sha256(b"12345").hexdigest())],
    )


def test_list_files_includes_empty_files_and_preserves_spark_conf(spark, tmp_path):
    files = {
        "a/b/c/x.zip": b"",
        "y.zip": b"",
        "_temporary/z.zip": b"1",
        "a/_b/z.zip": b"1",
    }
    conf_before = spark.conf.getAll
    files_df = list_files(spark, write_files(tmp_path, files))
    assert_rows_equal(
        files_df.select(file_name("path"), "n_bytes"), [("x.zip", 0), ("y.zip", 0)]
    )
    assert spark.conf.getAll == conf_before


class TestDbase:
    def test_reads_handwritten_file(self, listed):
        headers_df = dbase.read_headers(listed({"a.dbf": HANDWRITTEN_DBF}))
        records_df = dbase.read_dbf(
            headers_df, {"nome": "string", "numero": "bigint", "uso": "string"}
        )
        assert_rows_equal(
            records_df.select("rec", "nome", "numero", "uso"),
            [(0, "NÃO", 42, None), (2, "", None, None)],
        )

    def test_split_reads_return_each_record_once(self, listed):
        data = dbf_bytes(
            [("N", "N", 9, 0)], [[n] for n in range(1000)], deleted=range(0, 1000, 7)
        )
        headers_df = dbase.read_headers(listed({"a.dbf": data}))
        records_df = dbase.read_dbf(headers_df, {"n": "bigint"}, split_bytes=330)
        assert_rows_equal(
            records_df.select("rec", "n"), [(n, n) for n in range(1000) if n % 7]
        )
        assert records_df.select(spark_partition_id()).distinct().count() > 4

    @pytest.mark.parametrize(
        ("field", "column", "cases"),
        [
            (
                ("C", 5, 0),
                "text_value",
                {b" a \0 ": " a", b"": "", b"a\0\x80\t": "a\0€\t"},
            ),
            (
                ("N", 20, 0),
                "long_value",
                {b"-7": -7, b"": None, b"***": None, b"9" * 20: None},
            ),
            (
                ("N", 6, 2),
                "double_value",
                {b"1.50": 1.5, b"2": 2.0, b"1 5": None, b"nan": None},
            ),
            (("F", 6, 0), "double_value", {b"1e3": 1000.0, b"4\0\0": 4.0}),
            (
                ("D", 8, 0),
                "date_value",
                {b"20240229": date(2024, 2, 29), b"20230229": None},
            ),
            (("D", 8, 0), "date_value", {b"": None, b"00000101": None, b"2024": None}),
            (
                ("L", 1, 0),
                "bool_value",
                {b"y": True, b"T": True, b"N": False, b"f": False},
            ),
            (("L", 1, 0), "bool_value", {b"?": None, b"1": None, b"": None}),
        ],
    )
    def test_cells_populate_only_the_matching_typed_column(
        self, listed, field, column, cases
    ):
        data = dbf_bytes([("Mixed", *field)], [[cell] for cell in cases])
        cells_df = dbase.read_dbf_cells(
            dbase.read_headers(listed({"a.dbf": data})), "windows-1252"
        )
        rows = [row.asDict() for row in cells_df.orderBy("rec").collect()]
        assert [row.pop(column) for row in rows] == list(cases.values())
        assert {(row["field_name"], row["field_type"]) for row in rows} == {
            ("mixed", field[0])
        }
        assert all(
            row[name] is None for row in rows for name in row if name.endswith("_value")
        )

    def test_truncation_check_uses_full_length_of_binary_content(self, spark):
        data = dbf_bytes([("N", "N", 99, 0)], [[n] for n in range(1000)])
        files_df = spark.createDataFrame(
            [(data,), (data[:-1],), (None,)], "content binary"
        )
        assert_rows_equal(
            dbase.read_headers(files_df).select("n_records", "problem"),
            [(1000, None), (1000, "cut_short"), (None, "bad_header")],
        )

    def test_unreadable_files_are_flagged_and_yield_no_records(self, listed):
        # The corruption in these files is synthetic.
        files = {
            "foreign": b"\x30" + HANDWRITTEN_DBF[1:],
            "half_header": HANDWRITTEN_DBF[:70],
            "half_record": HANDWRITTEN_DBF[:-2],
            "narrow": HANDWRITTEN_DBF[:10] + b"\x05" + HANDWRITTEN_DBF[11:],
            "recordless": dbf_bytes(CLAIM_FIELDS, []),
            "all_deleted": claims_dbf({}, deleted=[0]),
        }
        headers_df = dbase.read_headers(listed(files))
        problems = ["bad_header", "bad_header", "cut_short", "bad_layout", None, None]
        assert_rows_equal(
            headers_df.select("name", "problem"), zip(files, problems, strict=True)
        )
        assert dbase.read_dbf_cells(headers_df).count() == 0


class TestArchives:
    def test_reports_status_for_each_corruption_type(self, spark, listed):
        # The corruption in these archives is synthetic.
        valid_dbf = claims_dbf({}, {}, {}, deleted=[1])
        uncompressed_zip = zip_bytes(
            {"a.dbf": valid_dbf + b"tail", "other": b"spare"}, zipfile.ZIP_STORED
        )
        compression_methods = (
            zipfile.ZIP_DEFLATED,
            zipfile.ZIP_BZIP2,
            zipfile.ZIP_LZMA,
        )
        compressed_zips = [
            zip_bytes({"a.dbf": valid_dbf}, method) for method in compression_methods
        ]
        cases = [
            *((data, "ok", 2, 1) for data in compressed_zips),
            *(
                (data[:45] + b"\xff" * 20 + data[65:], "bad_member", None, None)
                for data in compressed_zips
            ),
            (uncompressed_zip.replace(b"spare", b"SPARE"), "ok", 2, 1),
            (uncompressed_zip.replace(b"tail", b"TAIL"), "bad_member", None, None),
            (uncompressed_zip[:-30], "bad_zip", None, None),
            (b"<p>", "bad_zip", None, None),
            (
                zip_bytes({"in/a.dbf": valid_dbf, "A.dbf": valid_dbf}),
                "no_member",
                None,
                None,
            ),
            (zip_bytes({"a.dbf": valid_dbf[:-1]}), "bad_dbf", None, None),
            (zip_bytes({"a.dbf": b""}), "bad_dbf", None, None),
            (zip_bytes({"a.dbf": HANDWRITTEN_DBF}), "missing_field", None, None),
            (zip_bytes({"a.dbf": claims_dbf()}), "ok", 0, 0),
        ]
        files = {str(index): case[0] for index, case in enumerate(cases)}
        expected = [(str(index), *case[1:]) for index, case in enumerate(cases)]
        content_df = spark.createDataFrame(
            list(files.items()), "name string, content binary"
        )
        for source_df in (content_df, listed(files)):
            archives_df = source_df.withColumn("member_name", lit("a.dbf"))
            result_df = archives.inspect_archives(archives_df, list(SOURCE_FIELDS))
            assert_rows_equal(
                result_df.select("name", "status", "n_live", "n_deleted"), expected
            )

    def test_storage_error_is_raised_instead_of_reported_as_corruption(
        self, spark, tmp_path
    ):
        missing_df = spark.createDataFrame(
            [(f"{tmp_path}/lost.zip", "a.dbf")], ["path", "member_name"]
        )
        with pytest.raises(Exception, match="FileNotFoundError"):
            archives.inspect_archives(missing_df, []).collect()

    def test_extracts_only_intact_requested_members(self, listed, tmp_path):
        valid_zip = zip_bytes(
            {"a.dbf": b"table", "a.shp": b"geometry"}, zipfile.ZIP_STORED
        )
        files_df = listed(
            {"good": valid_zip, "bad": valid_zip.replace(b"table", b"TABLE")}
        )
        archives_df = files_df.withColumn("member_name", lit("a.dbf"))
        members_df = archives.unzip_members(archives_df, str(tmp_path / "out"), "name")
        assert_rows_equal(
            members_df.select("status", "member_bytes", "sha256"),
            [("ok", 5, sha256(b"table").hexdigest()), ("bad_member", None, None)],
        )
        assert [path.read_bytes() for path in tmp_path.glob("out/*/*")] == [b"table"]

    def test_streams_member_larger_than_batch_size(self, listed):
        fields = [("N", "N", 9, 0), *((f"PAD{n}", "C", 250, 0) for n in range(100))]
        data = dbf_bytes(fields, [[0] + [""] * 100])
        header, record = data[:-25_010], data[-25_010:]
        body = b"".join(b" %9d" % n + record[10:] for n in range(1000))
        large_dbf = header[:4] + (1000).to_bytes(4, "little") + header[8:] + body
        files_df = listed({"a.zip": zip_bytes({"a.dbf": large_dbf})})
        archives_df = files_df.withColumn("member_name", lit("a.dbf"))
        unpacked_df = archives.unpack_archives(
            archives_df.withColumn("wants_records", lit(True)), ["n"]
        )
        result_df = unpacked_df.selectExpr(
            "status", "rec", "bigint(string(substring(record, 1, 10)))"
        )
        assert_rows_equal(
            result_df, [("ok", None, None), *((None, n, n) for n in range(1000))]
        )
