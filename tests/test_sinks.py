import math
import uuid
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from threading import Barrier

import pytest
from pyspark.sql.functions import lit, raise_error, spark_partition_id

from orebook.operators.constraints import ColumnSpec, ConstraintError, TableSpec
from orebook.operators.skew import WRITE_SALT_BUCKETS
from orebook.runtime import session_settings
from orebook.sinks.commits import CommitLog, ConcurrentWriteError
from orebook.sinks.database import DatabaseTarget, append_jdbc
from orebook.sinks.partitions import (
    PartitionStore,
    overwrite_partitions,
    read_partitions,
)
from orebook.sinks.targets import (
    ParquetTarget,
    publish_tables,
    read_or_empty,
    replace_table,
)
from orebook.storage import locate
from tests.support.compare import assert_rows_equal

CODE = ColumnSpec("code", width=3, required=True)
PARENT = TableSpec("parent", (CODE, ColumnSpec("note", width=5)), ("code",))
CHILD = TableSpec(
    "child", (CODE, ColumnSpec("note", 5, True)), ("code", "note"), PARENT
)


@pytest.fixture
def rows(spark):
    return lambda *values: spark.createDataFrame(
        list(values), "code string, note string"
    )


class TestParquetTarget:
    def test_failed_publish_leaves_tables_unchanged(self, spark, tmp_path, rows):
        target = ParquetTarget(spark, str(tmp_path))
        old_df = rows(("1", "old"))
        new_df = rows(("2", "new"))
        target.publish({"parent": old_df, "child": old_df, "other": old_df})
        with pytest.raises(Exception, match="disk full"):
            failing_df = new_df.withColumn(
                "note", raise_error("disk full").cast("string")
            )
            target.publish({"parent": new_df, "child": failing_df})
        tables_before = target.read_together("parent", "child")
        tables_after = publish_tables({"parent": new_df, "child": new_df}, target)
        for df in (*tables_before, target.read("other")):
            assert_rows_equal(df, old_df)
        for df in tables_after.values():
            assert_rows_equal(df, new_df)
        current_dirs = {
            path.rpartition("/")[0]
            for df in tables_after.values()
            for path in df.inputFiles()
        }
        superseded_dirs = {
            folder.replace("file:", "file://") for folder in target.superseded_folders()
        }
        assert len(superseded_dirs) == 4 and not superseded_dirs & current_dirs

    def test_replace_table_supports_self_overwrite_and_empty_input(
        self, spark, tmp_path, rows
    ):
        target = ParquetTarget(spark, str(tmp_path))
        assert read_or_empty(spark, target, PARENT).columns == ["code", "note"]
        initial_df = replace_table(rows(("1", "a"), ("2", "b")), target, "parent")
        assert_rows_equal(
            replace_table(initial_df.filter("code = '2'"), target, "parent"),
            [("2", "b")],
        )
        assert_rows_equal(replace_table(initial_df.limit(0), target, "parent"), [])


class TestPartitions:
    def test_overwrite_replaces_or_clears_only_targeted_partitions(
        self, spark, tmp_path, rows
    ):
        path = str(tmp_path)
        overwrite_partitions(
            rows(("01", "a"), ("B", "b"), ("C", "c"), ("", "d")), path, "code"
        )
        mtimes_before = {
            file: file.stat().st_mtime_ns
            for file in tmp_path.rglob("code=01/*.parquet")
        }
        overwrite_partitions(
            rows(("B", "new")), path, "code", rows(("C", None)).select("code")
        )
        assert_rows_equal(
            read_partitions(spark, path, "code"), [("01", "a"), ("B", "new"), ("", "d")]
        )
        assert {
            f: f.stat().st_mtime_ns for f in tmp_path.rglob("code=01/*.parquet")
        } == mtimes_before

    def test_read_prunes_unselected_partitions(self, spark, tmp_path, rows):
        overwrite_partitions(rows(("A", "a"), ("B", "b")), str(tmp_path), "code")
        for file in tmp_path.rglob("code=B/*.parquet"):
            file.write_bytes(b"damaged for the test")
        assert_rows_equal(
            read_partitions(spark, str(tmp_path), "code", ["A", "Z"]), [("A", "a")]
        )
        assert_rows_equal(read_partitions(spark, str(tmp_path), "code", []), [])

    def test_replaces_rows_by_key_within_partition(self, spark, tmp_path, rows):
        store = PartitionStore(spark, str(tmp_path), "code", within=["note"])
        for version, keys in enumerate(
            [[("A", "x"), ("A", "y")], [("A", "x")], [("A", "x")]]
        ):
            load = store.begin()
            load.replace_keys(rows(*keys))
            load.write(rows(*keys).withColumn("version", lit(version)))
            load.commit()
        assert_rows_equal(store.current().read(), [("A", "x", 2), ("A", "y", 0)])
        assert sorted(f.split("/")[-2] for f in store.superseded_folders()) == [
            "ledger",
            "ledger",
            "rows",
        ]

    def test_large_partition_is_written_by_multiple_tasks(
        self, spark, tmp_path, as_on_a_cluster
    ):
        df = spark.range(0, 9000, 1, 40).selectExpr(
            "'A' AS code", "id", "map(1, 2) AS tags"
        )
        overwrite_partitions(df, str(tmp_path), "code")
        assert 3 < len(list(tmp_path.rglob("code=A/*.parquet"))) <= WRITE_SALT_BUCKETS
        assert_rows_equal(read_partitions(spark, str(tmp_path), "code"), df)

    def test_compaction_preserves_rows_and_ledger_and_drops_stale_rows(
        self, spark, tmp_path, rows
    ):
        store = PartitionStore(spark, str(tmp_path), "code", within=["note"])
        store.compact()
        for version, keys in enumerate(
            [[("A", "x"), ("A", "y"), ("", "x")], [("A", "x")]]
        ):
            batch_df = rows(*keys).withColumn("version", lit(version))
            load = store.begin()
            load.replace_keys(batch_df)
            load.write(batch_df)
            load.commit()
        stamps_before = store.current().stamps
        store.compact()
        snapshot = store.current()
        for df in (snapshot.read(), snapshot.ledger().drop("load_id")):
            assert_rows_equal(df, [("A", "x", 1), ("A", "y", 0), ("", "x", 0)])
        assert snapshot.replaced_values == ["A"] and snapshot.stamps == stamps_before
        for fs, path in map(locate, store.superseded_folders()):
            fs.delete_dir(path)
        assert_rows_equal(
            spark.read.parquet(f"{tmp_path}/rows").select("version"), [(1,), (0,), (0,)]
        )
        assert store.current().read().count() == 3
        store.compact()
        assert store.current().load_id == snapshot.load_id

    def test_uncommitted_loads_are_isolated_and_first_commit_wins(
        self, spark, tmp_path, rows
    ):
        store = PartitionStore(spark, str(tmp_path), "code")
        slow_load = store.begin()
        quick_load = store.begin()
        slow_load.replace_keys(slow_load.write(rows(("A", "slow"))).select("code"))
        quick_load.replace_keys(quick_load.write(rows(("A", "quick"))).select("code"))
        assert store.current().is_empty
        quick_load.commit()
        with pytest.raises(ConcurrentWriteError):
            slow_load.commit()
        assert_rows_equal(store.current().read(), [("A", "quick")])
        with pytest.raises(ValueError, match="did not write ledger, rows"):
            store.begin().commit()


def test_exactly_one_concurrent_writer_commits(spark, tmp_path):
    log = CommitLog(spark, str(tmp_path))
    barrier = Barrier(2)

    def try_commit(base_commit, writer):
        barrier.wait()
        with suppress(ConcurrentWriteError):
            log.append(base_commit, {"writer": writer})
            return writer

    with ThreadPoolExecutor(2) as pool:
        for _ in range(50):
            [winner] = filter(None, pool.map(try_commit, [log.latest()] * 2, "ab"))
            assert log.latest().content == {"writer": winner}


class TestDatabase:
    @pytest.fixture
    def url(self, spark):
        """Return the JDBC URL of a Derby database embedded in the Spark JVM (no port is opened)."""
        null_stream_method = "java.io.OutputStream.nullOutputStream"
        spark._jvm.System.setProperty("derby.stream.error.method", null_stream_method)
        return f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"

    @staticmethod
    def table_names(spark, url):
        tables_df = spark.read.jdbc(url, "sys.systables").filter("tabletype = 'T'")
        return sorted(row.TABLENAME for row in tables_df.collect())

    def test_append_matches_columns_by_name_and_distinguishes_null_from_empty(
        self, spark, url, rows
    ):
        database = DatabaseTarget(spark, url)
        database.execute("CREATE TABLE notes (note VARCHAR(9), code VARCHAR(9))")
        dfs = [
            rows(("10", ""), ("11", None)),
            rows(("11", None), (None, " a "), ("x", "b")),
        ]
        for df in dfs:
            append_jdbc(df, url, "notes", batch_rows=1)
        with pytest.raises(ValueError, match="no column other"):
            append_jdbc(dfs[0].toDF("code", "other"), url, "notes")
        assert_rows_equal(
            database.read("notes", "code").select("code", "note"), dfs[0].union(dfs[1])
        )
        assert self.table_names(spark, url) == ["NOTES"]

    def test_publish_is_atomic(self, spark, url, rows):
        database = DatabaseTarget(spark, url, specs=[PARENT, CHILD])
        database.execute(
            "CREATE TABLE unrelated (n INT)", "INSERT INTO unrelated VALUES (1)"
        )
        database.publish({"parent": rows(("0", None)), "child": rows(("0", "first"))})
        valid_tables = {
            "parent": rows(("1", None)),
            "child": rows(("1", "a"), ("1", "b")),
        }
        database.publish(valid_tables)
        tables_with_orphan = {
            "parent": rows(("2", "new")),
            "child": rows(("3", "lost")),
        }
        with pytest.raises(Exception, match="violation of foreign key"):
            DatabaseTarget(spark, url).publish(tables_with_orphan)
        with pytest.raises(ConstraintError, match="foreign key of child"):
            database.publish(tables_with_orphan)
        with pytest.raises(ConstraintError, match="primary key of parent"):
            database.publish({"parent": rows(("2", "a"), ("2", "b")), "child": rows()})
        for name, expected_df in valid_tables.items():
            assert_rows_equal(database.read(name), expected_df)
        assert_rows_equal(database.read("unrelated"), [(1,)])
        assert self.table_names(spark, url) == ["CHILD", "PARENT", "UNRELATED"]

    def test_restages_rows_when_task_retry_writes_duplicates(self, spark, url, rows):
        class DuplicateOnceTarget(DatabaseTarget):
            copies = iter([2, 1])

            def write_staging(self, df, staging_table):
                super().write_staging(
                    df.union(df).limit(next(self.copies)), staging_table
                )

        database = DuplicateOnceTarget(spark, url)
        database.execute("CREATE TABLE notes (code VARCHAR(9), note VARCHAR(9))")
        database.append(rows(("1", "once")), "notes")
        assert_rows_equal(database.read("notes"), [("1", "once")])

    def test_append_uses_one_connection_per_batch_up_to_max_connections(
        self, spark, url
    ):
        connection_counts = []

        class ConnectionCountingTarget(DatabaseTarget):
            def write_staging(self, df, staging_table):
                connection_counts.append(df.rdd.getNumPartitions())
                super().write_staging(df, staging_table)

        database = ConnectionCountingTarget(
            spark, url, batch_rows=10, max_connections=3
        )
        database.execute("CREATE TABLE numbers (id BIGINT)")
        for n_rows in (0, 15, 100):
            database.append(spark.range(0, n_rows, 1, 1), "numbers")
        assert connection_counts == [1, 2, 3]
        assert database.read("numbers").count() == 115

    def test_reader_role_can_read_only_published_tables(self, spark, url, rows):
        jvm_system = spark._jvm.System
        jvm_system.setProperty("derby.database.sqlAuthorization", "true")
        try:
            database = DatabaseTarget(
                spark, url, specs=[PARENT], reader_role="dashboard"
            )
            database.execute("CREATE TABLE unrelated (n INT)")
        finally:
            jvm_system.clearProperty("derby.database.sqlAuthorization")
        database.publish({"parent": rows(("1", "a"))})
        DatabaseTarget(spark, url).publish({"parent": rows(("2", "b"))})
        reader_url = f"{url};user=dashboard"
        assert_rows_equal(spark.read.jdbc(reader_url, "app.parent"), [("2", "b")])
        with pytest.raises(Exception, match="permission|syntax"):
            spark.read.jdbc(reader_url, "app.unrelated").collect()

    def test_new_table_without_spec_uses_dataframe_schema(self, spark, url):
        df = spark.createDataFrame(
            [(1, 2.5, "a"), (None, None, None)], "n int, x double, t string"
        )
        replace_table(df.limit(1), DatabaseTarget(spark, url), "figures")
        result_df = replace_table(df, DatabaseTarget(spark, url), "figures")
        assert result_df.dtypes == df.dtypes
        assert_rows_equal(result_df, df)

    def test_schema_mismatch_recreates_table_and_preserves_grants(
        self, spark, url, rows
    ):
        jvm_system = spark._jvm.System
        jvm_system.setProperty("derby.database.sqlAuthorization", "true")
        try:
            database = DatabaseTarget(spark, url, specs=[PARENT, CHILD], recreate=True)
            database.execute(
                "CREATE TABLE child (n INT)", "GRANT SELECT ON child TO dashboard"
            )
        finally:
            jvm_system.clearProperty("derby.database.sqlAuthorization")
        with pytest.raises(Exception, match="truncation"):
            database.publish({"parent": rows(("1", "too long")), "child": rows()})
        assert database.read("child").columns == ["N"]
        for _ in range(2):
            database.publish({"parent": rows(("1", None)), "child": rows(("1", "a"))})
        assert_rows_equal(
            database.describe("child").drop("table_name"),
            [
                ("code", 1, "VARCHAR", 3, True, True, "parent", 1),
                ("note", 2, "VARCHAR", 5, True, True, None, 1),
            ],
        )
        assert_rows_equal(
            spark.read.jdbc(f"{url};user=dashboard", "app.child"), [("1", "a")]
        )

    @pytest.mark.parametrize("key", ["id", "'it\\'s ' || id"])
    def test_reads_are_partitioned_into_balanced_ranges(self, spark, url, key):
        df = spark.range(100).selectExpr(f"IF(id > 0, {key}, NULL) AS key")
        result_df = replace_table(
            df, DatabaseTarget(spark, url, batch_rows=25), "numbers"
        )
        assert_rows_equal(result_df, df)
        sizes = [
            row["count"]
            for row in result_df.groupBy(spark_partition_id()).count().collect()
        ]
        assert sorted(sizes) == [24, 25, 25, 26]

    def test_rejects_unsafe_sql_identifiers(self, spark, url):
        with pytest.raises(ValueError, match="not a plain SQL name"):
            DatabaseTarget(spark, url, reader_role="x; DROP TABLE parent")
