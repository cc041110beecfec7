from unittest.mock import Mock

import pytest

from orebook import runtime, storage


def fake_session(master, checkpoint_dir):
    session = Mock(
        **{"conf.get.return_value": checkpoint_dir, "sparkContext.master": master}
    )
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_cluster_requires_configured_checkpoint_dir():
    with pytest.raises(RuntimeError, match=runtime.CHECKPOINT_SETTING):
        runtime.shared_folder(fake_session("yarn", None))
    configured_session = fake_session("yarn", "hdfs://names/shared")
    runtime.shared_folder(configured_session)
    configured_session.sparkContext.setCheckpointDir.assert_called_once_with(
        "hdfs://names/shared"
    )


def test_materialize_writes_to_shared_folder_and_returns_stable_rows(spark):
    materialized_df = runtime.materialize(spark.range(3).selectExpr("uuid() AS id"))
    folder = storage.locate(runtime.shared_folder(spark))[1]
    assert all(folder in path for path in materialized_df.inputFiles())
    assert sorted(materialized_df.collect()) == sorted(
        materialized_df.select("id").collect()
    )


def test_scratch_scope_removes_only_its_own_data(spark):
    outer_df = runtime.materialize(spark.range(1))
    with runtime.scratch_scope(spark):
        [inner_df] = runtime.run_concurrently(
            spark, lambda: runtime.materialize(outer_df)
        )
        assert inner_df.count() == 1
    assert {storage.file_size(path) for path in inner_df.inputFiles()} == {None}
    assert outer_df.count() == 1


def test_persisted_dataframe_is_computed_once_and_unpersisted_on_failure(spark):
    rows_processed = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_processed.add(len(batch))
            yield batch

    df = spark.range(6, numPartitions=2).mapInArrow(count_rows, "id bigint")
    with pytest.raises(ZeroDivisionError), runtime.reusing(df):
        assert [df.filter(f"id < {n}").count() for n in (2, 5)] == [2, 5]
        assert df.storageLevel.useDisk and not df.storageLevel.useMemory
        raise ZeroDivisionError
    assert rows_processed.value == 6 and not df.storageLevel.useDisk


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(runtime.collect_bounded(spark.range(3), 3, "rows")) == 3
    with pytest.raises(ValueError, match="at most 2 rows"):
        runtime.collect_bounded(spark.range(3), 2, "rows")


def test_session_settings_are_restored(spark):
    settings = {
        "spark.sql.shuffle.partitions": 3,
        "spark.sql.files.maxRecordsPerFile": 5,
    }
    original_values = [spark.conf.get(name) for name in settings]
    with runtime.session_settings(spark, settings):
        assert [spark.conf.get(name) for name in settings] == ["3", "5"]
    assert [spark.conf.get(name) for name in settings] == original_values


def test_failed_atomic_write_preserves_existing_file(tmp_path):
    (tmp_path / "file").write_text("earlier")
    with pytest.raises(ZeroDivisionError), storage.atomic_writer(
        f"file:{tmp_path}/file"
    ) as file:
        file.write(b"partial")
        raise ZeroDivisionError
    assert [path.read_text() for path in tmp_path.iterdir()] == ["earlier"]
