from datetime import date, datetime, timedelta

import pytest
from orebook.register import FASES
from orebook.runtime import task_count
from orebook.streaming import inputs, listings, releases
from orebook.streaming.tables import StreamTable
from tests.support.builders import (
    claim_history,
    listing_html,
    listing_pages,
    month,
    write_files,
)
from tests.support.compare import assert_rows_equal


class Crash(Exception):
    """Simulated failure used to test crash recovery."""


class CrashesAfterWriting(StreamTable):
    def add_batch(self, *args):
        super().add_batch(*args)
        raise Crash


class CrashesBeforeWriting(StreamTable):
    def add_batch(self, batch_df, *args):
        batch_df.collect()
        raise Crash


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that appends release records and runs a stream from its checkpoint to completion."""

    def run_stream(start_query, *records, table_cls=StreamTable):
        if records:
            claim_history(spark, *records).write.mode("append").parquet(
                f"{tmp_path}/inbox"
            )
        stream_df = inputs.read_parquet_stream(
            spark, f"{tmp_path}/inbox", inputs.RELEASE_RECORDS_SCHEMA
        )
        table = table_cls(spark, f"{tmp_path}/table")
        start_query(stream_df, table).awaitTermination()
        return table

    return run_stream


def test_add_batch_upserts_by_key_and_compacts_layers(spark, tmp_path):
    table = StreamTable(spark, str(tmp_path), max_layers=2)
    for batch_id, key, value in [
        (0, "a", 1),
        (1, "b", 2),
        (2, "a", 3),
        (2, "a", -1),
        (3, "c", 4),
    ]:
        batch_df = spark.createDataFrame(
            [(key, value)], "key string, value int"
        ).coalesce(1)
        table.add_batch(batch_df, batch_id, ["key"])
    assert_rows_equal(table.read(), [("a", 3), ("b", 2), ("c", 4)])
    assert len(table.read().inputFiles()) == 3
    assert len(table.superseded_folders()) == 2


def test_append_only_table_compacts_recent_layers_and_skips_large_old_ones(
    spark, tmp_path
):
    table = StreamTable(spark, str(tmp_path), max_layers=3)
    file_sets = []
    for batch_id in range(19):
        table.add_batch(spark.range(batch_id, batch_id + 1, 1, 1), batch_id)
        file_sets.append(set(table.read().inputFiles()))
    assert_rows_equal(
        spark.read.parquet(*file_sets[9] & file_sets[-1]).select("id"), spark.range(9)
    )
    assert len({path.rpartition("/")[0] for path in file_sets[-1]}) == 3
    assert_rows_equal(table.read(), spark.range(19))


@pytest.mark.parametrize("crashing", [CrashesAfterWriting, CrashesBeforeWriting])
def test_events_are_logged_exactly_once_after_crash(deliver, crashing):
    later_event = {"ult_evento": "8 - LAUDO EM 01/02/2022"}
    deliver(
        releases.start_event_log,
        (1, {}),
        (1, {"uf": "AM"}),
        (1, {"ult_evento": "NADA"}),
    )
    with pytest.raises(Exception, match="Crash"):
        deliver(releases.start_event_log, (2, {}), (2, later_event), table_cls=crashing)
    table = deliver(releases.start_event_log, (3, later_event))
    assert_rows_equal(
        table.read(),
        [
            (1, 2020, date(2021, 3, 5), "7", "PEDIDO"),
            (1, 2020, date(2022, 2, 1), "8", "LAUDO"),
        ],
    )


def test_ignores_late_record_from_older_release(deliver):
    start_query = releases.start_current_register
    deliver(
        start_query,
        (2, {"rec_id": 5}),
        (2, {"uf": "AM"}),
        (3, {"uf": "AM", "numero": None}),
    )
    table = deliver(
        start_query,
        (1, {"nome": "OLDER"}),
        (2, {"rec_id": 4, "nome": "EARLIER RECORD"}),
    )
    assert_rows_equal(
        releases.current_register(table).select("uf", "nome", "is_listed"),
        [("AC", "EARLIER RECORD", True), ("AM", "ALFA", False)],
    )


def test_daily_metrics_distinguish_cross_batch_duplicates_from_replays(deliver):
    week_later = month(1) + timedelta(hours=168)
    records = [
        (1, {"landed_at": week_later}),
        (1, {"landed_at": week_later + timedelta(0, 1), "nome": None}),
    ]
    deliver(releases.start_daily_quality, *records)
    with pytest.raises(Exception, match="Crash"):
        deliver(releases.start_daily_quality, *records, table_cls=CrashesAfterWriting)
    assert_rows_equal(
        deliver(releases.start_daily_quality).read(),
        [("AC", week_later.date(), 2, 2, 1, 1)],
    )


def test_alerts_are_raised_once_and_only_for_published_processes(spark, deliver):
    fases_df = spark.createDataFrame(
        [("1", "2020", None, None, "LAVRA", "AC")] * 2, FASES.schema
    )

    def start_query(records_df, table):
        return releases.start_phase_alerts(
            records_df, fases_df.select("numero", "ano"), fases_df, table
        )

    deliver(
        start_query, (1, {}), (1, {"uf": "AM"}), (1, {"numero": 2}), (1, {"fase": ""})
    )
    table = deliver(start_query, (2, {"uf": "AM"}), (2, {"fase": "SUSPENSO"}))
    assert_rows_equal(
        table.read(), [("1", "2020", "LAVRA", "AM"), ("1", "2020", "SUSPENSO", "AC")]
    )


def test_handles_out_of_order_listings_and_landings(spark, tmp_path):
    manifest, lags = (
        StreamTable(spark, f"{tmp_path}/{name}") for name in ("manifest", "lags")
    )
    arrivals = [(5, "1/1/2024 12:00 AM", "AM.zip"), (3, "2/1/2024 12:00 AM", "AC.zip")]
    for fetched, am_modified_at, file_name in arrivals:
        html = listing_html(("AC", "2/1/2024 12:00 AM"), ("AM", am_modified_at))
        listing_pages(spark, (1, fetched, html)).write.mode("append").parquet(
            f"{tmp_path}/pages"
        )
        landing_batch = [(fetched, 1, file_name, month(2), datetime(2024, 2, 29))]
        landing_batch = spark.createDataFrame(
            landing_batch, inputs.ARCHIVE_LANDINGS_SCHEMA
        )
        landing_batch.write.mode("append").parquet(f"{tmp_path}/landed")
        pages_df = inputs.read_parquet_stream(
            spark, f"{tmp_path}/pages", inputs.LISTING_PAGES_SCHEMA
        )
        landings_df = inputs.read_parquet_stream(
            spark, f"{tmp_path}/landed", inputs.ARCHIVE_LANDINGS_SCHEMA
        )
        listings.start_current_manifest(pages_df, manifest).awaitTermination()
        listings.start_download_lag(pages_df, landings_df, lags).awaitTermination()
    assert_rows_equal(
        manifest.read().select("uf", "modified_at"),
        [("AC", month(2)), ("AM", month(1))],
    )
    assert_rows_equal(
        lags.read().select("uf", "lag_seconds"), [("AC", -86400.0), ("AM", -86400.0)]
    )


def test_listing_many_new_files_keeps_task_count_bounded(spark, tmp_path):
    landing_dir = write_files(
        tmp_path / "landing", {f"{n}.zip": "x" for n in range(100)}
    )
    table = StreamTable(spark, f"{tmp_path}/table")
    query = table.start(inputs.read_path_stream(spark, landing_dir))
    query.awaitTermination()
    tracker = spark.sparkContext.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(query.runId))
    tasks_per_stage = [
        tracker.getStageInfo(stage).numTasks for job in jobs for stage in job.stageIds
    ]
    assert table.read().count() == 100
    assert max(tasks_per_stage) <= 2 * task_count(spark)
