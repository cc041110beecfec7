import os
from datetime import datetime
from itertools import groupby
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from orebook.plans.listings.manifest import validate_listings_cached
from orebook.plans.refresh import queries
from orebook.plans.statements import load_statements
from orebook.register import FASES, PROCESSOS, STATES
from orebook.runtime import session_settings, shared_folder
from orebook.sinks.rejects import RejectLog
from orebook.storage import locate
from tests.support import by_hand
from tests.support.builders import (
    listing_html,
    listing_pages,
    month,
)
from tests.support.compare import assert_rows_equal, create_duckdb_connection


def test_cached_pages_are_not_reparsed(spark, tmp_path):
    def get_listed_states(*pages):
        parsed_df = validate_listings_cached(
            listing_pages(spark, *pages), STATES, rejects, str(tmp_path)
        )
        return parsed_df.select("page_id", "entries.uf")

    rejects = RejectLog(spark)
    ac_html, am_html = (listing_html((uf, "1/1/2024 12:00 AM")) for uf in ("AC", "AM"))
    get_listed_states((1, 1, ac_html), (1, 2, None))
    states_after_page_edit = get_listed_states(
        (1, 1, am_html), (1, 2, None), (1, 3, am_html)
    )
    assert_rows_equal(states_after_page_edit, [(0, ["AC"]), (1, None), (2, ["AM"])])
    assert_rows_equal(get_listed_states((1, 1, am_html)), [(0, ["AC"])])
    assert_rows_equal(rejects.totals(), [("pages", "no_answer", 1)])


def test_replayed_runs_match_reference(spark, data_dir):
    statuses, records = by_hand.replay(data_dir, [month(4), datetime.max, datetime.max])
    processos, _ = by_hand.published(by_hand.clean_records(records))
    assert_rows_equal(queries.refresh_status(spark, data_dir), statuses)
    assert_rows_equal(queries.refresh_register(spark, data_dir), processos)


def test_reject_counts_match_reference_at_every_stage(spark, data_dir):
    _, records = by_hand.replay(data_dir, [datetime.max])
    claims = by_hand.clean_records(records)
    processos, fases = by_hand.published(claims)
    pages = by_hand.table(data_dir, "listing_pages")
    latest_versions = {
        (site, f"{uf}.zip", ts)
        for (site, uf), ts in by_hand.latest_listings(pages).items()
    }
    expected = {
        "pages": sum(not by_hand.manifest(page["html"]) for page in pages),
        "archives": sum(
            by_hand.archive_status(archive) != "ok"
            for archive in by_hand.table(data_dir, "claim_archives")
            if (archive["site_id"], archive["file_name"], archive["modified_at"])
            in latest_versions
        ),
        "records": sum(not by_hand.clean_records([record]) for record in records),
        "processos": len({(claim["numero"], claim["ano"]) for claim in claims})
        - len(processos),
        "fases": len(claims) - len(fases),
    }
    totals = queries.refresh_rejects(spark, data_dir)
    totals_by_kind = totals.groupBy("kind").sum("n_rows")
    assert_rows_equal(
        totals_by_kind, [(kind, n_rows) for kind, n_rows in expected.items() if n_rows]
    )


def test_each_run_updates_dashboard_totals(spark, data_dir):
    expected = []
    for run_no in (1, 2):
        _, records = by_hand.replay(data_dir, [month(4), datetime.max][:run_no])
        conn = create_duckdb_connection(data_dir)
        tables = by_hand.published(by_hand.clean_records(records))
        for spec, rows in zip((PROCESSOS, FASES), tables, strict=True):
            table = pa.table(list(zip(*rows, strict=True)), spec.column_names)
            conn.from_arrow(table).create_view(f"db_{spec.name}")
        totals = conn.sql(load_statements()["state_phase_totals"]).fetchall()
        expected += [(run_no, *row) for row in totals]
    assert_rows_equal(queries.refresh_to_dashboard(spark, data_dir), expected)
