import os
from datetime import datetime

from orebook.plans.listings import manifest, monitoring, queries, staleness
from orebook.plans.steps import queries as steps
from orebook.sinks.rejects import RejectLog
from tests.support import by_hand
from tests.support.builders import listing_html, listing_pages, month, write_files
from tests.support.compare import assert_rows_equal, get_physical_plan

NOON = "1/1/2024 12:00 PM"


def test_duplicate_state_keeps_last_value_and_first_position(spark):
    html = listing_html(
        ("BA", "2/30/2024  1:07 AM"),
        ("AM", "12/25/2023 12:30 PM"),
        ("BRASIL", "3/5/2024  2:00 AM"),
        ("ac", NOON),
        ("BA", "3/5/2024 12:05 AM"),
    )
    hidden_html = f"<!-- {NOON} 1 SP.zip --><script>{NOON} 1 RJ.zip</script>"
    pages = listing_pages(
        spark, (1, 1, html + hidden_html + listing_html(("TO", NOON)))
    )
    assert_rows_equal(
        manifest.manifest_to_json(manifest.parse_listings(pages)),
        [(0, 2, '{"BA": "2024-03-05 00:05:00", "AM": "2023-12-25 12:30:00"}')],
    )


def test_invalid_pages_are_rejected_entirely(spark, tmp_path):
    html_by_reason = {
        "no_answer": None,
        "no_marker": "<h1>Service unavailable</h1>",
        "no_entries": listing_html(),
        "unknown_state": listing_html(("AC", NOON), ("XX", NOON)),
        "impossible_time": listing_html(("AC", NOON), ("AM", "1/1/2024 13:00 PM")),
    }
    rejects = RejectLog(spark, str(tmp_path))
    pages = listing_pages(spark, *((1, 1, html) for html in html_by_reason.values()))
    listings = manifest.validate_listings(pages, ["AC", "AM"], rejects)
    assert_rows_equal(manifest.listing_manifest(listings), [])
    assert_rows_equal(
        rejects.read("pages").select("page_id", "reason"), enumerate(html_by_reason)
    )


def test_file_staleness_ignores_newer_error_page(spark, tmp_path):
    site_noon_epoch = 1704121200
    ages = {
        "1/AC.parquet": 0,
        "1/AM.parquet": 1,
        "1/BA.parquet.tmp": 0,
        "1/SP.parquet": 9,
    }
    folder = write_files(tmp_path, dict.fromkeys(ages, "rows"))
    for name, age in ages.items():
        os.utime(tmp_path / name, (site_noon_epoch - age,) * 2)
    html = listing_html(("AC", NOON), ("AM", NOON), ("BA", NOON))
    pages = listing_pages(spark, (1, 2, html), (1, 3, "error"), (2, 3, None))
    manifest_df = manifest.latest_manifest(manifest.parse_listings(pages))
    inventory = staleness.file_inventory(staleness.list_stored_files(spark, folder))
    assert_rows_equal(
        staleness.stale_states(manifest_df, inventory).select("reason", "archive_url"),
        [
            ("older", "https://site1.example/AM.zip"),
            ("missing", "https://site1.example/BA.zip"),
        ],
    )
    counts = staleness.count_stale(manifest_df, inventory)
    assert_rows_equal(counts, [(1, 0, 3, 2, True), (2, None, 0, 0, False)])


def test_cadence_spans_years_and_ignores_fetch_order(spark):
    times = [
        "1/1/2024 6:00 AM",
        "12/31/2023 6:00 AM",
        "1/1/2024 6:30 AM",
        "1/1/2024 6:00 AM",
    ]
    pages = listing_pages(
        spark, *((1, 2, listing_html(("AC", t), ("AM", NOON))) for t in times)
    )
    assert_rows_equal(
        monitoring.listing_cadence(
            manifest.listing_manifest(manifest.parse_listings(pages))
        ),
        [
            (1, "AC", 4, 3, datetime(2024, 1, 1, 6, 30), 12.25, 24.0),
            (1, "AM", 4, 1, month(1).replace(hour=12), None, None),
        ],
    )


def test_outage_lasts_until_next_valid_page(spark, as_on_a_cluster):
    valid_html = listing_html(("AC", NOON))
    responses = [
        (1, None),
        (2, valid_html),
        (2, "<p>busy"),
        (3, None),
        (4, valid_html),
        (5, None),
    ]
    pages = listing_pages(
        spark, *((1, *response) for response in responses), (2, 1, None)
    )
    assert_rows_equal(
        monitoring.site_outages(manifest.parse_listings(pages)),
        [
            (1, 0, month(1), month(1), 1, None, False),
            (1, 2, month(2), month(3), 2, month(2), False),
            (1, 5, month(5), month(5), 1, month(4), True),
            (2, 6, month(1), month(1), 1, None, True),
        ],
    )


def test_each_page_is_parsed_once_without_python_udfs(spark, data_dir):
    for query in (queries.manifest_json, queries.stale_states, queries.listing_cadence):
        plan = get_physical_plan(query(spark, data_dir))
        assert plan.count("<(script|style)") == 1
        assert "EvalPython" not in plan and "MapInArrow" not in plan


def test_page_text_matches_html_parser(spark, data_dir):
    pages = by_hand.table(data_dir, "pages")
    expected = [(page["page_id"], by_hand.plain_text(page["html"])) for page in pages]
    assert_rows_equal(queries.page_text(spark, data_dir), expected)


def test_listing_steps_match_html_parser(spark, data_dir):
    pages = {
        page["page_id"]: page["html"]
        for page in by_hand.table(data_dir, "listing_pages")
    }
    texts = {page_id: by_hand.listing(html) for page_id, html in pages.items()}
    assert_rows_equal(steps.text_after_marker(spark, data_dir), texts.items())
    normalized = [
        (page_id, by_hand.squeeze_spaces(text)) for page_id, text in texts.items()
    ]
    assert_rows_equal(steps.squeeze_spaces(spark, data_dir), normalized)
    assert_rows_equal(
        queries.listing_manifest(spark, data_dir).select(
            "page_id", "uf", "modified_at"
        ),
        [
            (page_id, *entry)
            for page_id, html in pages.items()
            for entry in by_hand.manifest(html).items()
        ],
    )


def test_missed_downloads(spark, data_dir):
    first_listed_at = {}
    for page in sorted(
        by_hand.table(data_dir, "listing_pages"), key=lambda p: p["fetched_at"]
    ):
        for entry in by_hand.manifest(page["html"]).items():
            first_listed_at.setdefault((page["site_id"], *entry), page["fetched_at"])
    attempts = {version: [] for version in first_listed_at}
    for archive in sorted(
        by_hand.table(data_dir, "claim_archives"), key=lambda a: a["archive_id"]
    ):
        version = archive["site_id"], archive["file_name"][:-4], archive["modified_at"]
        attempts.get(version, []).append(by_hand.archive_status(archive))
    expected = [
        (*version, first_listed_at[version], len(statuses), ["absent", *statuses][-1])
        for version, statuses in attempts.items()
        if "ok" not in statuses
    ]
    assert_rows_equal(queries.missed_downloads(spark, data_dir), expected)
