import math
from datetime import date

import pytest

from orebook.plans.history import changes, phases, sketches
from orebook.plans.history.releases import get_latest_records, build_release_calendar
from orebook.register import PLACEHOLDER
from tests.support.builders import claim_history, month
from tests.support.compare import assert_rows_equal


@pytest.fixture
def history(spark):
    """Return the history of one process missing from release 3, which has only a null-key record."""
    initial_claim = {"fase": "PESQUISA", "area_ha": None, "subs": None}
    records_df = claim_history(
        spark,
        (1, initial_claim),
        (1, {"nome": "NOT THE ENTRY"}),
        (2, initial_claim | {"area_ha": math.nan, "subs": PLACEHOLDER}),
        (3, {"numero": None}),
        (4, initial_claim),
        (5, {"nome": "BETA"}),
    )
    return records_df.union(records_df)


def test_release_changes_detects_removal_and_readdition_but_ignores_null_variants(
    history,
):
    assert_rows_equal(
        changes.release_changes(history).drop("uf", "numero", "ano"),
        [
            (month(3), month(2), "removed", None),
            (month(4), month(3), "added", None),
            (month(5), month(4), "changed", "area_ha,fase,nome,subs"),
        ],
    )


def test_absence_from_release_closes_validity_interval(history, as_on_a_cluster):
    assert_rows_equal(
        changes.process_versions(history).select(
            "valid_from", "valid_to", "nome", "n_releases"
        ),
        [
            (month(1), month(3), "ALFA", 2),
            (month(4), month(5), "ALFA", 1),
            (month(5), None, "BETA", 1),
        ],
    )


def test_transfers_and_latest_records_ignore_duplicates(history):
    assert_rows_equal(
        changes.holder_transfers(history),
        [("AC", month(5), 1, 2020, "ALFA", "BETA", 1.0)],
    )
    assert_rows_equal(
        get_latest_records(history, build_release_calendar(history)).select("nome"),
        [("BETA",)],
    )


def test_midnight_release_takes_effect_next_day(history):
    dates = [date(2024, 1, 1), date(2024, 5, 1), date(2024, 5, 2)]
    assert_rows_equal(
        changes.register_as_of(history, dates),
        [
            (dates[1], "AC", "PESQUISA", month(4), 1, 0.0),
            (dates[2], "AC", "LAVRA", month(5), 1, 1.0),
        ],
    )


def test_phase_outlook_converges_to_absorbing_phase(spark, history):
    new_process_df = claim_history(
        spark, (5, {"rec_id": 9, "numero": 2, "fase": "PESQUISA"})
    )
    expected = [("AC", step, "PESQUISA", 0.5**step) for step in (1, 2, 3)]
    expected += [("AC", step, "LAVRA", 2 - 0.5**step) for step in (1, 2, 3)]
    assert_rows_equal(
        phases.phase_outlook(history.union(new_process_df), n_releases=3), expected
    )


def test_merged_sketches_do_not_count_shared_keys_twice(spark):
    history_df = spark.range(400_000).selectExpr(
        "string(id % 2) AS uf",
        "make_timestamp_ntz(2024, int(1 + id DIV 200000), 1, 0, 0, 0) AS released_at",
        "id % 200000 AS numero",
        "2020 AS ano",
        f"element_at(array('', 'ALFA', '{PLACEHOLDER}'), int(id % 3) + 1) AS nome",
    )
    count_multipliers = {"release": (1, 1), "state": (2, 1), "all": (4, 2)}
    rows = sketches.estimate_distinct_counts(history_df).collect()
    assert len(rows) == 7
    for row in rows:
        n_rows, n_processes = (100_000 * n for n in count_multipliers[row.grain])
        assert (row.n_rows, row.n_holders) == (n_rows, 2)
        assert row.n_processes == pytest.approx(n_processes, rel=0.05)
    assert_rows_equal(
        sketches.estimate_distinct_counts(history_df.limit(0)),
        [("all", None, None, 0, 0, 0)],
    )
