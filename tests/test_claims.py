import math
from bisect import bisect_left, bisect_right
from collections import defaultdict
from contextlib import suppress
from datetime import date

import pytest

from orebook.plans.claims import events, profiles, queries
from orebook.plans.claims.cleaning import clean_claims
from orebook.plans.claims.summary import project_phases, summarize_processes
from orebook.register import PLACEHOLDER, TEXT_FIELDS
from tests.support import by_hand
from tests.support.builders import raw_claims
from tests.support.compare import assert_rows_equal, get_physical_plan


@pytest.fixture
def raw(spark):
    base_claim = {"area_ha": 10.5, "fase": "PESQUISA", "subs": PLACEHOLDER}
    return raw_claims(
        spark,
        base_claim | {"uf": "AM", "nome": "ALFA AM", "subs": "AREIA"},
        base_claim,
        base_claim,
        base_claim | {"area_ha": 4.0},
        {
            "area_ha": 2.25,
            "subs": "FERRO",
            "ult_evento": "400 - EM EXAME EM 17/11/2022",
        },
        {"ano": 2021, "area_ha": math.nan, "uso": "N/A", "fase": ""}
        | {"ult_evento": "7 -  EM 31/02/2023"},
        {"numero": 2, "nome": PLACEHOLDER},
        {
            "numero": 2,
            "area_ha": 3.0,
            "uso": f"{PLACEHOLDER} 2",
            "ult_evento": "SEM EVENTO",
        },
        {"numero": None, "fase": PLACEHOLDER},
    )


def test_summary_takes_first_non_null_values_and_sums_deduplicated_areas(raw):
    assert_rows_equal(
        summarize_processes(clean_claims(raw.repartition(5))),
        [
            ("1", "2020", "ALFA", 23.25, "FERRO", "JOIA", "7", "PEDIDO"),
            ("1", "2021", "ALFA", 0.0, "OURO", None, "7", None),
            ("2", "2020", "ALFA", 3.0, "OURO", f"{PLACEHOLDER} 2", None, None),
        ],
    )


def test_phases_keep_unparseable_events_and_invalid_dates(raw):
    assert_rows_equal(
        project_phases(clean_claims(raw)),
        [
            ("1", "2020", "03", "05", "PESQUISA", "AM"),
            ("1", "2020", "03", "05", "PESQUISA", "AC"),
            ("1", "2020", "11", "17", "LAVRA", "AC"),
            ("1", "2021", "02", "31", None, "AC"),
            ("2", "2020", None, None, "LAVRA", "AC"),
        ],
    )


def test_clean_claims_ignores_column_case_and_rejects_missing_columns(raw):
    assert_rows_equal(
        clean_claims(raw.toDF(*map(str.upper, raw.columns))), clean_claims(raw)
    )
    with pytest.raises(ValueError, match="lacks required columns: nome"):
        clean_claims(raw.drop("nome"))


def test_parse_last_event_edge_cases(spark):
    cases = {
        "nº 007 - A - B EM 01/02/2020 EM 29/02/2024!": (
            "ok",
            "007",
            "A - B EM 01/02/2020",
        ),
        "1 - A\x85\rB EM 29/02/2024\n2 - C EM 01/01/2000": ("ok", "1", "A\x85\rB"),
        "1 -  EM 29/02/2023": ("bad_date", "1", ""),
        "1 - A\nB EM 29/02/2024": ("unmatched", None, None),
        "١ - A EM 29/02/2024": ("unmatched", None, None),
        "1 - A em 29/02/2024": ("unmatched", None, None),
    } | dict.fromkeys([None, "", PLACEHOLDER], ("missing", None, None))
    parsed_df = events.parse_last_event(
        raw_claims(spark, *({"ult_evento": text} for text in cases))
    )
    expected = [
        (rec_id, *parts, date(2024, 2, 29) if parts[0] == "ok" else None)
        for rec_id, parts in enumerate(cases.values())
    ]
    assert_rows_equal(parsed_df, expected)


def test_dormancy_ignores_future_events_and_uses_exclusive_cutoff(spark):
    event_dates = [
        (1, "30/06/2019"),
        (1, "02/07/2024"),
        (2, "01/07/2019"),
        (2, "01/01/2000"),
    ]
    claims_df = raw_claims(
        spark,
        *(
            {"numero": n, "ult_evento": f"1 - A EM {date_str}"}
            for n, date_str in event_dates
        ),
    )
    dormant_df = events.dormant_processes(claims_df, date(2024, 7, 1))
    assert_rows_equal(
        dormant_df.select("numero", "event_date", "idle_days"),
        [(1, date(2019, 6, 30), 1828)],
    )


def test_frequent_holders_finds_heavy_hitter_in_long_tailed_data(spark):
    name_expr = "CASE WHEN id % 200 = 0 THEN 'EDGE' WHEN id % 400 = 1 THEN 'BELOW' ELSE string(id) END"
    claims_df = spark.range(0, 40_000, 1, 7).selectExpr(f"{name_expr} AS nome")
    assert_rows_equal(profiles.frequent_holders(claims_df), [("EDGE", 200)])


def test_repair_encoding(spark, data_dir):
    expected = []
    for record in by_hand.table(data_dir, "raw_claims"):
        for field in TEXT_FIELDS:
            with suppress(UnicodeError):
                if not (record[field] or "").isascii():
                    repaired = record[field].encode("latin-1").decode()
                    cell = record["rec_id"], field, record[field]
                    expected.append((*cell, repaired, repaired == PLACEHOLDER))
    assert_rows_equal(queries.repair_encoding(spark, data_dir), expected)


def test_approx_area_quantiles_are_observed_values_within_rank_tolerance(
    spark, data_dir
):
    areas = defaultdict(list)
    for record in by_hand.table(data_dir, "raw_claims"):
        if 0 < (record["area_ha"] or 0) < math.inf and record["subs"] not in (
            None,
            PLACEHOLDER,
        ):
            areas[record["subs"]].append(record["area_ha"])
    rows = queries.approx_area_quantiles(spark, data_dir).collect()
    assert len(rows) == 6 * len(areas)
    for subs, pct, n_records, area in rows:
        sorted_areas = sorted(areas[subs])
        tolerance = 0.005 * n_records + 1
        assert n_records == len(sorted_areas) and area in sorted_areas
        min_rank = bisect_left(sorted_areas, area) + 1
        max_rank = bisect_right(sorted_areas, area)
        assert min_rank - tolerance <= pct / 100 * n_records <= max_rank + tolerance


def test_summary_plan_prunes_columns_and_pushes_down_filters(spark, data_dir):
    plan = get_physical_plan(queries.summarize_processes(spark, data_dir))
    assert "poligono" not in plan and "IsNotNull(numero)" in plan
    assert plan.count("Exchange") == 2 and "Python" not in plan
