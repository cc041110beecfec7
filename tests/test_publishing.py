import math

import pytest

from orebook.plans.claims.cleaning import clean_claims
from orebook.plans.publishing import changes, screening
from orebook.register import PROCESSOS
from orebook.sinks.rejects import RejectLog
from orebook.sinks.targets import ParquetTarget
from tests.support.builders import raw_claims
from tests.support.compare import assert_rows_equal


@pytest.fixture
def target(spark, tmp_path):
    return ParquetTarget(spark, str(tmp_path / "published"))


@pytest.fixture
def rejects(spark, tmp_path):
    return RejectLog(spark, str(tmp_path / "rejects"))


def processos(spark, *rows):
    """Rows of (numero, nome, area_ha)."""
    padded_rows = [
        (numero, "2020", nome, area, None, None, None, None)
        for numero, nome, area in rows
    ]
    return spark.createDataFrame(padded_rows, PROCESSOS.schema)


def test_invalid_rows_and_their_child_rows_are_rejected(spark, target, rejects):
    records = [{}, {"fase": "NA"}, {"numero": 2, "nome": "", "uso": "x" * 51}]
    screening.build_and_publish(
        clean_claims(raw_claims(spark, *records)), target, rejects
    )
    assert_rows_equal(target.read("processos").select("numero"), [("1",)])
    assert_rows_equal(target.read("fases").select("numero", "fase"), [("1", "LAVRA")])
    assert_rows_equal(
        rejects.read("processos").select("reason"), [("nome:null,uso:too_long",)]
    )
    assert_rows_equal(
        rejects.read("fases").select("reason"), [("fase:null",), ("no_parent",)]
    )


def test_publish_strict_rejects_batch_with_one_invalid_row(spark, target, rejects):
    valid_df = clean_claims(raw_claims(spark, {}, {"uf": "AM"}))
    invalid_df = clean_claims(
        raw_claims(spark, {"numero": 2}, {"numero": 3, "fase": "x" * 51})
    )
    accepted_report = screening.publish_strict(valid_df, target, rejects)
    rejected_report = screening.publish_strict(invalid_df, target, rejects)
    assert_rows_equal(
        accepted_report, [("processos", 1, 0, True, 1), ("fases", 2, 0, True, 2)]
    )
    assert_rows_equal(
        rejected_report, [("processos", 2, 0, False, 1), ("fases", 2, 1, False, 2)]
    )
    assert_rows_equal(target.read("fases").select("numero"), [("1",), ("1",)])
    assert_rows_equal(rejects.read("fases").select("reason"), [("fase:too_long",)])


def test_diff_compares_all_existing_rows_per_key(spark):
    new_df = processos(
        spark, ("1", "A", 1.0), ("2", "A", 0.0), ("3", "A", 1.0), ("4", None, 1.0)
    )
    no_diff_rows = [
        ("1", "A", 1.0005),
        ("2", "A", math.nan),
        ("2", "A", None),
        (None, "A", 1.0),
    ]
    old_df = processos(
        spark, *no_diff_rows, ("3", "A", 1.0), ("3", None, 1.002), ("5", "A", 1.0)
    )
    assert_rows_equal(
        changes.publish_diff(new_df, old_df).drop("ano"),
        [
            ("3", "update", "nome,area_ha", 2),
            ("4", "insert", None, 0),
            ("5", "delete", None, 1),
        ],
    )


def test_merge_is_idempotent(spark, target, as_on_a_cluster):
    unchanged_rows = [("2", "B", 1.0), ("2", "B", 1.0), (None, "C", None)]
    upsert_rows = [("1", None, 2.0), ("3", "D", 3.0)]
    target.publish(
        {
            "processos": processos(
                spark, ("1", "A", 1.0), ("1", "AA", 1.0), *unchanged_rows
            )
        }
    )
    first_merge = changes.merge_processos(processos(spark, *upsert_rows), target)
    second_merge = changes.merge_processos(processos(spark, *upsert_rows), target)
    assert_rows_equal(
        first_merge.groupBy("origin").count(),
        [("replaced", 1), ("inserted", 1), ("kept", 3)],
    )
    for merged_df in (first_merge, second_merge):
        assert_rows_equal(
            merged_df.drop("origin"), processos(spark, *upsert_rows, *unchanged_rows)
        )
