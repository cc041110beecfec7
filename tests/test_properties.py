"""Property-based tests of the pipeline against its row-by-row reference, using low-cardinality keys."""

from hypothesis import given, settings
from hypothesis import strategies as st

from orebook.plans.claims.cleaning import clean_claims
from orebook.plans.publishing.screening import build_and_publish
from orebook.register import PLACEHOLDER
from orebook.runtime import materialize, scratch_folder, scratch_scope
from orebook.sinks.rejects import RejectLog
from orebook.sinks.targets import ParquetTarget
from tests.support import by_hand
from tests.support.builders import raw_claims
from tests.support.compare import assert_rows_equal

TEXTS = st.sampled_from(["A", "B", "Ç ", "", "N/A", "x" * 51, PLACEHOLDER, None])
EVENT_PARTS = st.sampled_from(
    ["07 - ", "ÇÃO😀", " EM 31/02/2020", " EM ", "1", "NA", "\n", "\x85"]
)
FILLERS = st.lists(EVENT_PARTS, max_size=2).map("".join)
RECORDS = st.fixed_dictionaries(
    {
        "uf": st.sampled_from(["AM", "AC"]),
        "numero": st.sampled_from([1, 2, 1234567, None]),
        "ano": st.sampled_from([2020, 2021]),
        "area_ha": st.sampled_from([0.25, -1.0, 1e9, None]),
        "ult_evento": st.builds(
            "{}12 - {} EM 05/03/2021{}".format, FILLERS, FILLERS, FILLERS
        ),
    }
    | dict.fromkeys(["fase", "nome", "subs", "uso"], TEXTS)
)


@settings(max_examples=8, deadline=None, derandomize=True)
@given(
    records=st.lists(RECORDS, min_size=30, max_size=60), n_partitions=st.integers(1, 7)
)
def test_published_tables_do_not_depend_on_partitioning(spark, records, n_partitions):
    sorted_records = sorted(records, key=lambda record: record["uf"])
    processos, fases = by_hand.published(by_hand.clean_records(sorted_records))
    with scratch_scope(spark):
        target = ParquetTarget(spark, scratch_folder(spark, "published"))
        raw_df = raw_claims(spark, *records).repartition(n_partitions)
        build_and_publish(materialize(clean_claims(raw_df)), target, RejectLog(spark))
        assert_rows_equal(target.read("processos"), processos)
        assert_rows_equal(target.read("fases"), fases)
