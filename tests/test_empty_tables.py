"""Check that every query handles empty tables, as found in a newly created register."""

import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from orebook.catalog import discover_queries
from tests.support.session import get_dataset_dir

QUERIES = discover_queries()
# Global aggregates return rows even when the input is empty.
GLOBAL_AGGREGATE_ROW_COUNTS = {"approx_distinct_counts": 1, "model_quality": 3}


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    target_dir = tmp_path_factory.mktemp("empty")
    source_dir = Path(get_dataset_dir("sf0.001"))
    for path in source_dir.glob("*.parquet"):
        pq.write_table(pq.read_schema(path).empty_table(), target_dir / path.name)
    shutil.copyfile(
        source_dir / "state_codes.parquet", target_dir / "state_codes.parquet"
    )
    return str(target_dir)


@pytest.mark.parametrize("name", QUERIES)
def test_query_runs_on_empty_tables(spark, empty_dir, name):
    assert len(
        QUERIES[name](spark, empty_dir).collect()
    ) == GLOBAL_AGGREGATE_ROW_COUNTS.get(name, 0)
