"""Check that every query with a reference SQL statement matches DuckDB's result for that SQL."""

import pytest

from orebook.catalog import discover_queries
from orebook.plans.statements import load_statements
from tests.support.compare import assert_matches_sql, get_physical_plan

QUERIES = discover_queries()
STATEMENTS = load_statements()
QUERIES_WITH_SQL = [name for name in QUERIES if name in STATEMENTS]
SLOW_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, data_dir, name):
    result_df = QUERIES[name](spark, data_dir)
    plan = get_physical_plan(result_df)
    assert [operator for operator in SLOW_OPERATORS if operator in plan] == []
    assert_matches_sql(result_df, STATEMENTS[name], data_dir)
