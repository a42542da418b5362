"""Tests that every query with a SQL equivalent matches DuckDB on sample, dirty and empty tables."""

import pytest

from tests.support.compare import (
    assert_matches_sql,
    get_physical_plan,
    collect_sql_query_cases,
)

SQL_QUERY_CASES = collect_sql_query_cases(
    "quadrel.plans.warehouse",
    "quadrel.plans.readmission",
    "quadrel.plans.scores",
    "quadrel.plans.targeting",
    "quadrel.plans.consultation",
    "quadrel.streaming",
)
# Physical operators for all-pairs joins and row-at-a-time Python UDFs.
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


@pytest.mark.parametrize(("query", "sql"), SQL_QUERY_CASES)
def test_query_matches_reference_sql(spark, data_dir, query, sql):
    result_df = query(spark, data_dir)
    assert_matches_sql(result_df, sql, data_dir)
    plan = get_physical_plan(result_df)
    assert [operator for operator in UNSCALABLE_OPERATORS if operator in plan] == []
