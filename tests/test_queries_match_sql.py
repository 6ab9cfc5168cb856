"""Check that every query with a SQL equivalent matches DuckDB on typical and edge-case data."""

import importlib

import pytest

from cohortwatch.cli import get_named_queries
from cohortwatch.schema import TABLES
from tests.helpers import (
    assert_same_rows,
    physical_plan,
    run_sql,
    read_table_rows,
    write_tables,
)

SQL_MODULES = [
    importlib.import_module(f"cohortwatch.queries.{topic}_sql")
    for topic in (
        "intake",
        "features",
        "surveillance",
        "scoring",
        "evaluation",
        "streams",
    )
]
QUERIES = get_named_queries()
STATEMENTS = {
    name: getattr(module, name.upper())
    for module in SQL_MODULES
    for name in QUERIES
    if hasattr(module, name.upper())
}

# Together these cover every operator that has a large-input code path or depends on range partition boundaries.
SIZE_DEPENDENT = [
    "prepare_training",
    "add_usage_history_global",
    "chronological_split",
    "recent_treatments",
    "score_requests_with_history",
    "antibiotic_alternatives",
    "scorecard_vs_model",
    "rate_crosstab",
    "compare_models",
    "roc_curve",
]

# Physical operators that evaluate every pair of rows or run row-at-a-time Python UDFs.
NON_SCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)

# Expected row counts for queries that return rows even on empty input.
EMPTY_INPUT_ROW_COUNTS = {
    "surveillance_report": 1,
    "dashboard_texts": 1,
    "csv_to_dashboard": 1,
    "imputation_error": 2,
    "history_leakage": 2,
    "fit_scaler": 14,
}


@pytest.fixture
def check(spark, written_plans):
    def assert_matches_sql(name, data_dir):
        df = QUERIES[name](spark, data_dir)
        assert not [
            op
            for plan in (*written_plans, physical_plan(df))
            for op in NON_SCALABLE_OPERATORS
            if op in plan
        ]
        assert_same_rows(df, run_sql(STATEMENTS[name], data_dir))

    return assert_matches_sql


@pytest.mark.parametrize("name", STATEMENTS)
def test_matches_sql_on_typical_data(check, small_data, name):
    check(name, small_data)


@pytest.mark.parametrize("name", STATEMENTS)
def test_matches_sql_on_edge_cases_in_non_default_time_zone(
    check, awkward_data, configure, name
):
    configure("spark.sql.session.timeZone", "America/Los_Angeles")
    check(name, awkward_data)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("name", SIZE_DEPENDENT)
def test_matches_sql_on_large_input_code_paths(check, awkward_data, name):
    check(name, awkward_data)


@pytest.fixture(scope="module")
def empty_data(tmp_path_factory, small_data):
    tables = {
        name: read_table_rows(small_data, name) if name.startswith("served_") else []
        for name in TABLES
    }
    return write_tables(tmp_path_factory.mktemp("empty"), **tables)


@pytest.mark.parametrize("name", QUERIES)
def test_row_count_on_empty_tables(spark, empty_data, name):
    assert len(
        QUERIES[name](spark, empty_data).collect()
    ) == EMPTY_INPUT_ROW_COUNTS.get(name, 0)
