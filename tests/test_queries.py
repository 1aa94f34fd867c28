"""Tests that each built-in query matches its reference SQL statement, where one exists."""

import sys
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame

from daybook.queries import catalogue
from tests import ledgers
from tests.support import assert_same_rows, plan, collect_sorted_rows

QUERIES = catalogue()
SQL_STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if (
        statement := getattr(sys.modules[query.__module__], f"{name.upper()}_SQL", None)
    )
}
_EXPECTED_SCHEMAS_TEXT = Path(__file__).with_name("result_columns.txt").read_text()
EXPECTED_SCHEMAS = dict(
    line.split(": ") for line in _EXPECTED_SCHEMAS_TEXT.splitlines()
)


def run_and_validate_query(spark, name: str, folder: str | Path) -> DataFrame:
    """Run a query, validate its schema and physical plan, and return the result."""
    result = QUERIES[name](spark, str(folder))
    assert (
        ", ".join(f"{column} {dtype}" for column, dtype in result.dtypes)
        == EXPECTED_SCHEMAS[name]
    )
    query_plan = plan(result)
    for forbidden_operator in (
        "CartesianProduct",
        "BroadcastNestedLoopJoin",
        "BatchEvalPython",
    ):
        assert forbidden_operator not in query_plan
    return result


def assert_matches_reference(spark, name: str, folder: str | Path) -> list[tuple]:
    result = run_and_validate_query(spark, name, folder)
    with duckdb.connect() as connection:
        for table in ledgers.SPECS:
            connection.read_parquet(f"{folder}/{table}.parquet").create_view(table)
        expected = connection.sql(SQL_STATEMENTS[name]).to_arrow_table()
    assert result.columns == expected.column_names
    assert_same_rows(
        actual := collect_sorted_rows(result), collect_sorted_rows(expected)
    )
    return actual


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_query_matches_sql_on_sample_tables(spark, sample_tables, name):
    assert_matches_reference(spark, name, sample_tables / "sf0.001")


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_query_matches_sql_on_edge_cases_with_large_data_settings(
    spark, awkward_folder, as_if_large, name
):
    assert assert_matches_reference(spark, name, awkward_folder)


@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_tables(spark, empty_folder, name):
    if name in SQL_STATEMENTS:
        assert_matches_reference(spark, name, empty_folder)
    else:
        assert (
            collect_sorted_rows(run_and_validate_query(spark, name, empty_folder)) == []
        )
