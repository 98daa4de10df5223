"""Check that every report with a `.sql` file matches the result of running that file in DuckDB."""

import pytest

from snapmart.catalogue import REPORTS
from snapmart.sql import load_duckdb_statements
from tests.support.frames import assert_matches_sql

STATEMENTS = load_duckdb_statements()

pytestmark = pytest.mark.parametrize("name", STATEMENTS)


def test_matches_sql_on_sample_tables(spark, sample_folder, name):
    assert_matches_sql(
        REPORTS[name](spark, sample_folder), STATEMENTS[name], sample_folder
    )


def test_matches_sql_on_edge_cases_with_salted_joins(
    spark, awkward_folder, nothing_fits_a_broadcast, name
):
    assert_matches_sql(
        REPORTS[name](spark, awkward_folder), STATEMENTS[name], awkward_folder
    )


def test_matches_sql_on_empty_tables(spark, empty_folder, name):
    assert_matches_sql(
        REPORTS[name](spark, empty_folder),
        STATEMENTS[name],
        empty_folder,
        may_be_empty=True,
    )
