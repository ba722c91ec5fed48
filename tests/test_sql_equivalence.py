"""Test that each query matches its SQL equivalent, where one exists, and handles empty input."""

from __future__ import annotations

import pytest

from folioforge.operators.validation import ValidationError
from folioforge.plans import plain_sql
from folioforge.plans.catalog import QUERIES
from tests.compare import assert_same_table, run_sql

QUERIES_WITH_SQL = [name for name in QUERIES if name in plain_sql.names()]
HEADER_BASED_QUERIES = ["load_factors_by_header", "multi_factor_model"]


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_on_edge_cases(spark, awkward_dir, name):
    expected = run_sql(name, awkward_dir)
    assert expected.num_rows > 0
    assert_same_table(QUERIES[name](spark, awkward_dir), expected)


@pytest.mark.parametrize("name", ["sync_positions", "build_holdings", "factor_model"])
def test_core_job_matches_sql_on_sample_data(spark, sample_dir, name):
    assert_same_table(QUERIES[name](spark, sample_dir), run_sql(name, sample_dir))


@pytest.mark.parametrize("name", HEADER_BASED_QUERIES)
def test_rejects_factor_file_without_header(spark, empty_dir, name):
    with pytest.raises(ValidationError, match="Mkt-RF"):
        QUERIES[name](spark, empty_dir)


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in HEADER_BASED_QUERIES]
)
def test_query_runs_on_empty_tables(spark, empty_dir, name):
    rows = QUERIES[name](spark, empty_dir).collect()
    if name == "publish_clean_tables":
        assert [row[1:] for row in rows] == [(0, 0, None, None)] * 4
    else:
        assert rows == []
