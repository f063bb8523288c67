"""Every query with an SQL statement returns what DuckDB computes from that statement."""

from __future__ import annotations

import pytest

from orderlake.plans import operator_queries, queries
from orderlake.plans.sql import ORACLE_SQL

ALIASES = {"sort_by_date": "daily_totals", "sort_by_category": "category_totals"}


def query_function(name):
    name = ALIASES.get(name, name)
    return getattr(queries, name, None) or getattr(operator_queries, name)

from compare import assert_same_rows, duckdb_rows


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
@pytest.mark.parametrize("tables", ["odd_dir", "sf_small"])
def test_matches_sql_statement(spark, request, name, tables):
    base_dir = request.getfixturevalue(tables)
    cols, rows = duckdb_rows(base_dir, ORACLE_SQL[name])
    result = query_function(name)(spark, base_dir)
    assert_same_rows(result, cols, rows)
