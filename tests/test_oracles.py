"""Every job with a DuckDB statement returns the same rows as that statement.

The star reports are answered through dimensions and fact while DuckDB answers
from the flat table, so a wrong surrogate key shows up as a wrong report.
"""

from __future__ import annotations

import pytest
from starloom.jobs import star_jobs as S
from starloom.plans import city_reports, star_sql
from tests.helpers import duckdb_rows


def test_sorted_reports_keep_their_order(spark, small_dir):
    got = [tuple(r) for r in S.avg_cost_by_city_cuisine(spark, small_dir).collect()]
    expected = duckdb_rows(small_dir, city_reports.AVG_COST_BY_CITY_CUISINE_SQL)
    assert got == [tuple(r) for r in expected]
    got = [tuple(r) for r in S.sort_listings(spark, small_dir).collect()]
    assert got == [tuple(r) for r in duckdb_rows(small_dir, star_sql.SORT_LISTINGS_SQL)]
