"""Every report with expected-result SQL returns the same rows as that SQL run in DuckDB."""

from __future__ import annotations

import pytest

from retail_marts.plans import report_sql, reports
from tests.compare import FEEDS, assert_same_rows, duckdb_rows

NAMES = sorted(n[:-4].lower() for n in dir(report_sql) if n.endswith("_SQL") and hasattr(reports, n[:-4].lower()))


@pytest.mark.parametrize("name", NAMES)
def test_report_matches_sql(spark, medium, name):
    actual = getattr(reports, name)(spark, medium).collect()
    expected = duckdb_rows(medium, getattr(report_sql, name.upper() + "_SQL"), FEEDS)
    assert_same_rows(actual, expected, name)


@pytest.mark.parametrize("name", NAMES)
def test_report_matches_sql_on_odd_rows(spark, data_root, name):
    odd = f"{data_root}/odd"
    actual = getattr(reports, name)(spark, odd).collect()
    expected = duckdb_rows(odd, getattr(report_sql, name.upper() + "_SQL"), FEEDS)
    assert_same_rows(actual, expected, name)
