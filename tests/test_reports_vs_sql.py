"""Every report with a SQL statement equals it on the stored test tables."""

from __future__ import annotations

import os

import oracle
import pytest

from marquee import jobs
from marquee.sql.reports import REPORTS, statement


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(REPORTS))
def test_report_matches_sql(spark, data_dir, folder, name):
    base = os.path.join(data_dir, folder)
    rows = [tuple(r) for r in getattr(jobs, name)(spark, base).collect()]
    _, expected = oracle.duckdb_rows(base, statement(name))
    assert oracle.diff(rows, expected) == ""
