"""Every job with an exact result equals its DuckDB statement, on the small copy
of the tables that carries nulls, repeated rows and repeated keys."""

from __future__ import annotations

import pytest

from puckflow import reference_sql, runs, testing
from tests.conftest import data_dir


@pytest.mark.parametrize("job", sorted(reference_sql.BY_JOB))
def test_job_equals_statement(spark, job):
    landing = data_dir("odd")
    df = getattr(runs, job)(spark, landing)
    names, want = testing.duckdb_rows(landing, reference_sql.BY_JOB[job])
    assert [c.lower() for c in df.columns] == [c.lower() for c in names]
    missing, extra = testing.diff(df.collect(), want)
    assert not missing and not extra, (missing, extra)


def test_summary_order_matches_statement(spark):
    landing = data_dir("sf0.001")
    got = testing.normalise(runs.player_summary(spark, landing).collect())
    _, want = testing.duckdb_rows(landing, reference_sql.PLAYER_SUMMARY_SQL)
    assert got == testing.normalise(want)
