"""Every job that has reference SQL returns exactly the rows the SQL states."""

from __future__ import annotations

import pytest

from adresnik import jobs, reference_sql
from tests.compare import assert_same, duck

NAMES = sorted(reference_sql.all_queries())


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql(spark, sf001, name):
    con = duck(sf001)
    assert_same(getattr(jobs, name)(spark, sf001), con, reference_sql.all_queries()[name])


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql_on_odd_rows(spark, odd, name):
    con = duck(odd)
    assert_same(getattr(jobs, name)(spark, odd), con, reference_sql.all_queries()[name])
