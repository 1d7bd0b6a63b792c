"""Every job that has reference SQL returns exactly the rows the SQL states."""

from __future__ import annotations

import pytest

from coauthor_graph import jobs
from coauthor_graph.oracles import ORACLE_SQL
from tests.helpers import assert_same, duck, rows_of, sql_rows


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_job_matches_sql(spark, sf001, name):
    con = duck(sf001)
    got = rows_of(getattr(jobs, name)(spark, sf001))
    want = sql_rows(con, ORACLE_SQL[name])
    assert_same(got, want, name)
