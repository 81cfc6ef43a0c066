"""Every query with reference SQL returns the same rows as DuckDB does, on the
smallest export set and on the copy with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import os

import pytest

from jobledger import queries as Q
from jobledger.plans.duckdb_sql import ORACLE_SQL
from tests.compare import diff_rows, duck


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_matches_reference_sql(spark, folder, name):
    df = getattr(Q, name)(spark, folder)
    con = duck(folder)
    expected = con.execute(ORACLE_SQL[name]).fetchall()
    assert [d[0] for d in con.description] == df.columns
    problems = diff_rows([tuple(r) for r in df.collect()], expected)
    assert not problems, "\n".join(problems)
