"""Every job against its DuckDB reference SQL, as multisets of rows, on small and odd tables."""

from __future__ import annotations

import os
from collections import Counter

import duckdb
import pytest

from rdfloom import duckdb_sql, jobs

FOLDERS = ("sf0.001", "odd")


def _norm(value):
    if isinstance(value, list):
        return tuple(_norm(v) for v in value)
    return value


@pytest.fixture(scope="module", params=FOLDERS)
def dumps_folder(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.fixture(scope="module")
def duck(dumps_folder):
    con = duckdb.connect()
    con.execute("SET enable_progress_bar = false")
    for name in duckdb_sql.DUMPS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{dumps_folder}/{name}.parquet'")
    yield con
    con.close()


@pytest.mark.parametrize("name", sorted(duckdb_sql.ALL))
def test_job_matches_reference_sql(spark, dumps_folder, duck, name):
    df = getattr(jobs, name)(spark, dumps_folder)
    relation = duck.sql(duckdb_sql.ALL[name])
    assert df.columns == relation.columns
    got = Counter(tuple(_norm(v) for v in row) for row in df.collect())
    want = Counter(tuple(_norm(v) for v in row) for row in relation.fetchall())
    assert got == want
