"""Every query with a reference SQL statement matches DuckDB over the same tables."""

import os

import duckdb
import pytest

from starloom import jobs
from starloom.plans.reference_sql import reference_sql
from tests.helpers import close_bags

QUERIES = sorted(reference_sql())


def _duck(folder: str):
    con = duckdb.connect()
    for name in os.listdir(folder):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{folder}/{name}')")
    return con


@pytest.fixture(scope="module")
def duck_sf001(sf001):
    return _duck(sf001)


@pytest.fixture(scope="module")
def duck_odd(data_root):
    folder = os.path.join(data_root, "odd")
    if not os.path.isdir(folder):
        pytest.skip("no odd-rows copy of the tables")
    return folder, _duck(folder)


@pytest.mark.parametrize("name", QUERIES)
def test_matches_reference_sql(spark, sf001, duck_sf001, name):
    ours = getattr(jobs, name)(spark, sf001).collect()
    theirs = duck_sf001.execute(reference_sql()[name]).fetchall()
    assert len(ours) == len(theirs)
    assert close_bags(ours, theirs)
