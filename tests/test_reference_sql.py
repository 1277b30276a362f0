"""Every job with reference SQL returns exactly the rows DuckDB computes from it.

Run over the regular data and over the copy with NULLs, repeated rows and
repeated keys.
"""

from __future__ import annotations

import pytest

from bankflow.plans import jobs
from bankflow.reference_sql import all_reference_sql
from tests.conftest import assert_same_rows, data_dir, duck_for

REFERENCE = all_reference_sql()
FOLDERS = ("sf0.01", "odd")


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request):
    return data_dir(request.param)


@pytest.fixture(scope="module")
def duck(folder):
    con = duck_for(folder)
    yield con
    con.close()


@pytest.mark.parametrize("name", sorted(REFERENCE))
def test_matches_reference_sql(spark, folder, duck, name):
    df = getattr(jobs, name)(spark, folder)
    assert_same_rows(df, duck, REFERENCE[name])
