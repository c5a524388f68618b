"""Every catalogue query that has a SQL statement of its result must return
the same rows as DuckDB running that SQL over the same tables.

The queries run on the smallest scale and on the small table copy with
nulls, repeated rows and repeated keys.
"""

import os

import pytest

from assaylake.plans import catalog as Q

from conftest import assert_same_rows, data_root, duck_for

NAMES = sorted(n[:-4].lower() for n in dir(Q) if n.endswith("_SQL") and not n.startswith("_"))
FOLDERS = ["sf0.001", "odd"]


@pytest.fixture(scope="module")
def ducks():
    return {f: duck_for(os.path.join(data_root(), f)) for f in FOLDERS}


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", NAMES)
def test_query_matches_sql(spark, ducks, name, folder):
    df = getattr(Q, name)(spark, os.path.join(data_root(), folder))
    assert_same_rows(df, ducks[folder], getattr(Q, name.upper() + "_SQL"))
