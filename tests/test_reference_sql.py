"""Every query with reference SQL returns exactly the SQL's rows (DuckDB), as a multiset."""

from __future__ import annotations

import pytest

from compare import diff
from conftest import duck_for, folder
from smogcell.plans import jobs, queries
from smogcell.plans.reference_sql import REFERENCE

# Small scale and the table copy with nulls, repeats and repeated keys.
FOLDERS = ("sf0.001", "odd")


def query(name):
    return getattr(queries, name, None) or getattr(jobs, name)


@pytest.fixture(scope="module", params=FOLDERS)
def tables(request):
    path = folder(request.param)
    return path, duck_for(path)


@pytest.mark.parametrize("name", sorted(REFERENCE))
def test_query_matches_reference_sql(spark, tables, name):
    path, con = tables
    missing, extra = diff(query(name)(spark, path), con, REFERENCE[name])
    assert not missing and not extra, (list(missing)[:3], list(extra)[:3])
