"""Each job against its reference SQL, on the small tables and on the odd tables.

The odd tables carry NULLs, repeated rows and repeated keys, so they exercise the
cleaning, revision and NULL rules.
"""

from __future__ import annotations

import pytest

from factorpanel.jobs.reference import reference_sql
from tests.compare import assert_same_rows, duck
from tests.jobs_index import job

SQL = reference_sql()


@pytest.mark.parametrize("name", sorted(SQL))
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_job_matches_reference(spark, name, folder, sf0001, odd):
    root = sf0001 if folder == "sf0.001" else odd
    actual = job(name)(spark, root).toPandas()
    expected = duck(root).execute(SQL[name]).df()
    assert_same_rows(actual, expected, f"{name}@{folder}")
