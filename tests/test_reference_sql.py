"""Every job that has reference SQL returns exactly what the SQL states, on
the regular tables and on the copy with nulls, repeats and odd names."""

import pytest

from inningscast.plans import archive, live, modeling, reference_sql, reference_sql_names, requests
from tests.compare import assert_same_rows, duckdb_result

MODULES = (archive, live, modeling, requests)


def job(name):
    return next(getattr(m, name) for m in MODULES if hasattr(m, name))


@pytest.mark.parametrize("name", reference_sql_names())
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, name, which):
    folder = request.getfixturevalue(which)
    got = job(name)(spark, folder).toPandas()
    expected = duckdb_result(folder, reference_sql(name))
    assert_same_rows(got, expected, rel=1e-6, abs_tol=1e-6)
