"""Every query with an SQL statement of its result returns exactly those rows."""

import pytest

from tests.helpers import diff, duck, duck_rows, spark_rows
from tidelog.plans import log_queries, monitoring, sql, staging_queries, store_queries

MODULES = [log_queries, staging_queries, store_queries, monitoring]


def _query(name):
    for m in MODULES:
        if hasattr(m, name):
            return getattr(m, name)
    raise KeyError(name)


@pytest.mark.parametrize("name", sorted(sql.all_sql()))
@pytest.mark.parametrize("size", ["sf0.001", "sf0.01", "odd"])
def test_matches_sql(spark, name, size):
    from tests.conftest import data_dir

    root = f"{data_dir()}/{size}"
    df = _query(name)(spark, root)
    got = spark_rows(df)
    want = duck_rows(duck(root), sql.load(name), df.columns)
    assert sum(got.values()) == sum(want.values()), diff(got, want)
    assert got == want, diff(got, want)
