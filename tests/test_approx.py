"""Estimates stay within their stated bounds of the exact answers."""

import tracemalloc

import pandas as pd
import pytest

from tests.helpers import duck
from tidelog.operators import heavy_hitters
from tidelog.plans import log_queries


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_approx_distinct_keys_daily(spark, size):
    from tests.conftest import data_dir

    root = f"{data_dir()}/{size}"
    got = {(r["table_path"], r["change_day"]): r["approx_keys"]
           for r in log_queries.approx_distinct_keys_daily(spark, root).collect()}
    exact = duck(root).sql("""
        SELECT 'erp/sales/ACCOUNT' AS t, make_date(cdc_year, cdc_month, cdc_day) AS d, count(DISTINCT ID) AS n
        FROM account_events WHERE ID IS NOT NULL GROUP BY ALL
        UNION ALL
        SELECT 'erp/sales/ORDER_LINE', make_date(cdc_year, cdc_month, cdc_day), count(DISTINCT (ORDER_ID, LINE_NO))
        FROM order_line_events WHERE ORDER_ID IS NOT NULL AND LINE_NO IS NOT NULL GROUP BY ALL
    """).fetchall()
    assert len(got) == len(exact)
    for t, d, n in exact:
        assert abs(got[(t, d)] - n) <= 0.05 * n


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_approx_top_keys(spark, size):
    from tests.conftest import data_dir

    root = f"{data_dir()}/{size}"
    got = {r["ID"]: r["est_events"] for r in log_queries.approx_top_keys(spark, root).collect()}
    con = duck(root)
    total = con.sql("SELECT count(*) FROM account_events").fetchall()[0][0]
    counts = dict(con.sql("SELECT ID, count(*) FROM account_events WHERE ID IS NOT NULL GROUP BY ID").fetchall())
    for k, c in counts.items():
        if c >= 0.01 * total:
            assert k in got and abs(got[k] - c) <= 0.001 * total
        if c < 0.009 * total:
            assert k not in got
    assert "1" in got


def test_frequent_keys_are_found_in_little_memory():
    """One key in fifty rows is "often"; all others are there once."""
    batches = (pd.DataFrame({"k": ["often" if i % 50 == 0 else f"{b}-{i}" for i in range(2_000)]}) for b in range(150))
    tracemalloc.start()
    found = pd.concat(heavy_hitters._local_candidates("k", 0.02)(batches))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert list(found["k"]) == ["often"]
    assert peak < 5_000_000
