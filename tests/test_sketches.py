"""Approximate aggregates against brute-force exact answers."""

import math

import pytest

from conftest import data_dir, duck
from salescast.plans import breakdowns, daily


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distinct_customers_within_bounds(spark, scale):
    folder = data_dir(scale)
    got = {r["year_month"]: r["customers"] for r in
           breakdowns.approx_distinct_customers_per_month(spark, folder).collect()}
    exact = dict(duck(folder).execute("""
        WITH o AS (SELECT order_id, min(order_date) AS d FROM order_headers GROUP BY 1 HAVING min(order_date) IS NOT NULL)
        SELECT strftime(o.d, '%Y-%m'), count(DISTINCT h.customer_id)
        FROM order_headers h JOIN o ON o.order_id = h.order_id GROUP BY 1""").fetchall())
    assert set(got) == set(exact)
    for month, n in exact.items():
        allowed = 0.05 * n if n >= 1000 else max(0.05 * n, 10)
        assert abs(got[month] - n) <= allowed, (month, got[month], n)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_quantiles_have_close_ranks(spark, scale):
    folder = data_dir(scale)
    series = daily.sales_series(spark, folder).where("quantity IS NOT NULL").collect()
    by_year = {}
    for r in series:
        by_year.setdefault(r["sale_date"].year, []).append(r["quantity"])
    rows = daily.approx_daily_quantity_quantiles(spark, folder).collect()
    assert sorted(r["year"] for r in rows) == sorted(by_year)
    for r in rows:
        values = sorted(by_year[r["year"]])
        assert r["days"] == len(values)
        tol = max(1, math.floor(0.01 * len(values)))
        for p, name in [(0.01, "p01"), (0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.99, "p99")]:
            target = max(1, math.ceil(p * len(values)))
            ranks = [i + 1 for i, v in enumerate(values) if v == r[name]]
            assert ranks and min(abs(k - target) for k in ranks) <= tol, (r["year"], name)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_heavy_hitters_within_bounds(spark, scale):
    folder = data_dir(scale)
    got = {r["product_id"]: r["lines"] for r in breakdowns.approx_top_products(spark, folder).collect()}
    con = duck(folder)
    n = con.execute("SELECT count(*) FROM order_lines").fetchone()[0]
    exact = dict(con.execute("SELECT product_id, count(*) FROM order_lines GROUP BY 1").fetchall())
    assert {p for p, c in exact.items() if c >= 0.01 * n} <= set(got)
    assert all(exact[p] >= 0.005 * n for p in got)
    assert all(abs(got[p] - exact[p]) <= 0.001 * n for p in got)
