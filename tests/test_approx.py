"""Sketch-based reports stay within their stated error bounds of exact answers."""

from __future__ import annotations

import math

from oracle import duck
from starsmith.plans import approx
from starsmith.plans.sql import CURRENT_SALES_SQL


def test_distinct_dealers_within_bounds(spark, sf001):
    exact = {(b, y): (n, rows) for b, y, n, rows in duck(sf001).execute(
        "SELECT Branch_ID, Year, count(DISTINCT Dealer_ID), count(*) FROM carsales_bronze "
        "GROUP BY ALL").fetchall()}
    got = {(r.Branch_ID, r.Year): (r.dealers_est, r.rows)
           for r in approx.approx_distinct_dealers_per_branch_year(spark, sf001).collect()}
    assert got.keys() == exact.keys()
    within_10 = 0
    for key, (n, rows) in exact.items():
        est, got_rows = got[key]
        assert got_rows == rows
        if n == 0:
            assert est == 0
        assert abs(est - n) <= 0.15 * n
        within_10 += abs(est - n) <= 0.10 * n
    assert within_10 >= 0.95 * len(exact)


def test_quantiles_within_rank_error(spark, sf001):
    values = {}
    for cat, v in duck(sf001).execute(
            f"SELECT model_category, RevPerUnit FROM ({CURRENT_SALES_SQL}) c "
            "WHERE RevPerUnit IS NOT NULL").fetchall():
        values.setdefault(cat, []).append(v)
    got = {r.model_category: r for r in approx.approx_rev_per_unit_quantiles(spark, sf001).collect()}
    assert got.keys() == values.keys()
    for cat, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[cat].n == n
        for q, est in ((0.5, got[cat].p50), (0.9, got[cat].p90), (0.99, got[cat].p99)):
            target = math.ceil(q * n)
            positions = [i + 1 for i, v in enumerate(vals) if v == est]
            assert positions, f"{cat}: {est} is not one of the values"
            assert min(abs(p - target) for p in positions) <= 0.01 * n + 1e-9


def test_top_dealers_threshold(spark, sf001):
    con = duck(sf001)
    total = con.execute("SELECT count(*) FROM carsales_bronze").fetchone()[0]
    exact = dict(con.execute("SELECT Dealer_ID, count(*) FROM carsales_bronze "
                             "WHERE Dealer_ID IS NOT NULL GROUP BY 1").fetchall())
    got = {r.Dealer_ID: r.rows_est for r in approx.approx_top_dealers(spark, sf001).collect()}
    for dealer, n in exact.items():
        if n >= 0.01 * total:
            assert dealer in got
        if n < 0.009 * total:
            assert dealer not in got
    for dealer, est in got.items():
        assert abs(est - exact[dealer]) <= 0.001 * total
