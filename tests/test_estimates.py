"""Approximate and learned results against exact answers or held-out accuracy."""

from __future__ import annotations

import pytest

from salesmart.functions.columns import model_category
from salesmart.plans import analytics
from salesmart.plans.sales import VALID_SALES_CTE
from tests.oracle import duck_connection


@pytest.fixture(scope="module")
def duck(odd):
    return duck_connection(odd)


def test_approximate_distinct_dealers_error(spark, odd, duck):
    got = {(r.branch_id, r.year): r.dealers_estimate
           for r in analytics.approx_distinct_dealers_by_branch_year_job(spark, odd).collect()}
    exact = {(b, y): n for b, y, n in duck.execute(
        VALID_SALES_CTE + "SELECT branch_id, year, count(DISTINCT dealer_id) FROM sales GROUP BY 1, 2").fetchall()}
    assert set(got) == set(exact)
    errors = [abs(got[k] - exact[k]) / exact[k] for k in exact]
    assert max(errors) <= 0.10
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)
    assert min(got.values()) >= 1


def test_approximate_quantiles_rank_error(spark, odd, duck):
    got = analytics.approx_rev_per_unit_quantiles_job(spark, odd).collect()
    values = {}
    for cat, rpu in duck.execute(VALID_SALES_CTE + "SELECT split_part(model_id, '-', 1), revenue::DOUBLE / units_sold FROM sales").fetchall():
        values.setdefault(cat, []).append(rpu)
    assert {r.model_category for r in got} == set(values)
    for r in got:
        ordered = sorted(values[r.model_category])
        n = len(ordered)
        assert r.sales == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v in ordered
            low = sum(x < v for x in ordered)
            high = sum(x <= v for x in ordered)
            target = q * n
            assert low - 0.01 * n - 1 <= target <= high + 0.01 * n + 1


def test_heavy_hitter_models(spark, odd, duck):
    got = {r.model_id: r.units_estimate for r in analytics.approx_top_models_by_units_job(spark, odd).collect()}
    exact = dict(duck.execute(VALID_SALES_CTE + "SELECT model_id, sum(units_sold) FROM sales GROUP BY 1").fetchall())
    total = sum(exact.values())
    assert {m for m, u in exact.items() if u >= 0.01 * total} <= set(got)
    for model, est in got.items():
        assert exact[model] >= 0.005 * total
        assert abs(est - exact[model]) <= 0.001 * total
