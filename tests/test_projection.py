"""The sales projection against a brute-force least-squares fit per series."""

from collections import defaultdict
from decimal import Decimal

import numpy as np
import pytest

from starmart.plans import jobs
from starmart.plans.projection import projection_backtest, sales_projection


def _series(star):
    """Monthly sales per (country, brand) computed line by line on the Spark driver
    (the test tables are small)."""
    country = {r.CustomerKey: r.CountryRegion for r in star.dim_customer.collect()}
    brand = {r.ProductKey: r.Brand for r in star.dim_product.collect()}
    sums = defaultdict(float)
    for r in star.fact_sales.select("CustomerKey", "ProductKey", "DateKey", "SalesAmount").collect():
        ym = r.DateKey // 100
        sums[(country[r.CustomerKey], brand[r.ProductKey], (ym // 100) * 12 + ym % 100 - 1)] += float(r.SalesAmount)
    return sums


def _brute_force(sums, m0, m1, target_year):
    pairs = {(c, b) for c, b, _ in sums}
    months = np.arange(m0, m1 + 1)
    out = {}
    for c, b in pairs:
        y = np.array([sums.get((c, b, m), 0.0) for m in months])
        if len(months) > 1:
            slope, intercept = np.polyfit(months - m0, y, 1)
        else:
            slope, intercept = 0.0, y[0]
        t = np.arange(target_year * 12, target_year * 12 + 12) - m0
        out[(c, b)] = max(0.0, float(np.sum(intercept + slope * t)))
    return out


@pytest.fixture(scope="module")
def star(spark, data_dir):
    return jobs.built_star(spark, f"{data_dir}/sf0.001").star


def test_projection_matches_brute_force_fit(star):
    sums = _series(star)
    months = [m for _, _, m in sums]
    m0, m1 = min(months), max(months)
    target = m1 // 12 + 1
    want = _brute_force(sums, m0, m1, target)
    got = {(r.CountryRegion, r.Brand): r for r in sales_projection(star).collect()}
    assert set(got) == set(want)
    for key, value in want.items():
        row = got[key]
        assert row.projection_year == target and row.history_months == m1 - m0 + 1
        assert abs(row.projected_sales - Decimal(str(round(value, 2)))) <= Decimal("0.02"), key


def test_backtest_holds_out_the_last_year(star):
    sums = _series(star)
    months = [m for _, _, m in sums]
    target = max(months) // 12
    history = {k: v for k, v in sums.items() if k[2] < target * 12}
    want = _brute_force(history, min(months), target * 12 - 1, target)
    rows = projection_backtest(star).collect()
    actual = defaultdict(float)
    for (c, b, m), v in sums.items():
        if m // 12 == target:
            actual[(c, b)] += v
    for r in rows:
        key = (r.CountryRegion, r.Brand)
        if key in want:
            assert abs(r.projected_sales - Decimal(str(round(want[key], 2)))) <= Decimal("0.02"), key
        assert r.error == (r.projected_sales or 0) - (r.actual_sales or 0)
        if r.actual_sales:
            assert float(r.actual_sales) == pytest.approx(actual[key], abs=0.006)
