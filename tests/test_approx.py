"""Approximate queries stay inside their stated error bounds."""

import math

import pytest

from starkiln import runs
from tests.conftest import duck


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_dealers_within_five_percent(spark, data_root, folder):
    src = f"{data_root}/{folder}"
    exact = {(r[0], r[1]): r[2] for r in duck(src, """
        SELECT Branch_ID, Year, COUNT(DISTINCT Dealer_ID) FROM car_sales
        WHERE Branch_ID IS NOT NULL AND Year IS NOT NULL GROUP BY 1, 2""").itertuples(index=False)}
    got = {(r.Branch_ID, r.Year): r.dealers_approx for r in runs.approx_distinct_dealers(spark, src).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert abs(got[k] - n) <= round(0.05 * n), (k, got[k], n)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_revenue_quantiles_rank_error(spark, data_root, folder):
    src = f"{data_root}/{folder}"
    values = duck(src, """
        SELECT CASE WHEN strpos(Model_ID, '-') = 0 THEN Model_ID
                    ELSE substr(Model_ID, 1, strpos(Model_ID, '-') - 1) END AS c, Year, list(Revenue ORDER BY Revenue) v
        FROM car_sales WHERE Model_ID IS NOT NULL AND Year IS NOT NULL AND Revenue IS NOT NULL GROUP BY 1, 2""")
    groups = {(r.c, r.Year): list(r.v) for r in values.itertuples(index=False)}
    got = {(r.model_category, r.Year): (r.revenue_p50, r.revenue_p90)
           for r in runs.approx_revenue_quantiles(spark, src).collect()}
    assert set(got) == set(groups)
    for k, vals in groups.items():
        n = len(vals)
        for q, est in zip((0.5, 0.9), got[k]):
            ranks = [i + 1 for i, v in enumerate(vals) if v == est]
            assert ranks and min(abs(r - math.ceil(q * n)) for r in ranks) <= max(1, 0.01 * n)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_heavy_models_bounds(spark, data_root, folder):
    src = f"{data_root}/{folder}"
    total = duck(src, "SELECT SUM(Units_Sold) FROM car_sales").iloc[0, 0]
    units = {r[0]: r[1] for r in duck(src, """SELECT Model_ID, SUM(Units_Sold) FROM car_sales
        WHERE Model_ID IS NOT NULL GROUP BY 1""").itertuples(index=False)}
    got = {r.Model_ID: r.units_approx for r in runs.approx_heavy_models(spark, src).collect()}
    for m, u in units.items():
        if u is not None and u >= 0.01 * total:
            assert m in got
        if m in got:
            assert u >= 0.009 * total and abs(got[m] - u) <= 0.001 * total


def test_heavy_models_scan_the_sales_once(spark, small):
    # What is left to run reads the checkpointed sums, not the sales.
    plan = runs.approx_heavy_models(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert "parquet" not in plan.lower()
