"""The repurchase forecast is accurate on a held-out half-year and learns nothing from it."""

import datetime

import pytest

from starkiln import runs
from starkiln.plans.repurchase import repurchase_forecast
from starkiln.schema import SALES_SCHEMA

ASKED = datetime.date(2024, 6, 30)


def chances(sales):
    return {r.Dealer_ID: (r.probability, r.bought) for r in repurchase_forecast(sales, ASKED).collect()}


def test_forecast_beats_the_overall_share(spark, data_root):
    rows = runs.dealer_repurchase_forecast(spark, f"{data_root}/sf0.01").collect()
    share = sum(r.bought for r in rows) / len(rows)
    error = sum((r.probability - r.bought) ** 2 for r in rows) / len(rows)
    assert len(rows) > 500 and len({r.Dealer_ID for r in rows}) == len(rows)
    assert error < 0.7 * share * (1 - share)


def test_later_sales_change_only_the_outcome(spark, small):
    sales = spark.read.parquet(f"{small}/car_sales.parquet")
    whole, known = chances(sales), chances(sales.where("Date_ID <= 'DT20240630'"))
    assert whole.keys() == known.keys() and not any(bought for _, bought in known.values())
    assert all(chance == pytest.approx(known[dealer][0]) for dealer, (chance, _) in whole.items())


def test_edges_of_the_half_year(spark):
    # Made-up sales on the first and last days that count, and on days that are none.
    days = {"A": ["DT20240630", "DT20240701"], "B": ["DT20240630", "DT20241231"], "C": ["DT20240630", "DT20250101"], "D": ["DT20240701"],
            "E": ["DT20240631", None], None: ["DT20240630"]}
    sales = spark.createDataFrame([("B1", dealer, "M", 1, 1, day, None, None, None, "n", "d") for dealer in days for day in days[dealer]], SALES_SCHEMA)
    assert {dealer: bought for dealer, (_, bought) in chances(sales).items()} == {"A": True, "B": True, "C": False}
    assert all(chance == 0.5 for chance, _ in chances(sales).values())
    assert chances(sales.limit(0)) == {}
