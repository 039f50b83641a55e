"""Price outliers against a brute-force computation; forecast accuracy on held-out months."""

import math

import numpy as np
import pandas as pd

from starkiln.plans import insights
from starkiln.schema import SALES_SCHEMA


def _lower_median(values):
    """The smallest value with at least half of the values at or below it."""
    s = sorted(values)
    return s[math.ceil(0.5 * len(s)) - 1]


def test_outliers_match_brute_force(spark):
    rng = np.random.default_rng(7)
    rows = []
    for m, price in (("A-M1", 100.0), ("B-M2", 40.0), ("C-M3", 10.0)):
        for i in range(60):
            units = int(rng.integers(1, 4))
            p = price * (1 + rng.normal(0, 0.05))
            if i % 17 == 0:
                p *= 3  # a few extreme prices
            rows.append(("BR", "D", m, int(round(p * units)), units, f"DT2024{i:04d}", 1, 1, 2024, "n", "d"))
    rows.append(("BR", "D", "C-M3", 5, 0, "DT20240001", 1, 1, 2024, "n", "d"))  # no price: zero units
    sales = spark.createDataFrame(rows, SALES_SCHEMA)
    got = {(r.Model_ID, r.Date_ID) for r in insights.revenue_outliers(sales).collect()}
    pdf = pd.DataFrame(rows, columns=SALES_SCHEMA.fieldNames())
    pdf = pdf[pdf.Units_Sold != 0].assign(rpu=lambda d: d.Revenue / d.Units_Sold)
    expected = set()
    for m, g in pdf.groupby("Model_ID"):
        med = _lower_median(g.rpu)
        mad = _lower_median((g.rpu - med).abs())
        z = 0.6745 * (g.rpu - med) / mad
        expected |= {(m, d) for d in g.Date_ID[z.abs() > 3.5]}
    assert got == expected and len(got) >= 3


def test_forecast_beats_flat_mean_on_held_out_months(spark):
    rows = []
    for branch, base in (("BR1", 200.0), ("BR2", 50.0)):
        for t in range(48):
            year, month = 2020 + t // 12, t % 12 + 1
            units = base + 2.0 * t + 30.0 * math.sin(2 * math.pi * (month - 1) / 12)
            rows.append(("BR", "D", "M", 1, int(round(units)), None, 1, month, year, branch, "d"))
    data = pd.DataFrame(rows, columns=SALES_SCHEMA.fieldNames())
    data["Branch_ID"] = data["BranchName"]
    train = data[(data.Year * 12 + data.Month) <= 2023 * 12 + 9]
    held = data[(data.Year * 12 + data.Month) > 2023 * 12 + 9]
    out = insights.units_forecast(spark.createDataFrame(train, SALES_SCHEMA)).toPandas()
    assert sorted(zip(out.Year, out.Month)) == sorted([(2023, 10), (2023, 11), (2023, 12)] * 2)
    merged = out.merge(held, on=["Branch_ID", "Year", "Month"])
    err = (merged.units_forecast - merged.Units_Sold).abs().mean()
    flat = train.groupby("Branch_ID").Units_Sold.mean()
    flat_err = (held.Units_Sold - held.Branch_ID.map(flat)).abs().mean()
    assert err < 0.25 * flat_err


def test_forecast_beats_recent_mean_on_held_out_sales(spark, data_root):
    from pyspark.sql import functions as F

    sales = spark.read.parquet(f"{data_root}/sf0.01/car_sales.parquet")
    month = F.col("Year") * 12 + F.col("Month") - 1
    last = sales.select(F.max(month)).first()[0]
    train = sales.where(month <= last - 3)
    known = F.col("Branch_ID").isNotNull() & F.col("Year").isNotNull() & F.col("Month").isNotNull()
    monthly = (sales.where(known).groupBy("Branch_ID", month.alias("m"))
               .agg(F.coalesce(F.sum("Units_Sold"), F.lit(0)).alias("u")).toPandas())
    held = monthly[monthly.m > last - 3]
    recent = monthly[(monthly.m > last - 6) & (monthly.m <= last - 3)].groupby("Branch_ID").u.sum() / 3
    fc = insights.units_forecast(train).toPandas().assign(m=lambda d: d.Year * 12 + d.Month - 1)
    joined = fc.merge(held, on=["Branch_ID", "m"])
    assert len(joined) == len(held)
    err = (joined.units_forecast - joined.u).abs().mean()
    baseline = (joined.Branch_ID.map(recent) - joined.u).abs().mean()
    assert err < 0.8 * baseline


def test_stray_year_and_short_history(spark):
    rows = [("BR1", "D", "M", 1, 10, None, 1, m, 2024, "n", "d") for m in (1, 2, 3)]
    rows += [("BR2", "D", "M", 1, 6, None, 1, 3, 2024, "n", "d"), ("BR1", "D", "M", 1, 1, None, 1, 5, 2203, "n", "d")]
    out = {(r.Branch_ID, r.Year, r.Month): r.units_forecast for r in insights.units_forecast(spark.createDataFrame(rows, SALES_SCHEMA)).collect()}
    assert set(out) == {(b, 2024, m) for b in ("BR1", "BR2") for m in (4, 5, 6)}
    assert all(abs(v - (10 if b == "BR1" else 6)) < 1 for (b, _, _), v in out.items())


def test_forecast_keeps_sales_after_a_long_pause(spark):
    days = [(year, month) for year in (2019, 2020, 2023, 2024) for month in range(1, 13)]
    rows = [("BR1", "D", "M", 1, 10 if year < 2022 else 90, f"DT{year}{month:02d}01", 1, month, year, "n", "d") for year, month in days]
    rows.append(("BR1", "D", "M", 1, 1, None, 1, 5, 2203, "n", "d"))
    out = insights.units_forecast(spark.createDataFrame(rows, SALES_SCHEMA)).collect()
    assert [(r.Year, r.Month) for r in sorted(out, key=lambda r: r.horizon)] == [(2025, 1), (2025, 2), (2025, 3)]
    assert all(r.units_forecast > 60 for r in out)
