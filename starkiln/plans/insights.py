"""Model-based views of the sales: price outliers and a short unit forecast."""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starkiln.functions.columns import date_id_problem, revenue_per_unit

# Functions of this module run in Python workers; ship them by value so the
# workers need no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Robust z-score above which a price is flagged (Iglewicz and Hoaglin's 3.5).
OUTLIER_Z = 3.5
# 0.6745 is the 75th percentile of the standard normal: it scales a median
# absolute deviation to a standard deviation for normal data.
MAD_SCALE = 0.6745


def revenue_outliers(sales: DataFrame, threshold: float = OUTLIER_Z, accuracy: int = 10_000) -> DataFrame:
    """Sale lines whose revenue per unit is far from the model's usual price.

    Per model, the median and the median absolute deviation (MAD) of revenue
    per unit come from quantile sketches; a line is flagged when its robust
    z-score ``0.6745 * (x - median) / MAD`` exceeds ``threshold`` in size.
    When the MAD is 0 the mean absolute deviation (scaled by 1.2533) stands
    in; a model whose prices are all equal flags nothing. The per-model
    statistics are one row per model and are joined back by model.
    """
    priced = (
        sales.withColumn("RevenuePerUnit", revenue_per_unit("Revenue", "Units_Sold"))
        .where(F.col("Model_ID").isNotNull() & F.col("RevenuePerUnit").isNotNull())
    )
    medians = priced.groupBy("Model_ID").agg(
        F.percentile_approx("RevenuePerUnit", 0.5, accuracy).alias("model_median"))
    dev = priced.join(medians, "Model_ID").withColumn(
        "_absdev", F.abs(F.col("RevenuePerUnit") - F.col("model_median")))
    spread = dev.groupBy("Model_ID").agg(
        F.percentile_approx("_absdev", 0.5, accuracy).alias("model_mad"),
        F.avg("_absdev").alias("_meanad"))
    scale = (
        F.when(F.col("model_mad") > 0, F.col("model_mad") / MAD_SCALE)
        .when(F.col("_meanad") > 0, F.col("_meanad") * 1.253314)
    )
    scored = dev.join(spread, "Model_ID").withColumn(
        "robust_z", F.try_divide(F.col("RevenuePerUnit") - F.col("model_median"), scale))
    return scored.where(F.abs("robust_z") > threshold).select(
        "Branch_ID", "Dealer_ID", "Model_ID", "Date_ID", "Revenue", "Units_Sold", "RevenuePerUnit",
        "model_median", "model_mad", "robust_z")


FORECAST_SCHEMA = "Branch_ID string, Year int, Month int, horizon int, units_forecast double"


# A month's weight halves every so many months back.
HALF_LIFE = 18
# How strongly trend and seasonal effects are held near zero, in months of data.
TREND_PULL, SEASON_PULL = 1.0, 0.5


def _forecast_branch(history: pd.DataFrame, last_month: int, horizon: int) -> pd.DataFrame:
    """Forecast one branch's monthly units ``horizon`` months past ``last_month``.

    Months are counted as ``year * 12 + month - 1``; months without sales are
    zeros. One weighted ridge regression serves every length of history: a
    level, a yearly trend and an effect per calendar month, fitted on all
    months, of which older ones weigh less. With little history the trend and
    the effects stay near zero, which leaves the recent mean. Forecasts are
    never negative.
    """
    branch = history["Branch_ID"].iloc[0]
    first = int(history["m"].min())
    series = np.zeros(last_month - first + 1)
    series[history["m"].to_numpy() - first] = history["units"].to_numpy(dtype=float)

    def terms(months: np.ndarray) -> np.ndarray:
        return np.column_stack([np.ones(len(months)), (months - last_month) / 12, np.eye(12)[months % 12]])

    months = np.arange(first, last_month + 1)
    weighted = terms(months) * (0.5 ** ((last_month - months) / HALF_LIFE))[:, None]
    pull = np.diag([0.0, TREND_PULL] + [SEASON_PULL] * 12)
    fitted = np.linalg.solve(weighted.T @ terms(months) + pull, weighted.T @ series)
    ahead = np.arange(last_month + 1, last_month + horizon + 1)
    return pd.DataFrame({"Branch_ID": branch, "Year": ahead // 12, "Month": ahead % 12 + 1, "horizon": np.arange(1, horizon + 1),
                         "units_forecast": np.maximum(0.0, terms(ahead) @ fitted)})


def last_plausible_month(monthly: DataFrame, longest_gap: int = 12) -> int | None:
    """The last month of the sales' main period, for sales without valid day identifiers.

    Starts at the month with the most branches and goes on while no more than
    ``longest_gap`` months pass without sales, so a mistyped year far ahead
    does not move the end. Reads one row per calendar month.
    """
    months = sorted((row["m"], row["n"]) for row in monthly.groupBy("m").agg(F.count("*").alias("n")).collect())
    if not months:
        return None
    last = max(months, key=lambda month: month[1])[0]
    for month, _ in months:
        if last < month <= last + longest_gap:
            last = month
    return int(last)


def last_real_month(sales: DataFrame, monthly: DataFrame) -> int | None:
    """The month of the greatest day identifier that is well formed and agrees with its day parts; later ones are mistyped."""
    month = F.col("Year") * 12 + F.col("Month") - 1
    last = sales.agg(F.max(F.when(date_id_problem() == "ok", month))).first()[0]
    return last_plausible_month(monthly) if last is None else last


def units_forecast(sales: DataFrame, horizon: int = 3) -> DataFrame:
    """Monthly units per branch for the ``horizon`` months after the last month with a valid sale day.

    Sales are first reduced to one row per branch and month in Spark; each
    branch's short monthly series (at most one row per calendar month) is
    then modelled in a grouped pandas function, so no group grows with the
    number of sale lines.
    """
    monthly = (
        sales.where(F.col("Branch_ID").isNotNull() & F.col("Year").isNotNull() & F.col("Month").isNotNull())
        .groupBy("Branch_ID", (F.col("Year") * 12 + F.col("Month") - 1).alias("m"))
        .agg(F.coalesce(F.sum("Units_Sold"), F.lit(0)).cast("double").alias("units"))
    )
    last = last_real_month(sales, monthly)
    if last is None:
        return sales.sparkSession.createDataFrame([], FORECAST_SCHEMA)
    return monthly.where(F.col("m") <= last).groupBy("Branch_ID").applyInPandas(
        lambda pdf: _forecast_branch(pdf, last, horizon), FORECAST_SCHEMA)
