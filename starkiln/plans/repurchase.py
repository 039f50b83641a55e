"""How likely each dealer is to buy again within the next half year."""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starkiln.functions.columns import sale_day

#: Months looked ahead, and earlier dates at which past dealers are observed.
MONTHS, SNAPSHOTS = 6, 4
#: Weight of the overall share in that of a group of alike dealers, in dealers.
PRIOR = 4.0


def _alike(last_day: Column, sale_days: Column, asked: Column) -> list[Column]:
    """Dealers are alike by how long ago they last bought and on how many days they did, in steps that widen."""
    return [F.floor(2 * F.log1p(F.date_diff(asked, last_day))).alias("pause"), F.least(F.lit(6), F.floor(F.log2(sale_days))).alias("habit")]


def repurchase_forecast(sales: DataFrame, asked: datetime.date) -> DataFrame:
    """Per dealer with a sale up to ``asked`` (a month's last day): the chance of another in the six months after it.

    The chance is the share of alike dealers that bought again after earlier
    dates, half a year apart, all with outcomes known by ``asked``. Few alike
    dealers are drawn towards the overall share, and without any history the
    chance is one half. ``bought`` tells what the sales say of the six months.
    Sales without a dealer or a real calendar day take no part.
    """
    days = sales.select("Dealer_ID", sale_day("Date_ID").alias("day")).where("Dealer_ID IS NOT NULL AND day IS NOT NULL").distinct()
    day = F.col("day")

    def seen(back: int) -> Column:
        at, until = (F.last_day(F.add_months(F.lit(asked), months)) for months in (-MONTHS * back, MONTHS * (1 - back)))
        return F.struct(F.lit(back).alias("back"), at.alias("at"), F.max(F.when(day <= at, day)).alias("last_day"), F.count(F.when(day <= at, 1)).alias("sale_days"),
                        F.coalesce(F.max((day > at) & (day <= until)), F.lit(False)).alias("bought"))

    # One aggregation observes every dealer at all dates.
    observed = days.groupBy("Dealer_ID").agg(F.array(*[seen(back) for back in range(SNAPSHOTS + 1)]).alias("seen"))
    observed = observed.select("Dealer_ID", F.inline("seen")).where("sale_days > 0")
    grouped = observed.select("Dealer_ID", "back", "bought", *_alike(F.col("last_day"), F.col("sale_days"), F.col("at")))
    past = grouped.where("back > 0").groupBy("pause", "habit").agg(F.sum(F.col("bought").cast("double")).alias("again"), F.count("*").alias("n"))
    overall = past.agg(F.coalesce(F.try_divide(F.sum("again"), F.sum("n")), F.lit(0.5)).alias("share"))
    # ``overall`` is one row, and ``past`` has one per step of both measures.
    chance = (F.coalesce("again", F.lit(0.0)) + PRIOR * F.col("share")) / (F.coalesce("n", F.lit(0)) + PRIOR)
    return (grouped.where("back = 0").join(past, ["pause", "habit"], "left").crossJoin(F.broadcast(overall))
            .select("Dealer_ID", chance.alias("probability"), "bought"))
