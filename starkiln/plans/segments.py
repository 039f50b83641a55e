"""Dealer segments for sales campaigns: recency, frequency and monetary scores."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starkiln.operators.keys import assign_dense_keys

SCORES = {"recency_score": "last_date", "frequency_score": "sale_days", "monetary_score": "revenue"}

# Reference SQL: dealers with their three scores from 1 to 5.
DEALER_RFM_SEGMENTS_SQL = """
WITH dealers AS (
  SELECT Dealer_ID, MAX(Date_ID) AS last_date, COUNT(DISTINCT Date_ID) AS sale_days, CAST(SUM(Revenue) AS BIGINT) AS revenue
  FROM car_sales WHERE Dealer_ID IS NOT NULL GROUP BY Dealer_ID)
SELECT *,
       CAST(1 + 5 * (RANK() OVER (ORDER BY last_date NULLS FIRST) - 1) // COUNT(*) OVER () AS INTEGER) AS recency_score,
       CAST(1 + 5 * (RANK() OVER (ORDER BY sale_days NULLS FIRST) - 1) // COUNT(*) OVER () AS INTEGER) AS frequency_score,
       CAST(1 + 5 * (RANK() OVER (ORDER BY revenue NULLS FIRST) - 1) // COUNT(*) OVER () AS INTEGER) AS monetary_score
FROM dealers
"""


def _score(dealers: DataFrame, value: str, total: int, levels: int = 5) -> Column:
    """Score from 1 to ``levels`` by the share of dealers with a lower ``value`` (null is the lowest).

    A value has at least m lower ones when it exceeds the m-th smallest, so the
    score is one plus the number of such limits below it. The limits are read off
    positions numbered in parallel; no task sorts all dealers.
    """
    placed = assign_dense_keys(dealers.select(F.struct(value, "Dealer_ID").alias("place")), "place", "position", 1, materialize=False)
    limits_at = [-(-level * total // levels) for level in range(1, levels)]
    at = placed.where(F.col("position").isin(limits_at)).select("position", f"place.{value}")
    limits = dict(map(tuple, at.collect()))
    score = F.lit(1)
    for position in limits_at:
        limit = limits.get(position)
        above = F.col(value).isNotNull() if limit is None else F.coalesce(F.col(value) > F.lit(limit), F.lit(False))
        score = score + above.cast("int")
    return score


def dealer_rfm_segments(sales: DataFrame) -> DataFrame:
    """One row per dealer: last sale day, number of sale days, revenue, and a score from 1 to 5 for each.

    Dealers with equal values get equal scores. Sales are summed per dealer and
    day first, so a dealer with many sales is reduced before it is grouped.
    """
    days = sales.where(F.col("Dealer_ID").isNotNull()).groupBy("Dealer_ID", "Date_ID").agg(F.sum("Revenue").alias("revenue"))
    dealers = days.groupBy("Dealer_ID").agg(
        F.max("Date_ID").alias("last_date"), F.count("Date_ID").alias("sale_days"), F.sum("revenue").cast("bigint").alias("revenue")).checkpoint()
    total = dealers.count()
    return dealers.select("*", *[_score(dealers, value, total).alias(name) for name, value in SCORES.items()])
