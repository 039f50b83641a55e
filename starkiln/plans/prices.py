"""Prices of models over time: each sale beside the last price its model sold for before."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starkiln.operators.asof import last_before

# Reference SQL: each sale with the last price of its model from an earlier day.
SALES_WITH_LAST_PRICE_SQL = """
WITH prices AS (
  SELECT Model_ID, Date_ID, SUM(Revenue) / CAST(SUM(Units_Sold) AS DOUBLE) AS price FROM car_sales
  WHERE Revenue > 0 AND Units_Sold > 0 AND Model_ID IS NOT NULL AND Date_ID IS NOT NULL GROUP BY ALL)
SELECT s.Branch_ID, s.Dealer_ID, s.Model_ID, s.Date_ID, s.Revenue, s.Units_Sold, p.Date_ID AS last_date, p.price AS last_price
FROM car_sales s ASOF LEFT JOIN prices p ON s.Model_ID = p.Model_ID AND s.Date_ID > p.Date_ID
"""


def daily_prices(sales: DataFrame) -> DataFrame:
    """Revenue per unit of each model and day, over the sales that have both."""
    sold = sales.where("Revenue > 0 AND Units_Sold > 0 AND Model_ID IS NOT NULL AND Date_ID IS NOT NULL")
    return sold.groupBy("Model_ID", "Date_ID").agg((F.sum("Revenue") / F.sum("Units_Sold")).alias("price"))


def sales_with_last_price(sales: DataFrame) -> DataFrame:
    """Every sale with the last day before its own on which its model had a price, and that price."""
    rows = sales.select("Branch_ID", "Dealer_ID", "Model_ID", "Date_ID", "Revenue", "Units_Sold")
    return last_before(rows, daily_prices(sales), "Model_ID", "Date_ID", {"Date_ID": "last_date", "price": "last_price"})
