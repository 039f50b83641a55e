"""Active dealers of any period, estimated from stored daily summaries.

``dealer_activity`` keeps one HyperLogLog sketch of dealer IDs per branch and
day. Sketches merge without loss, so a period is answered by merging its days,
and adding sales twice changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starkiln.sources.tables import Warehouse

TABLE = "dealer_activity"
DAY = ("Branch_ID", "Year", "Month", "Day")
#: Registers of a full sketch as a power of two: 2 ** 16 give a standard error of 0.4 %. Small sets are stored as lists.
REGISTERS = 16


def _merged(summaries: DataFrame) -> DataFrame:
    return summaries.groupBy(*DAY).agg(F.hll_union_agg("dealers").alias("dealers"))


def add_sales(wh: Warehouse, sales: DataFrame) -> DataFrame:
    """Merge new sales into the stored summaries; only years they fall in are rewritten. Returns the table."""
    new = (sales.where("Branch_ID IS NOT NULL AND Year IS NOT NULL AND Month IS NOT NULL").groupBy(*DAY)
           .agg(F.hll_sketch_agg("Dealer_ID", REGISTERS).alias("dealers")))
    return wh.merge_partitions(TABLE, new, "sales_year", F.col("Year"), lambda stored, rows: _merged(stored.unionByName(rows)))


def rolling_active_dealers(summaries: DataFrame, months: int = 12) -> DataFrame:
    """Dealers active in each branch during each month with sales and the ``months - 1`` before it, read from summaries alone."""
    number = F.col("Year") * 12 + F.col("Month")
    monthly = summaries.groupBy("Branch_ID", number.alias("number")).agg(F.hll_union_agg("dealers").alias("dealers"))
    # A month's summary counts for itself and the months after it that have sales.
    reached = monthly.select("Branch_ID", F.explode(F.sequence("number", F.col("number") + months - 1)).alias("number"), "dealers")
    asked = summaries.select("Branch_ID", "Year", "Month", number.alias("number")).distinct()
    return reached.join(asked, ["Branch_ID", "number"]).groupBy("Branch_ID", "Year", "Month").agg(
        F.hll_sketch_estimate(F.hll_union_agg("dealers")).alias("dealers_approx"))
