"""A star whose facts keep the branch and dealer names valid on the day of sale."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starkiln.plans.jobs import load_name_history
from starkiln.schema import DIM_BRANCH, DIM_DEALER, FACT_SALES, DimensionSpec
from starkiln.sources.tables import Warehouse

VERSIONED = (DIM_BRANCH, DIM_DEALER)

# Reference SQL: sales per ID combination with the names of their day.
STAR_WITH_HISTORY_SQL = """
WITH dated AS (SELECT * FROM car_sales WHERE Date_ID IS NOT NULL),
named AS (
  SELECT 'branch' AS kind, Branch_ID AS id, Date_ID AS day, MAX(BranchName) AS name FROM dated GROUP BY ALL
  UNION ALL
  SELECT 'dealer', Dealer_ID, Date_ID, MAX(DealerName) FROM dated GROUP BY ALL),
valid AS (
  SELECT kind, id, day, COALESCE(
    LAST_VALUE(name IGNORE NULLS) OVER (PARTITION BY kind, id ORDER BY day ROWS UNBOUNDED PRECEDING),
    FIRST_VALUE(name IGNORE NULLS) OVER (PARTITION BY kind, id ORDER BY day ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS name
  FROM named WHERE id IS NOT NULL),
sold AS (
  SELECT Branch_ID, Dealer_ID, Model_ID, Date_ID, CAST(SUM(Revenue) AS BIGINT) AS Revenue, CAST(SUM(Units_Sold) AS BIGINT) AS Units_Sold
  FROM dated GROUP BY ALL)
SELECT s.Branch_ID, s.Dealer_ID, s.Model_ID, s.Date_ID, b.name AS BranchName, d.name AS DealerName, s.Revenue, s.Units_Sold
FROM sold s
LEFT JOIN valid b ON b.kind = 'branch' AND b.id = s.Branch_ID AND b.day = s.Date_ID
LEFT JOIN valid d ON d.kind = 'dealer' AND d.id = s.Dealer_ID AND d.day = s.Date_ID
"""


def with_version_key(rows: DataFrame, versions: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Replace the natural ID by the key of the version valid on the row's day."""
    valid = versions.select(F.col(spec.natural_key).alias("member"), "valid_from", "valid_to", spec.surrogate_key)
    on_day = (F.col("valid_from") <= F.col("Date_ID")) & (F.col("valid_to").isNull() | (F.col("Date_ID") < F.col("valid_to")))
    joined = rows.join(valid, (F.col(spec.natural_key) == F.col("member")) & on_day, "left")
    return joined.drop("member", "valid_from", "valid_to", spec.natural_key)


def load_star_with_history(wh: Warehouse, sales: DataFrame) -> DataFrame:
    """Write branch and dealer versions and a fact that refers to them, and read the fact through its keys.

    Sales without a day take no part. They are summed per ID combination before
    the joins, which leaves each fact row one version of its branch and dealer.
    """
    dated = sales.where(F.col("Date_ID").isNotNull())
    fact = dated.groupBy(*FACT_SALES.natural_keys).agg(*[F.sum(m).cast("bigint").alias(m) for m in FACT_SALES.measures])
    versions = {spec: load_name_history(wh, dated, spec) for spec in VERSIONED}
    for spec in VERSIONED:
        fact = with_version_key(fact, versions[spec], spec)
    shown = wh.write("fact_sales_dated", fact)
    for spec in VERSIONED:
        shown = shown.join(versions[spec].select(spec.surrogate_key, spec.natural_key, *spec.attributes), spec.surrogate_key, "left")
    return shown.select("Branch_ID", "Dealer_ID", "Model_ID", "Date_ID", "BranchName", "DealerName", *FACT_SALES.measures)
