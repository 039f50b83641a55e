"""Reports read from the gold star: the fact joined to its dimensions.

These are the queries a BI tool runs on the warehouse: measures come from
the fact, labels from the dimensions through the surrogate keys. Each
dimension is first reduced to one label per key, so a key stored twice
cannot multiply fact rows; the joins are left joins, so a fact row with an
unknown key is kept under a null label.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starkiln.operators.members import key_lookup
from starkiln.plans.reference_sql import (
    LOAD_DIM_BRANCH_SQL, LOAD_DIM_DATE_SQL, LOAD_DIM_DEALER_SQL, LOAD_DIM_MODEL_SQL, LOAD_FACT_SALES_SQL,
)
from starkiln.plans.silver import BUILD_SILVER_SQL
from starkiln.schema import FACT_SALES


def _label(dim: DataFrame, key: str, label: str) -> DataFrame:
    return dim.where(F.col(key).isNotNull()).groupBy(key).agg(F.min(label).alias(label))


def branch_year_revenue(fact: DataFrame, dim_branch: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Revenue, units and fact rows per branch name and sale year, from the star.

    The year is read from a well-formed day identifier ('DT' and eight
    digits); other identifiers give a null year.
    """
    branch = _label(dim_branch, "dim_branch_key", "BranchName")
    date = _label(dim_date, "dim_date_key", "Date_ID").withColumn(
        "Year", F.when(F.col("Date_ID").rlike(r"\ADT[0-9]{8}\z"), F.substring("Date_ID", 3, 4).cast("int")))
    joined = (fact.join(branch, "dim_branch_key", "left")
              .join(date.select("dim_date_key", "Year"), "dim_date_key", "left"))
    return joined.groupBy("BranchName", "Year").agg(
        F.sum("Revenue").cast("bigint").alias("revenue"), F.sum("Units_Sold").cast("bigint").alias("units"),
        F.count(F.lit(1)).alias("fact_rows"))


# Reference SQL: the star report after a first fact load from all sales rows.
STAR_BRANCH_YEAR_REVENUE_SQL = f"""
WITH fact AS ({LOAD_FACT_SALES_SQL}),
     b AS (SELECT dim_branch_key, MIN(BranchName) AS BranchName FROM ({LOAD_DIM_BRANCH_SQL}) x
           WHERE dim_branch_key IS NOT NULL GROUP BY 1),
     d AS (SELECT dim_date_key, CASE WHEN regexp_full_match(MIN(Date_ID), 'DT[0-9]{{8}}')
                                     THEN CAST(substr(MIN(Date_ID), 3, 4) AS INTEGER) END AS Year
           FROM ({LOAD_DIM_DATE_SQL}) y WHERE dim_date_key IS NOT NULL GROUP BY 1)
SELECT b.BranchName, d.Year, CAST(SUM(f.Revenue) AS BIGINT) AS revenue,
       CAST(SUM(f.Units_Sold) AS BIGINT) AS units, COUNT(*) AS fact_rows
FROM fact f LEFT JOIN b ON f.dim_branch_key = b.dim_branch_key LEFT JOIN d ON f.dim_date_key = d.dim_date_key
GROUP BY b.BranchName, d.Year
"""


def one_big_table(silver: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Every silver row with its four dimension keys: one wide table for BI tools.

    Each key is the smallest stored key of the row's exact natural ID (null
    when the ID is null or unknown), as in the fact load; rows are never
    dropped or multiplied because each dimension is first reduced to one key
    per ID.
    """
    out = silver
    for d in FACT_SALES.dimensions:
        out = out.join(key_lookup(dims[d.name], d), d.natural_key, "left")
    return out.select(*silver.columns, *FACT_SALES.keys)


# Reference SQL: silver rows with the keys of the dimensions after a full load.
ONE_BIG_TABLE_SQL = f"""
WITH silver AS ({BUILD_SILVER_SQL}),
     b AS (SELECT Branch_ID, MIN(dim_branch_key) AS k FROM ({LOAD_DIM_BRANCH_SQL}) x GROUP BY 1),
     d AS (SELECT Dealer_ID, MIN(dim_dealer_key) AS k FROM ({LOAD_DIM_DEALER_SQL}) x GROUP BY 1),
     t AS (SELECT Date_ID, MIN(dim_date_key) AS k FROM ({LOAD_DIM_DATE_SQL}) x GROUP BY 1),
     m AS (SELECT Model_ID, MIN(dim_model_key) AS k FROM ({LOAD_DIM_MODEL_SQL}) x GROUP BY 1)
SELECT s.*, b.k AS dim_branch_key, d.k AS dim_dealer_key, t.k AS dim_date_key, m.k AS dim_model_key
FROM silver s
LEFT JOIN b ON s.Branch_ID = b.Branch_ID LEFT JOIN d ON s.Dealer_ID = d.Dealer_ID
LEFT JOIN t ON s.Date_ID = t.Date_ID LEFT JOIN m ON s.Model_ID = m.Model_ID
"""
