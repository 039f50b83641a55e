"""Silver: every bronze row with the model category and revenue per unit.

No row is filtered or deduplicated; the two derived columns are one
projection over the scan, so the whole build is a single map-only stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starkiln.functions.columns import model_category, revenue_per_unit
from starkiln.schema import SALES_COLUMNS
from starkiln.session import unsorted_partitions
from starkiln.sources.files import overwrite_parquet

# Reference SQL: the silver rows over a sales table.
BUILD_SILVER_SQL = """
SELECT Branch_ID, Dealer_ID, Model_ID, Revenue, Units_Sold, Date_ID, Day, Month, Year,
       BranchName, DealerName,
       CASE WHEN Model_ID IS NULL THEN NULL
            WHEN strpos(Model_ID, '-') = 0 THEN Model_ID
            ELSE substr(Model_ID, 1, strpos(Model_ID, '-') - 1) END AS model_category,
       CAST(Revenue AS DOUBLE) / NULLIF(Units_Sold, 0) AS RevenuePerUnit
FROM car_sales
"""

# Reference SQL: the yearly branch-name report.
BRANCH_YEAR_REPORT_SQL = """
SELECT Year, BranchName,
       SUM(CAST(Revenue AS DOUBLE) / NULLIF(Units_Sold, 0)) AS Total_Unit,
       CAST(COUNT(*) AS BIGINT) AS Contagem
FROM car_sales
GROUP BY Year, BranchName
ORDER BY Year ASC NULLS FIRST, Total_Unit DESC NULLS LAST, BranchName ASC NULLS FIRST
"""


def enrich(sales: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The eleven sales columns plus ``model_category`` and ``RevenuePerUnit``.

    Columns named in ``keep`` are carried along after the derived ones.
    """
    derived = sales.select(*SALES_COLUMNS, *keep).withColumns({
        "model_category": model_category("Model_ID"),
        "RevenuePerUnit": revenue_per_unit("Revenue", "Units_Sold"),
    })
    return derived.select(*SALES_COLUMNS, "model_category", "RevenuePerUnit", *keep)


def build_silver(bronze: DataFrame, silver_path: str | None = None, batch_column: str | None = None,
                 only_batches: list[str] | None = None) -> DataFrame:
    """Silver rows from bronze rows; when ``silver_path`` is given, store them there.

    Without ``batch_column`` the whole folder is overwritten. With it, silver
    is partitioned like bronze: ``only_batches`` rewrites just those batch
    partitions (the bronze read is pruned to them), and otherwise every
    partition is replaced. Returns the stored rows, read back, without the
    batch column.
    """
    if only_batches is not None:
        bronze = bronze.where(F.col(batch_column).isin(list(only_batches)))
    silver = enrich(bronze)
    if silver_path is None:
        return silver
    if batch_column is not None:
        silver = enrich(bronze, keep=(batch_column,))
    if batch_column is None:
        overwrite_parquet(silver, silver_path)
        return silver.sparkSession.read.parquet(silver_path)
    mode = "dynamic" if only_batches is not None else "static"
    with unsorted_partitions(silver.sparkSession):
        (silver
         .write.mode("overwrite").option("partitionOverwriteMode", mode).option("compression", "snappy")
         .partitionBy(batch_column).parquet(silver_path))
    stored = silver.sparkSession.read.schema(silver.schema).option("basePath", silver_path).parquet(silver_path)
    if only_batches is not None:
        stored = stored.where(F.col(batch_column).isin(list(only_batches)))
    return stored.drop(batch_column)


def branch_year_report(silver: DataFrame) -> DataFrame:
    """Per year and branch name: summed revenue per unit and the number of sale lines.

    Names group exactly (case and trailing blanks matter). Sorted by year,
    then total descending, then name. ``Total_Unit`` sums per-unit prices,
    not units, as the report has always done.
    """
    if "RevenuePerUnit" not in silver.columns:
        silver = enrich(silver)
    return (
        silver.groupBy("Year", "BranchName")
        .agg(F.sum("RevenuePerUnit").alias("Total_Unit"), F.count(F.lit(1)).alias("Contagem"))
        .orderBy(F.col("Year").asc_nulls_first(), F.col("Total_Unit").desc_nulls_last(),
                 F.col("BranchName").asc_nulls_first())
    )


# How far each branch sold above or below the yearly average price of the models it sold.
# {files} stands for the silver table.
PRICE_VARIANCE_SQL = """
WITH sold AS (
       SELECT Year, Branch_ID, Model_ID, SUM(Revenue) AS revenue, SUM(Units_Sold) AS units
       FROM {files} WHERE RevenuePerUnit IS NOT NULL GROUP BY Year, Branch_ID, Model_ID),
     prices AS (
       SELECT Year, Model_ID, CAST(SUM(revenue) AS DOUBLE) / NULLIF(SUM(units), 0) AS price
       FROM sold GROUP BY Year, Model_ID)
SELECT s.Year, s.Branch_ID, CAST(SUM(s.revenue) AS BIGINT) AS revenue, CAST(SUM(s.units) AS BIGINT) AS units,
       SUM(s.units * p.price) AS expected_revenue
FROM sold s JOIN prices p ON s.Year IS NOT DISTINCT FROM p.Year AND s.Model_ID IS NOT DISTINCT FROM p.Model_ID
GROUP BY s.Year, s.Branch_ID"""
