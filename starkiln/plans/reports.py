"""Grouped sales reports over the operational sales table.

Sums skip nulls and are null when every value is null; repeated rows count
every time. All of them are partial-then-final hash aggregations, so a hot
branch or dealer is collapsed map-side before the shuffle; windows run only
over already-aggregated rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starkiln.functions.columns import model_category, revenue_per_unit


def _bigint_sum(c: str) -> F.Column:
    return F.sum(c).cast("bigint")


# Reference SQL: monthly revenue, units and lines per branch.
MONTHLY_BRANCH_REVENUE_SQL = """
SELECT Branch_ID, Year, Month, CAST(SUM(Revenue) AS BIGINT) AS revenue,
       CAST(SUM(Units_Sold) AS BIGINT) AS units, COUNT(*) AS sale_lines
FROM car_sales WHERE Year IS NOT NULL AND Month IS NOT NULL
GROUP BY Branch_ID, Year, Month
"""


def monthly_branch_revenue(sales: DataFrame) -> DataFrame:
    """Revenue, units and sale lines per branch and calendar month."""
    return (
        sales.where(F.col("Year").isNotNull() & F.col("Month").isNotNull())
        .groupBy("Branch_ID", "Year", "Month")
        .agg(_bigint_sum("Revenue").alias("revenue"), _bigint_sum("Units_Sold").alias("units"),
             F.count(F.lit(1)).alias("sale_lines"))
    )


# Reference SQL: yearly totals per model category.
CATEGORY_YEAR_SALES_SQL = """
SELECT CASE WHEN strpos(Model_ID, '-') = 0 THEN Model_ID
            ELSE substr(Model_ID, 1, strpos(Model_ID, '-') - 1) END AS model_category,
       Year, CAST(SUM(Units_Sold) AS BIGINT) AS units, CAST(SUM(Revenue) AS BIGINT) AS revenue,
       COUNT(DISTINCT Model_ID) AS models, COUNT(*) AS sale_lines
FROM car_sales GROUP BY 1, Year
"""


def category_year_sales(sales: DataFrame) -> DataFrame:
    """Units, revenue, distinct models and sale lines per model category and year.

    Distinct models are counted from a first aggregation to (category, year,
    model), so the count needs no row expansion.
    """
    per_model = (
        sales.withColumn("model_category", model_category("Model_ID"))
        .groupBy("model_category", "Year", "Model_ID")
        .agg(F.sum("Units_Sold").alias("u"), F.sum("Revenue").alias("r"), F.count(F.lit(1)).alias("n"))
    )
    return per_model.groupBy("model_category", "Year").agg(
        _bigint_sum("u").alias("units"), _bigint_sum("r").alias("revenue"),
        F.count("Model_ID").alias("models"), F.sum("n").cast("bigint").alias("sale_lines"),
    )


# Reference SQL: the ten highest-revenue dealers per branch.
TOP_DEALERS_PER_BRANCH_SQL = """
SELECT Branch_ID, CAST(rnk AS INTEGER) AS rank, Dealer_ID, revenue FROM (
  SELECT Branch_ID, Dealer_ID, revenue,
         row_number() OVER (PARTITION BY Branch_ID ORDER BY revenue DESC, Dealer_ID ASC) AS rnk
  FROM (SELECT Branch_ID, Dealer_ID, CAST(SUM(Revenue) AS BIGINT) AS revenue FROM car_sales
        WHERE Branch_ID IS NOT NULL AND Dealer_ID IS NOT NULL GROUP BY 1, 2) g
  WHERE revenue IS NOT NULL) r
WHERE rnk <= 10
"""


def top_dealers_per_branch(sales: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` dealers with the highest revenue at each branch, ties by Dealer_ID.

    The rank filter becomes a window group limit: each map task keeps only
    its top ``k`` per branch before the shuffle, so a hot branch sends ``k``
    rows per task instead of all its dealers.
    """
    pairs = (
        sales.where(F.col("Branch_ID").isNotNull() & F.col("Dealer_ID").isNotNull())
        .groupBy("Branch_ID", "Dealer_ID")
        .agg(_bigint_sum("Revenue").alias("revenue"))
        .where(F.col("revenue").isNotNull())
    )
    w = Window.partitionBy("Branch_ID").orderBy(F.col("revenue").desc(), F.col("Dealer_ID").asc())
    return (
        pairs.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("Branch_ID", F.col("rank").cast("int").alias("rank"), "Dealer_ID", "revenue")
    )


# Reference SQL: dealers by month of first purchase.
NEW_DEALERS_BY_MONTH_SQL = """
SELECT fy AS Year, fm AS Month, COUNT(*) AS new_dealers FROM (
  SELECT Dealer_ID, arg_min(Year, Year * 100 + Month) AS fy, arg_min(Month, Year * 100 + Month) AS fm
  FROM car_sales WHERE Dealer_ID IS NOT NULL AND Year IS NOT NULL AND Month IS NOT NULL
  GROUP BY Dealer_ID) d
GROUP BY fy, fm
"""


def new_dealers_by_month(sales: DataFrame) -> DataFrame:
    """How many dealers made their first purchase in each month."""
    first = (
        sales.where(F.col("Dealer_ID").isNotNull() & F.col("Year").isNotNull() & F.col("Month").isNotNull())
        .groupBy("Dealer_ID")
        .agg(F.min(F.struct("Year", "Month")).alias("first"))
    )
    return first.groupBy(F.col("first.Year").alias("Year"), F.col("first.Month").alias("Month")).agg(
        F.count(F.lit(1)).alias("new_dealers")
    )


# Reference SQL: branch revenue and share of the year.
BRANCH_REVENUE_SHARE_SQL = """
SELECT Year, Branch_ID, revenue,
       CASE WHEN revenue IS NULL OR total IS NULL OR total = 0 THEN NULL
            ELSE CAST(revenue AS DOUBLE) / total END AS share
FROM (SELECT Year, Branch_ID, CAST(SUM(Revenue) AS BIGINT) AS revenue,
             SUM(SUM(Revenue)) OVER (PARTITION BY Year) AS total
      FROM car_sales WHERE Year IS NOT NULL GROUP BY Year, Branch_ID) g
"""


def branch_revenue_share(sales: DataFrame) -> DataFrame:
    """Each branch's revenue per year and its share of that year's total."""
    per_branch = (
        sales.where(F.col("Year").isNotNull())
        .groupBy("Year", "Branch_ID")
        .agg(_bigint_sum("Revenue").alias("revenue"))
    )
    total = F.sum("revenue").over(Window.partitionBy("Year"))
    return per_branch.withColumn(
        "share", F.try_divide(F.col("revenue").cast("double"), total.cast("double"))
    )


# Reference SQL: monthly revenue with the branch's running total.
BRANCH_RUNNING_REVENUE_SQL = """
SELECT Branch_ID, Year, Month, revenue,
       CAST(SUM(revenue) OVER (PARTITION BY Branch_ID ORDER BY Year, Month
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS running_revenue
FROM (SELECT Branch_ID, Year, Month, CAST(SUM(Revenue) AS BIGINT) AS revenue
      FROM car_sales WHERE Year IS NOT NULL AND Month IS NOT NULL GROUP BY 1, 2, 3) g
"""


def branch_running_revenue(sales: DataFrame) -> DataFrame:
    """Monthly revenue per branch and its running total since the branch's first month.

    The window runs over one row per branch-month, never over sale lines.
    """
    monthly = (
        sales.where(F.col("Year").isNotNull() & F.col("Month").isNotNull())
        .groupBy("Branch_ID", "Year", "Month")
        .agg(_bigint_sum("Revenue").alias("revenue"))
    )
    w = (Window.partitionBy("Branch_ID").orderBy("Year", "Month")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return monthly.withColumn("running_revenue", F.sum("revenue").over(w).cast("bigint"))


# Reference SQL: yearly revenue per branch against the year before.
REVENUE_YOY_BY_BRANCH_SQL = """
SELECT c.Branch_ID, c.Year, c.revenue, p.revenue AS prev_revenue,
       CASE WHEN c.revenue IS NULL OR p.revenue IS NULL OR p.revenue = 0 THEN NULL
            ELSE CAST(c.revenue - p.revenue AS DOUBLE) / p.revenue END AS growth
FROM (SELECT Branch_ID, Year, CAST(SUM(Revenue) AS BIGINT) AS revenue FROM car_sales
      WHERE Branch_ID IS NOT NULL AND Year IS NOT NULL GROUP BY 1, 2) c
LEFT JOIN (SELECT Branch_ID, Year, CAST(SUM(Revenue) AS BIGINT) AS revenue FROM car_sales
      WHERE Branch_ID IS NOT NULL AND Year IS NOT NULL GROUP BY 1, 2) p
  ON c.Branch_ID = p.Branch_ID AND p.Year = c.Year - 1
"""


def revenue_yoy_by_branch(sales: DataFrame) -> DataFrame:
    """Yearly revenue per branch, the previous calendar year's revenue and the growth rate.

    The previous year is a range frame of exactly ``Year - 1`` over the
    branch's yearly rows, so a gap year gives null rather than an older year.
    """
    yearly = (
        sales.where(F.col("Branch_ID").isNotNull() & F.col("Year").isNotNull())
        .groupBy("Branch_ID", "Year")
        .agg(_bigint_sum("Revenue").alias("revenue"))
    )
    w = Window.partitionBy("Branch_ID").orderBy("Year").rangeBetween(-1, -1)
    prev = F.sum("revenue").over(w).cast("bigint")
    return yearly.withColumn("prev_revenue", prev).withColumn(
        "growth",
        F.try_divide((F.col("revenue") - F.col("prev_revenue")).cast("double"),
                     F.col("prev_revenue").cast("double")),
    )


# Reference SQL: one wide row per dealer.
DEALER_SUMMARY_SQL = """
SELECT Dealer_ID, MIN(Date_ID) AS first_date, MAX(Date_ID) AS last_date, COUNT(*) AS sale_lines,
       CAST(SUM(Units_Sold) AS BIGINT) AS units, CAST(SUM(Revenue) AS BIGINT) AS revenue,
       COUNT(DISTINCT Branch_ID) AS branches
FROM car_sales WHERE Dealer_ID IS NOT NULL GROUP BY Dealer_ID
"""


def dealer_summary(sales: DataFrame) -> DataFrame:
    """Per dealer: first and last sale day, sale lines, units, revenue and branches.

    Distinct branches come from a first aggregation to (dealer, branch).
    """
    per_branch = (
        sales.where(F.col("Dealer_ID").isNotNull())
        .groupBy("Dealer_ID", "Branch_ID")
        .agg(F.min("Date_ID").alias("f"), F.max("Date_ID").alias("l"), F.count(F.lit(1)).alias("n"),
             F.sum("Units_Sold").alias("u"), F.sum("Revenue").alias("r"))
    )
    return per_branch.groupBy("Dealer_ID").agg(
        F.min("f").alias("first_date"), F.max("l").alias("last_date"),
        F.sum("n").cast("bigint").alias("sale_lines"), _bigint_sum("u").alias("units"),
        _bigint_sum("r").alias("revenue"), F.count("Branch_ID").alias("branches"),
    )


# Reference SQL: revenue rolled up from branch-month to the grand total.
REVENUE_ROLLUP_SQL = """
SELECT CAST(3 - (CASE WHEN GROUPING(Year) = 1 THEN 1 ELSE 0 END + CASE WHEN GROUPING(Month) = 1 THEN 1 ELSE 0 END
               + CASE WHEN GROUPING(Branch_ID) = 1 THEN 1 ELSE 0 END) AS INTEGER) AS level,
       Year, Month, Branch_ID, CAST(SUM(Revenue) AS BIGINT) AS revenue, COUNT(*) AS sale_lines
FROM car_sales WHERE Year IS NOT NULL AND Month IS NOT NULL AND Branch_ID IS NOT NULL
GROUP BY ROLLUP (Year, Month, Branch_ID)
"""


def revenue_rollup(sales: DataFrame) -> DataFrame:
    """Revenue and sale lines at branch-month (level 3), month (2), year (1) and overall (0)."""
    rolled = (
        sales.where(F.col("Year").isNotNull() & F.col("Month").isNotNull() & F.col("Branch_ID").isNotNull())
        .rollup("Year", "Month", "Branch_ID")
        .agg(_bigint_sum("Revenue").alias("revenue"), F.count(F.lit(1)).alias("sale_lines"),
             F.grouping_id("Year", "Month", "Branch_ID").alias("_gid"))
    )
    return rolled.select(
        (F.lit(3) - F.bit_count("_gid")).cast("int").alias("level"),
        "Year", "Month", "Branch_ID", "revenue", "sale_lines",
    )


# Reference SQL: units per branch and year, one column per month.
MONTHLY_UNITS_PIVOT_SQL = "SELECT Branch_ID, Year, " + ", ".join(
    f"CAST(SUM(CASE WHEN Month = {m} THEN Units_Sold END) AS BIGINT) AS m{m:02d}" for m in range(1, 13)
) + " FROM car_sales WHERE Year IS NOT NULL GROUP BY Branch_ID, Year"


def monthly_units_pivot(sales: DataFrame) -> DataFrame:
    """Units per branch and year with one column per calendar month (m01 to m12)."""
    months = [
        _bigint_sum(F.when(F.col("Month") == m, F.col("Units_Sold"))).alias(f"m{m:02d}") for m in range(1, 13)
    ]
    return sales.where(F.col("Year").isNotNull()).groupBy("Branch_ID", "Year").agg(*months)


# Reference SQL: the five latest sale lines in a fixed order.
PREVIEW_LATEST_SALES_SQL = """
SELECT Branch_ID, Dealer_ID, Model_ID, Revenue, Units_Sold, Date_ID, Day, Month, Year, BranchName, DealerName
FROM car_sales WHERE Date_ID IS NOT NULL
ORDER BY Date_ID DESC, Branch_ID ASC NULLS FIRST, Dealer_ID ASC NULLS FIRST, Model_ID ASC NULLS FIRST,
         Revenue ASC NULLS FIRST, Units_Sold ASC NULLS FIRST, Day ASC NULLS FIRST, Month ASC NULLS FIRST,
         Year ASC NULLS FIRST, BranchName ASC NULLS FIRST, DealerName ASC NULLS FIRST
LIMIT 5
"""


def preview_latest_sales(sales: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` most recent sale lines in a repeatable order (a top-k, not a full sort)."""
    tie = ["Branch_ID", "Dealer_ID", "Model_ID", "Revenue", "Units_Sold", "Day", "Month", "Year",
           "BranchName", "DealerName"]
    order = [F.col("Date_ID").desc()] + [F.col(c).asc_nulls_first() for c in tie]
    return (
        sales.where(F.col("Date_ID").isNotNull()).orderBy(*order).limit(n)
        .select("Branch_ID", "Dealer_ID", "Model_ID", "Revenue", "Units_Sold", "Date_ID", "Day", "Month",
                "Year", "BranchName", "DealerName")
    )


# Reference SQL: spread of revenue per unit per model.
REVENUE_PER_UNIT_BY_MODEL_SQL = """
SELECT Model_ID, COUNT(rpu) AS priced_lines, MIN(rpu) AS min_rpu, MAX(rpu) AS max_rpu, AVG(rpu) AS avg_rpu
FROM (SELECT Model_ID, CAST(Revenue AS DOUBLE) / NULLIF(Units_Sold, 0) AS rpu FROM car_sales
      WHERE Model_ID IS NOT NULL) s
GROUP BY Model_ID
"""


def revenue_per_unit_by_model(sales: DataFrame) -> DataFrame:
    """Lines with a price, and the minimum, maximum and mean revenue per unit, per model."""
    rpu = revenue_per_unit("Revenue", "Units_Sold")
    return (
        sales.where(F.col("Model_ID").isNotNull())
        .withColumn("_rpu", rpu)
        .groupBy("Model_ID")
        .agg(F.count("_rpu").alias("priced_lines"), F.min("_rpu").alias("min_rpu"),
             F.max("_rpu").alias("max_rpu"), F.avg("_rpu").alias("avg_rpu"))
    )


# Reference SQL: dealers of each first-purchase-year cohort still buying in later years.
DEALER_COHORT_RETENTION_SQL = """
WITH dy AS (SELECT DISTINCT Dealer_ID, Year FROM car_sales WHERE Dealer_ID IS NOT NULL AND Year IS NOT NULL),
     c AS (SELECT Dealer_ID, MIN(Year) AS cohort_year FROM dy GROUP BY Dealer_ID),
     sizes AS (SELECT cohort_year, COUNT(*) AS cohort_size FROM c GROUP BY cohort_year)
SELECT c.cohort_year, dy.Year, COUNT(*) AS active_dealers, s.cohort_size,
       CAST(COUNT(*) AS DOUBLE) / s.cohort_size AS retention
FROM dy JOIN c ON dy.Dealer_ID = c.Dealer_ID JOIN sizes s ON s.cohort_year = c.cohort_year
GROUP BY c.cohort_year, dy.Year, s.cohort_size
"""


def dealer_cohort_retention(sales: DataFrame) -> DataFrame:
    """Per first-purchase year (cohort) and calendar year: active dealers and the share of the cohort.

    Sales are reduced to distinct (dealer, year) pairs first, so the window
    that finds each dealer's first year sees at most one row per year.
    """
    pairs = (sales.where(F.col("Dealer_ID").isNotNull() & F.col("Year").isNotNull())
             .select("Dealer_ID", "Year").distinct())
    cohorts = pairs.withColumn("cohort_year", F.min("Year").over(Window.partitionBy("Dealer_ID")))
    active = cohorts.groupBy("cohort_year", "Year").agg(F.count(F.lit(1)).alias("active_dealers"))
    sizes = (cohorts.where(F.col("Year") == F.col("cohort_year"))
             .groupBy("cohort_year").agg(F.count(F.lit(1)).alias("cohort_size")))
    return active.join(sizes, "cohort_year").select(
        "cohort_year", "Year", "active_dealers", "cohort_size",
        (F.col("active_dealers") / F.col("cohort_size")).alias("retention"))
