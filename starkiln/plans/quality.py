"""Data-quality checks on the operational sales table and the ingest cursor."""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starkiln.functions.columns import date_id_problem, strip_blanks
from starkiln.schema import SALES_COLUMNS

# Functions of this module run in Python workers; ship them by value so the
# workers need no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Reference SQL: nulls and distinct values per column.
COLUMN_NULL_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(COUNT(*) - COUNT({c}) AS BIGINT) AS null_count, "
    f"COUNT(DISTINCT {c}) AS distinct_count FROM car_sales"
    for c in SALES_COLUMNS
)


def column_null_profile(sales: DataFrame, columns=SALES_COLUMNS) -> DataFrame:
    """Null count and distinct non-null count for every column.

    Each row is unpivoted into (column, value-as-text) pairs, reduced to
    distinct pairs with a map-side partial aggregation, then counted per
    column: one scan and two small shuffles instead of one distinct
    expansion per column.
    """
    pairs = sales.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns
    ])))
    per_value = pairs.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    return per_value.groupBy("column_name").agg(
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("null_count"),
        F.count("value").alias("distinct_count"),
    )


# Reference SQL: day identifiers that break the cursor or disagree with their parts.
DATE_ID_QUALITY_SQL = """
WITH c AS (
  SELECT CASE WHEN Date_ID IS NULL THEN 'null'
              WHEN NOT regexp_full_match(Date_ID, 'DT[0-9]{8}')
                   OR try_strptime(substr(Date_ID, 3, 8), '%Y%m%d') IS NULL THEN 'malformed'
              WHEN Year = year(try_strptime(substr(Date_ID, 3, 8), '%Y%m%d'))
                   AND Month = month(try_strptime(substr(Date_ID, 3, 8), '%Y%m%d'))
                   AND Day = day(try_strptime(substr(Date_ID, 3, 8), '%Y%m%d')) THEN 'ok'
              ELSE 'mismatch' END AS problem
  FROM car_sales)
SELECT p.problem, COUNT(c.problem) AS row_count
FROM (VALUES ('null'), ('malformed'), ('mismatch'), ('ok')) p(problem)
LEFT JOIN c ON c.problem = p.problem
GROUP BY p.problem
"""

DATE_ID_CLASSES = ("null", "malformed", "mismatch", "ok")


def date_id_quality(sales: DataFrame) -> DataFrame:
    """Rows per day-identifier class: 'null', 'malformed', 'mismatch', 'ok' (all four listed)."""
    counts = sales.groupBy(date_id_problem().alias("problem")).agg(F.count(F.lit(1)).alias("row_count"))
    classes = sales.sparkSession.createDataFrame([(c,) for c in DATE_ID_CLASSES], "problem string")
    return classes.join(counts, "problem", "left").select(
        "problem", F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count")
    )


# Reference SQL: rows loaded more than once.
REPEATED_SALES_ROWS_SQL = (
    "SELECT " + ", ".join(SALES_COLUMNS) + ", COUNT(*) AS copies FROM car_sales GROUP BY ALL HAVING COUNT(*) >= 2"
)


def count_copies(sales: DataFrame, name: str = "copies") -> DataFrame:
    """Distinct sales rows (null equal to null) with their number of copies in column ``name``.

    Few rows repeat, so a count before the shuffle would only hold, and spill,
    nearly every row of an input split. Rows are dealt out first and each task
    counts its share.
    """
    return sales.select(*SALES_COLUMNS).repartition(*SALES_COLUMNS).groupBy(*SALES_COLUMNS).agg(F.count(F.lit(1)).alias(name))


def repeated_sales_rows(sales: DataFrame) -> DataFrame:
    """Distinct rows that occur more than once (null equal to null), with their copies."""
    return count_copies(sales).where(F.col("copies") >= 2)


FACT_IDS = ("Branch_ID", "Dealer_ID", "Model_ID", "Date_ID")

# Reference SQL: four-ID combinations carried by several sale lines.
FACT_KEY_COLLISIONS_SQL = """
SELECT Branch_ID, Dealer_ID, Model_ID, Date_ID, CAST(SUM(n) AS BIGINT) AS row_count,
       COUNT(*) AS distinct_rows, CAST(SUM(Revenue * n) AS BIGINT) AS revenue_sum
FROM (SELECT *, COUNT(*) AS n FROM car_sales GROUP BY ALL) d
GROUP BY Branch_ID, Dealer_ID, Model_ID, Date_ID
HAVING SUM(n) >= 2
"""


def fact_key_collisions(sales: DataFrame) -> DataFrame:
    """Four-ID combinations carried by two or more sale lines.

    Rows are first reduced to distinct full rows with their copies; the
    second aggregation then counts lines, distinct rows and revenue from
    those, so no distinct-count expansion is needed.
    """
    distinct_rows = count_copies(sales, "n")
    return (
        distinct_rows.groupBy(*FACT_IDS)
        .agg(F.sum("n").cast("bigint").alias("row_count"), F.count(F.lit(1)).alias("distinct_rows"),
             F.sum(F.col("Revenue") * F.col("n")).cast("bigint").alias("revenue_sum"))
        .where(F.col("row_count") >= 2)
    )


# Reference SQL: distinct branch ID and name pairs.
DISTINCT_MEMBERS_SQL = "SELECT DISTINCT Branch_ID, BranchName FROM car_sales"


def distinct_branch_members(sales: DataFrame) -> DataFrame:
    """Distinct (Branch_ID, BranchName) pairs exactly as they occur."""
    return sales.select("Branch_ID", "BranchName").distinct()


@F.pandas_udf(T.StringType())
def nfc(text: pd.Series) -> pd.Series:
    """Unicode NFC form of each text (Spark has no built-in normalization)."""
    return text.map(lambda s: None if s is None else unicodedata.normalize("NFC", s))


# Reference SQL: dealers under several names, before and after normalising.
DEALER_NAME_VARIANTS_SQL = """
SELECT Dealer_ID, COUNT(DISTINCT DealerName) AS names,
       COUNT(DISTINCT lower(trim(nfc_normalize(DealerName)))) AS normalized_names
FROM car_sales WHERE Dealer_ID IS NOT NULL
GROUP BY Dealer_ID HAVING COUNT(DISTINCT DealerName) >= 2
"""


def dealer_name_variants(sales: DataFrame) -> DataFrame:
    """Dealers with several exact names, and how many remain ignoring case, blanks and Unicode form.

    Normalisation runs on distinct (dealer, name) pairs only, in Arrow batches.
    """
    pairs = (
        sales.where(F.col("Dealer_ID").isNotNull() & F.col("DealerName").isNotNull())
        .select("Dealer_ID", "DealerName").distinct()
    )
    normalized = pairs.withColumn("_norm", F.lower(strip_blanks(nfc(F.col("DealerName")))))
    return (
        normalized.groupBy("Dealer_ID")
        .agg(F.count(F.lit(1)).alias("names"), F.countDistinct("_norm").alias("normalized_names"))
        .where(F.col("names") >= 2)
    )


# Reference SQL: names of renamed branches with their first and last day.
BRANCH_RENAME_HISTORY_SQL = """
SELECT Branch_ID, BranchName, MIN(Date_ID) AS first_date, MAX(Date_ID) AS last_date, COUNT(*) AS sale_lines
FROM car_sales
WHERE Branch_ID IN (SELECT Branch_ID FROM car_sales WHERE Branch_ID IS NOT NULL AND BranchName IS NOT NULL
                    GROUP BY Branch_ID HAVING COUNT(DISTINCT BranchName) >= 2)
  AND BranchName IS NOT NULL
GROUP BY Branch_ID, BranchName
"""


def branch_rename_history(sales: DataFrame) -> DataFrame:
    """Each name of a branch known under several names, with its first and last day and lines."""
    per_name = (
        sales.where(F.col("Branch_ID").isNotNull() & F.col("BranchName").isNotNull())
        .groupBy("Branch_ID", "BranchName")
        .agg(F.min("Date_ID").alias("first_date"), F.max("Date_ID").alias("last_date"),
             F.count(F.lit(1)).alias("sale_lines"))
    )
    names = F.count(F.lit(1)).over(Window.partitionBy("Branch_ID"))
    return per_name.withColumn("_names", names).where(F.col("_names") >= 2).drop("_names")
