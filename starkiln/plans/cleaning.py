"""Cleaned silver: usable day identifiers, tidy names, no reloaded duplicates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starkiln.plans.quality import count_copies, nfc
from starkiln.plans.silver import enrich
from starkiln.schema import SALES_COLUMNS
from starkiln.sources.tables import Warehouse

# Reference SQL: distinct cleaned sales rows with their number of copies.
CLEAN_SILVER_SQL = """
WITH parts AS (
  SELECT *, CASE WHEN regexp_full_match(Date_ID, 'DT[0-9]{8}') THEN try_strptime(substr(Date_ID, 3), '%Y%m%d') END AS given,
         CASE WHEN Year BETWEEN 1 AND 9999 AND Month BETWEEN 1 AND 12 AND Day BETWEEN 1 AND 31
              THEN lpad(CAST(Year AS VARCHAR), 4, '0') || lpad(CAST(Month AS VARCHAR), 2, '0') || lpad(CAST(Day AS VARCHAR), 2, '0') END AS digits
  FROM car_sales),
dated AS (
  SELECT * REPLACE (CASE WHEN year(given) >= 1 THEN Date_ID
                         WHEN try_strptime(digits, '%Y%m%d') IS NOT NULL THEN 'DT' || digits END AS Date_ID)
  FROM parts),
cleaned AS (
  SELECT Branch_ID, Dealer_ID, Model_ID, Revenue, Units_Sold, Date_ID, Day, Month, Year,
         nfc_normalize(trim(BranchName, ' ')) AS BranchName, nfc_normalize(trim(DealerName, ' ')) AS DealerName
  FROM dated WHERE Date_ID IS NOT NULL)
SELECT *, CASE WHEN strpos(Model_ID, '-') = 0 THEN Model_ID ELSE substr(Model_ID, 1, strpos(Model_ID, '-') - 1) END AS model_category,
       CAST(Revenue AS DOUBLE) / NULLIF(Units_Sold, 0) AS RevenuePerUnit, COUNT(*) AS copies
FROM cleaned GROUP BY ALL
"""


def _is_day(digits: Column) -> Column:
    """Whether eight digits name a real calendar day of the years 1 to 9999."""
    return F.coalesce(F.year(F.try_to_date(digits, "yyyyMMdd")) >= 1, F.lit(False))


def usable_date_id() -> Column:
    """``Date_ID`` if it names a real day, else one built from the day parts, else null."""
    given = F.coalesce(F.col("Date_ID").rlike(r"\ADT[0-9]{8}\z"), F.lit(False))
    in_range = F.col("Year").between(1, 9999) & F.col("Month").between(1, 12) & F.col("Day").between(1, 31)
    digits = F.when(in_range, F.format_string("%04d%02d%02d", "Year", "Month", "Day"))
    return F.when(given & _is_day(F.substring("Date_ID", 3, 8)), F.col("Date_ID")).when(_is_day(digits), F.concat(F.lit("DT"), digits))


def clean_sales(sales: DataFrame) -> DataFrame:
    """Distinct cleaned rows with ``copies``, the number of sales rows behind each.

    Names lose blanks at both ends and take Unicode form NFC. Rows without a
    usable day are left out. Cleaning the result again changes nothing.
    """
    dated = sales.select(*SALES_COLUMNS).withColumn("Date_ID", usable_date_id()).where(F.col("Date_ID").isNotNull())
    named = dated.withColumns({name: nfc(F.trim(F.col(name))) for name in ("BranchName", "DealerName")})
    return count_copies(named)


def clean_silver(wh: Warehouse, sales: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Store the cleaned rows and, unchanged, those without a usable day; return both tables."""
    clean = wh.write("clean_sales", enrich(clean_sales(sales), keep=("copies",)), layer="silver")
    quarantined = wh.write("quarantined_sales", sales.select(*SALES_COLUMNS).where(usable_date_id().isNull()), layer="silver")
    return clean, quarantined
