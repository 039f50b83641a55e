"""The ingest cursor: a batch high-water mark on a text column.

The cursor is the greatest committed value; a slice is the rows strictly
above it and at or below a bound fixed before copying. Both bounds are
plain values passed as literals, so the filter reaches the Parquet or JDBC
scan. Text compares in binary order, so fixed-width identifiers sort as
their days do and a non-padded one sorts by its characters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starkiln.sources.tables import path_exists

# Reference SQL: the greatest day identifier of the source.
HIGH_WATERMARK_SQL = "SELECT MAX(Date_ID) AS max_date FROM car_sales"

# Reference SQL: the committed cursor.
WATERMARK_READ_SQL = "SELECT MAX(last_load) AS last_load FROM water_table"

CURSOR_STATE_SCHEMA = T.StructType([T.StructField("last_load", T.StringType(), True)])


def greatest(df: DataFrame, column: str) -> str | None:
    """Greatest non-null value of a column (one value to the driver); None when none."""
    return df.agg(F.max(column)).first()[0]


def high_watermark(df: DataFrame, column: str = "Date_ID", alias: str = "max_date") -> DataFrame:
    """One row: the greatest non-null value of ``column``, null on empty input."""
    return df.agg(F.max(column).alias(alias))


def cursor_table(state: DataFrame, column: str = "last_load") -> DataFrame:
    """One row: the committed cursor, the greatest non-null value in the history."""
    return state.agg(F.max(column).alias("last_load"))


def slice_rows(df: DataFrame, column: str, low: str | None, high: str | None) -> DataFrame:
    """Rows with ``low < column <= high``; no lower bound when ``low`` is None.

    Nulls never qualify; with no bound (an empty source) nothing does.
    """
    if high is None:
        return df.where(F.lit(False))
    cond = F.col(column) <= F.lit(high)
    if low is not None:
        cond = (F.col(column) > F.lit(low)) & cond
    return df.where(cond)


class CursorStore:
    """Cursor history kept as a Parquet folder of ``last_load`` rows.

    Each commit appends one row; the current cursor is the greatest value.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def history(self) -> DataFrame:
        if not path_exists(self.spark, self.path):
            return self.spark.createDataFrame([], CURSOR_STATE_SCHEMA)
        return self.spark.read.schema(CURSOR_STATE_SCHEMA).parquet(self.path)

    def current(self) -> str | None:
        return greatest(self.history(), "last_load")

    def seed(self, history: DataFrame) -> None:
        """Start from an existing cursor history table."""
        history.select(F.col("last_load").cast("string")).write.mode("append").parquet(self.path)

    def commit(self, value: str) -> None:
        self.spark.createDataFrame([(value,)], CURSOR_STATE_SCHEMA).coalesce(1) \
            .write.mode("append").parquet(self.path)
