"""The bronze layer: extracted batches landed unchanged as snappy Parquet.

Each batch is its own partition folder (``batch=<label>``), labelled by the
cursor it started from. A batch is written straight into its folder with
overwrite, so rerunning a batch whose cursor was never committed replaces it
instead of appending it twice, other batches are untouched, and the write
needs neither a sort by partition nor a staging rename.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starkiln.schema import SALES_SCHEMA
from starkiln.session import unsorted_partitions
from starkiln.sources.tables import first_file, list_folders, path_exists

BATCH_COLUMN = "batch"
FIRST_BATCH = "initial"
#: Labels of batches that a stream lands start so; their days may overlap those of any other batch.
STREAM_BATCH = "stream-"
#: The same for batches of rows that the cursor had passed.
LATE_BATCH = "late-"
FEW_BATCHES = 4


def write_batch(df: DataFrame, bronze_path: str, label: str) -> None:
    """Land ``df`` as the bronze partition ``label``, replacing an earlier copy of it."""
    (
        df.drop(BATCH_COLUMN)
        .write.mode("overwrite")
        .option("compression", "snappy")
        .parquet(batch_path(bronze_path, label))
    )


def replace_batches(df: DataFrame, bronze_path: str, batches: int) -> None:
    """Replace every batch that ``df``, which has the batch column, holds rows of.

    Up to ``FEW_BATCHES`` are written by every task as they come. Rows of more
    ``batches`` are brought together first, which saves many small files.
    """
    if batches > FEW_BATCHES:
        df = df.hint("rebalance", BATCH_COLUMN)
    with unsorted_partitions(df.sparkSession):
        (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .option("compression", "snappy").partitionBy(BATCH_COLUMN).parquet(bronze_path))


def batch_path(bronze_path: str, label: str) -> str:
    return f"{bronze_path}/{BATCH_COLUMN}={label}"


def read_all(spark: SparkSession, bronze_path: str, with_batch: bool = False) -> DataFrame:
    """All bronze batches; empty sales rows before the first landing."""
    if not path_exists(spark, bronze_path):
        empty = spark.createDataFrame([], SALES_SCHEMA)
        return empty.withColumn(BATCH_COLUMN, F.lit(None).cast("string")) if with_batch else empty
    schema = T.StructType(SALES_SCHEMA.fields + [T.StructField(BATCH_COLUMN, T.StringType(), True)])
    df = spark.read.schema(schema).option("basePath", bronze_path).parquet(bronze_path)
    return df if with_batch else df.drop(BATCH_COLUMN)


def batch_labels(spark: SparkSession, bronze_path: str) -> list[str]:
    """Labels of the landed batches, from the folder layout (no data is read)."""
    prefix = f"{BATCH_COLUMN}="
    return [n[len(prefix):] for n in list_folders(spark, bronze_path) if n.startswith(prefix)]


def next_late_batch(spark: SparkSession, bronze_path: str) -> str:
    """Label for the next batch of late rows."""
    earlier = [label for label in batch_labels(spark, bronze_path) if label.startswith(LATE_BATCH)]
    return f"{LATE_BATCH}{len(earlier):06d}"


def write_ids(spark: SparkSession, bronze_path: str) -> dict[str, str]:
    """Per batch, the id that its files carry in their names; each write of a batch has its own."""
    files = {label: first_file(spark, batch_path(bronze_path, label), "part-") for label in batch_labels(spark, bronze_path)}
    return {label: re.sub(r"^part-\d+-|[-.]c\d+.*$", "", file) for label, file in files.items() if file}
