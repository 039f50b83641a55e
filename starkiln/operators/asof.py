"""As-of join: to each row, the newest value of its key from before the row's own time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starkiln.session import checkpoint_root


def last_before(rows: DataFrame, values: DataFrame, key: str, order: str, take: dict[str, str]) -> DataFrame:
    """Add to ``rows`` the columns ``take`` (name in ``values`` to new name) of the last earlier value.

    Earlier means a smaller ``order`` (texts in binary order); a value at the
    row's own ``order`` plays no part. ``values`` has one row per key and
    ``order``. Rows without an earlier value, or with a null in either column,
    get nulls; no row is dropped or repeated.

    Each distinct (key, order) is looked up once. These are range-partitioned,
    so a hot key spans several tasks: values are carried forward within each
    part of a key, and each part starts with the last value of the parts before.
    """
    checkpoint_root(rows.sparkSession)
    asked = rows.select(key, order).where(F.col(key).isNotNull() & F.col(order).isNotNull())
    stored = values.select(key, order, F.struct(F.col(order).alias("at"), *[F.col(name).alias(new) for name, new in take.items()]).alias("value"))
    moments = asked.unionByName(stored, allowMissingColumns=True).groupBy(key, order).agg(F.max("value").alias("value"))
    # Checkpointed, so that every later step sees the same parts.
    parts = moments.repartitionByRange(key, order).withColumn("part", F.spark_partition_id()).checkpoint()
    before = Window.partitionBy(key, "part").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    # One row per key and part.
    earlier = Window.partitionBy(key).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    carried = parts.groupBy(key, "part").agg(F.max("value").alias("last")).select(key, "part", F.max("last").over(earlier).alias("carried"))
    found = parts.withColumn("found", F.last("value", ignorenulls=True).over(before)).join(carried, [key, "part"]).select(
        key, order, F.coalesce("found", "carried").alias("found"))
    return rows.join(found, [key, order], "left").select(
        *[rows[name] for name in rows.columns], *[F.col(f"found.{new}") for new in take.values()])
